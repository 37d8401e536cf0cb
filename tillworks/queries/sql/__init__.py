"""Reference DuckDB SQL for the exact queries, written against views named after the feeds.

The definitions specify expected results without regard to scale, and the tests compare the Spark
output against them. A definition can depend on others by listing them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib import resources
from string import Template

_SQL_MACROS = {
    "NULL_WORDS": """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
        'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')""",
    "PADDING": r"'^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z'",
    "INT": r"' *[+-]?[0-9]+ *'",
    "FLOAT": r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'",
}


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_read_sql_file(name)) | {
                name: _read_sql_file(name)
            }
    return dependencies


def build_standalone_sql(sql: str) -> str:
    """Build a standalone statement by inlining dependencies as CTEs and expanding macros."""
    ctes = [
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    ]
    with_clause = ",\n".join([*ctes, f"result AS (\n{sql})"])
    return Template(f"WITH {with_clause}\nSELECT * FROM result").substitute(_SQL_MACROS)


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a SQL definition."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def get_sql_definition(name: str) -> str:
    """Return the SQL for the query ``name`` as a standalone statement."""
    return build_standalone_sql(_read_sql_file(name))
