"""Apply one operator to a folder of tables: ``python -m tillworks.llm QUERY FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillworks.llm import queries
from tillworks.scratch import released_afterwards
from tillworks.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result as Parquet and clean up its temporary files."""
    parser = argparse.ArgumentParser(
        prog="python -m tillworks.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("folder", help="holds the tables that the query reads")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"corpus-{args.query}")
    with released_afterwards(spark):
        QUERIES[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
