"""Command-line interface to land files, run a flow, stream or query, or inspect a warehouse.

Results go to standard output and logs to standard error. The exit status is 0 on success, 1 if
the job failed and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillworks.config import FlowConfig
from tillworks.errors import TableNotFoundError, RefusedInput
from tillworks.plans.basket_flow import run_basket_flow
from tillworks.plans.landing import land_csv
from tillworks.plans.order_flow import run_order_flow
from tillworks.plans.runs import read_run_log
from tillworks.queries.catalogue import all_queries
from tillworks.queries.settings import CONFIG_SETTING, load_config
from tillworks.scratch import released_afterwards
from tillworks.session import build_session
from tillworks.streaming.arrivals import Progress
from tillworks.streaming.jobs import STREAM_JOBS, StreamSetup
from tillworks.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


def _run_flow(spark: SparkSession, options: argparse.Namespace) -> None:
    report = options.flow(spark, FlowConfig.from_file(options.config), options.run_id)
    upserts = {name: counts._asdict() for name, counts in report.upserts.items()}
    print(json.dumps(dataclasses.asdict(report) | {"upserts": upserts}))


def _run_landing(spark: SparkSession, options: argparse.Namespace) -> None:
    config = load_config(spark)
    schema = config.schema_of(options.dataset)
    csv_options = config.csv
    row_count = land_csv(
        spark,
        options.path,
        schema,
        options.feeds,
        options.day,
        csv_options,
        options.feed,
    )
    print(
        json.dumps({"delivered_on": options.day.isoformat(), "rows_landed": row_count})
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_options = Progress(options.checkpoint, options.every)
    job_config = StreamSetup(
        spark, options.inbox, options.warehouse, stream_options, options.feeds
    )
    STREAM_JOBS[options.job](job_config).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.feeds)
    if options.output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(options.output)


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    table_names = options.tables or warehouse.table_names()
    if not table_names:
        raise TableNotFoundError(f"no tables in {options.warehouse}")
    for name in table_names:
        print(json.dumps(warehouse.table(name).describe()._asdict()))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).register_views()
    spark.sql(options.statement).show(truncate=40)


def _show_run_log(spark: SparkSession, options: argparse.Namespace) -> None:
    entries = read_run_log(spark, FlowConfig.from_file(options.config))
    run_entries = entries.filter(entries.run_id == options.run_id)
    for entry in run_entries.orderBy(
        "flow", "dataset", run_entries.row_count.desc()
    ).collect():
        print(json.dumps(entry.asDict()))


def _format_function_list(functions: dict) -> str:
    summaries = {
        name: inspect.getdoc(func).splitlines()[0] for name, func in functions.items()
    }
    return "\n".join(f"{name:32}{summary}" for name, summary in summaries.items())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Grocery sales ETL on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--config",
        dest="shared_config",
        metavar="FILE",
        help="take schemas and thresholds from it",
    )
    parser.set_defaults(shared_config=None)

    for name, flow, summary in (
        (
            "baskets",
            run_basket_flow,
            "replace the line, basket and household tables from CSV",
        ),
        (
            "orders",
            run_order_flow,
            "upsert the fact, product, weekly and lift tables from CSV",
        ),
    ):
        command = subparsers.add_parser(name, help=summary)
        command.add_argument(
            "config", help="a YAML or JSON file like examples/config.yaml"
        )
        command.add_argument(
            "--run-id", help="names the run; giving a name again resumes it"
        )
        command.set_defaults(run=_run_flow, flow=flow)

    command = subparsers.add_parser(
        "land", parents=[parent_parser], help="add a day's CSV files to a feed"
    )
    command.add_argument(
        "dataset", help="what the files hold, such as transactions or catalog"
    )
    command.add_argument("path", help="a CSV file, folder or glob")
    command.add_argument("feeds", help="the folder of the landed feeds")
    command.add_argument(
        "--day", required=True, type=date.fromisoformat, help="when they came"
    )
    command.add_argument(
        "--feed", help="such as order_corrections; raw_<dataset> by default"
    )
    command.set_defaults(run=_run_landing)

    command = subparsers.add_parser(
        "stream",
        parents=[parent_parser],
        help="keep a table current from arriving Parquet files",
        epilog=_format_function_list(STREAM_JOBS),
        formatter_class=raw_formatter,
    )
    command.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help="one of the jobs below"
    )
    command.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    command.add_argument("--warehouse", required=True, help="the folder of the tables")
    command.add_argument(
        "--checkpoint", required=True, help="a folder of this stream's own"
    )
    command.add_argument(
        "--feeds", help="the landed feeds, for jobs that need their products"
    )
    command.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    command.set_defaults(run=_run_stream)

    queries = all_queries()
    command = subparsers.add_parser(
        "query",
        parents=[parent_parser],
        help="run a ready-made query over the landed feeds",
        epilog=_format_function_list(queries),
        formatter_class=raw_formatter,
    )
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    command.add_argument("feeds", help="the folder of the landed feeds")
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.set_defaults(run=_run_query)

    command = subparsers.add_parser(
        "log", help="show how many rows each step of a run let through"
    )
    command.add_argument("config", help="the configuration file that the run used")
    command.add_argument("run_id", help="the id from the run's report")
    command.set_defaults(run=_show_run_log)

    command = subparsers.add_parser(
        "verify", help="report the rows and columns of stored tables"
    )
    command.add_argument("warehouse", help="the folder of the tables")
    command.add_argument("tables", nargs="*", help="table names; all tables by default")
    command.set_defaults(run=_verify)

    command = subparsers.add_parser(
        "sql", help="show the result of Spark SQL over stored tables"
    )
    command.add_argument("warehouse", help="the folder of the tables")
    command.add_argument("statement", help="a query that names the tables")
    command.set_defaults(run=_run_sql)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` or in a new session, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        session = spark or build_session()
        if options.shared_config:
            session.conf.set(CONFIG_SETTING, options.shared_config)
        with released_afterwards(session):
            options.run(session, options)
    except (RefusedInput, TableNotFoundError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
