"""The basket ETL flow: read three CSV datasets and overwrite three warehouse tables.

``extract``, ``transform`` and ``load`` can each be run and retried independently.
"""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillworks.config import FlowConfig
from tillworks.functions.aggregates import total
from tillworks.operators import baskets, cleaning
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.frames import union_all
from tillworks.operators.losses import rows_after_each_step
from tillworks.parallel import run_concurrently
from tillworks.plans.runs import Run, RunReport
from tillworks.scratch import ZSTD_WRITE_OPTIONS, materialize, released_afterwards
from tillworks.sources.csv_files import MALFORMED, read_csv, validate
from tillworks.warehouse.tables import Warehouse
from tillworks.warehouse.versions import TableVersion

log = logging.getLogger(__name__)

DATASETS = ("transactions", "products", "households")
LINES, BASKETS, HOUSEHOLD_SUMMARY = TABLES = (
    "transactions_clean",
    "baskets",
    "household_summary",
)


def _read(spark: SparkSession, config: FlowConfig, dataset: str) -> DataFrame:
    """Parse a dataset's files once and materialize the raw strings as Parquet for later steps."""
    return materialize(
        read_csv(spark, config.path_of(dataset), config.schema_of(dataset), config.csv),
        ZSTD_WRITE_OPTIONS,
    )


def _validate_and_cast(
    raw_df: DataFrame, config: FlowConfig, dataset: str
) -> DataFrame:
    schema = config.schema_of(dataset)
    log.info(
        "%s: %d rows passed all gates",
        dataset,
        validate(raw_df, schema, config.quality),
    )
    return cast_to_schema(raw_df.drop(MALFORMED), schema)


def extract_dataset(spark: SparkSession, config: FlowConfig, dataset: str) -> DataFrame:
    """Read any configured dataset as typed rows; raise if a cast or quality check fails."""
    return _validate_and_cast(_read(spark, config, dataset), config, dataset)


def extract(
    spark: SparkSession, config: FlowConfig, run: Run | None = None
) -> dict[str, DataFrame]:
    """Read the three datasets as typed rows; raise if any cast or quality check fails.

    If ``run`` is given, it logs the row count of every readable dataset, even an invalid one.
    """

    def extract_one(dataset: str) -> DataFrame:
        raw_df = _read(spark, config, dataset)
        if run is not None:
            run.log_rows({dataset: {"read": raw_df.count()}})
        return _validate_and_cast(raw_df, config, dataset)

    return dict(zip(DATASETS, run_concurrently(spark, extract_one, DATASETS)))


def basket_tables(
    inputs: Mapping[str, DataFrame],
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    till_ids: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Clean, enrich and aggregate the three inputs into the three tables, keyed by name.

    Each table passes through ``persist`` before the next is built from it. By default nothing is
    persisted or computed. ``till_ids`` is an optional precomputed result of
    ``find_duplicate_id_candidates`` for the transactions.
    """
    lines = cleaning.clean_transactions(inputs["transactions"], keys=till_ids)
    products = cleaning.clean_products(inputs["products"])
    households = cleaning.clean_households(inputs["households"])

    enriched = persist(LINES, baskets.enrich_transactions(lines, products))
    basket_summary = persist(
        BASKETS, baskets.basket_summary(enriched, products=products)
    )
    household_summary = persist(
        HOUSEHOLD_SUMMARY, baskets.household_summary(basket_summary, households)
    )
    return {
        LINES: enriched,
        BASKETS: basket_summary,
        HOUSEHOLD_SUMMARY: household_summary,
    }


def transform(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    till_ids: DataFrame | None = None,
) -> dict[str, TableVersion]:
    """Stage the three tables without publishing them, and warn about unmatched lines.

    Each table is built from the staged version of the previous one to avoid recomputation.
    """
    staged: dict[str, TableVersion] = {}

    def stage_table(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(name)
        staged[name] = table.stage(df)
        return table.read_version(staged[name])

    baskets.warn_of_unmatched(basket_tables(inputs, stage_table, till_ids)[LINES])
    return staged


def load(staged: Mapping[str, TableVersion], warehouse: Warehouse) -> dict[str, int]:
    """Publish the staged tables sequentially and return their row counts."""
    return {
        name: warehouse.table(name).publish(version) for name, version in staged.items()
    }


class BasketFlow:
    """A resumable run of the basket flow.

    The run checkpoints its staged tables. If it is interrupted between two table loads and
    restarted with the same run id, it publishes only the remaining tables.
    """

    def __init__(
        self, spark: SparkSession, config: FlowConfig, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.config = config
        self.warehouse = Warehouse(spark, config.warehouse, config.catalog_database)
        self._run = Run(spark, config, "basket", run_id)

    def run(self) -> RunReport:
        """Run all pending stages. No table changes unless all quality checks pass."""
        # Extracted data is released after each attempt, so a run that resumes at the transform
        # stage reads and validates its inputs again.
        get_inputs = functools.cache(self.extract)
        with released_afterwards(self.spark):
            self._run.stage("extract", lambda: list(get_inputs()))
            staged = self._run.stage("transform", lambda: self.transform(get_inputs()))
        return self._run.finish(self._run.stage("load", lambda: self.load(staged)))

    def extract(self) -> dict[str, DataFrame]:
        """Read and validate the configured CSV files; override this for other sources."""
        return extract(self.spark, self.config, self._run)

    def transform(self, inputs: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Stage the tables and concurrently log the row count after each cleaning step."""
        candidate_ids = cleaning.find_duplicate_id_candidates(inputs["transactions"])

        def log_row_counts(dataset: str) -> None:
            self._run.log_rows(
                {dataset: rows_after_each_step(dataset, inputs[dataset], candidate_ids)}
            )

        jobs = [functools.partial(transform, inputs, self.warehouse, candidate_ids)]
        jobs += [functools.partial(log_row_counts, dataset) for dataset in DATASETS]
        return run_concurrently(self.spark, operator.call, jobs)[0]

    def load(self, staged: Mapping[str, TableVersion]) -> dict[str, int]:
        """Publish the staged tables."""
        return load(staged, self.warehouse)


def run_basket_flow(
    spark: SparkSession, config: FlowConfig, run_id: str | None = None
) -> RunReport:
    """Run the whole flow, or resume the run ``run_id``."""
    return BasketFlow(spark, config, run_id).run()


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per table. Household counts and spend match after a complete run."""
    return union_all(
        warehouse.table(name)
        .read()
        .agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("household_id").alias("household_count"),
            total("sales_amount" if name == LINES else "total_spend").alias("spend"),
        )
        for name in TABLES
    )
