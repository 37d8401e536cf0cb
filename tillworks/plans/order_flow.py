"""Daily order pipeline: read order lines and the catalog, and upsert four warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillworks.config import FlowConfig
from tillworks.errors import RefusedInput
from tillworks.functions.aggregates import total
from tillworks.functions.dates import week_start
from tillworks.operators import orders
from tillworks.operators.frames import empty_dataframe, union_all
from tillworks.operators.losses import rows_after_each_step
from tillworks.parallel import run_concurrently
from tillworks.plans.runs import Run, RunReport
from tillworks.sources.csv_files import (
    MALFORMED,
    read_csv,
    raise_if_malformed,
    validate,
)
from tillworks.warehouse.checks import Upserted, enforce_schema
from tillworks.warehouse.relational import Database, RelationalTable
from tillworks.warehouse.tables import Table, Warehouse

log = logging.getLogger(__name__)


class Target(NamedTuple):
    """A warehouse table definition; ``amount`` is the column summed for its control total."""

    name: str
    columns: str
    key: list[str]
    amount: str | None = None
    by_month: str | None = None
    by_day: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema parsed from the ``columns`` DDL string."""
        return StructType.fromDDL(self.columns)

    def table_in(self, warehouse: Warehouse) -> Table:
        """Return a reference to this table in a Parquet warehouse."""
        return warehouse.table(self.name, self.by_month, self.by_day)

    def created_in(self, spark: SparkSession, database: Database) -> RelationalTable:
        """Return this table in a relational database, creating it if it does not exist."""
        table = RelationalTable(spark, database, self.name, self.key)
        table.create(self.schema)
        return table


FACTS = Target(
    "fact_transactions",
    """order_id string NOT NULL, household_id string NOT NULL, product_id string NOT NULL,
    quantity bigint, unit_price double, discount double NOT NULL, transaction_date date NOT NULL,
    line_total double""",
    orders.LINE_KEY,
    amount="line_total",
    by_day="transaction_date",
)
PRODUCTS = Target(
    "dim_products",
    """product_id string NOT NULL, product_name string, category string, subcategory string,
    brand string""",
    ["product_id"],
)
WEEKLY = Target(
    "agg_household_weekly",
    """household_id string NOT NULL, week_start date NOT NULL, total_spend double NOT NULL,
    order_count bigint NOT NULL, item_count bigint NOT NULL, avg_basket_size double NOT NULL,
    category_count bigint NOT NULL""",
    orders.WEEK_KEY,
    amount="total_spend",
    by_month="week_start",
)
PROMO_LIFT = Target(
    "agg_promo_lift",
    """product_id string NOT NULL, promo_lines bigint NOT NULL, base_lines bigint NOT NULL,
    promo_avg_units double, base_avg_units double, unit_lift double, incremental_sales double""",
    ["product_id"],
    amount="incremental_sales",
)
TARGETS = (FACTS, PRODUCTS, WEEKLY, PROMO_LIFT)


class OrderFlow:
    """A single run of the order flow.

    Each stage writes its output to the run's folder for the next stage to read, so restarting
    with the same run ID resumes from the failed stage.
    """

    def __init__(
        self, spark: SparkSession, config: FlowConfig, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.config = config
        self._run = Run(spark, config, "order", run_id)
        self._outputs = Warehouse(spark, self._run.folder)

    def run(self) -> RunReport:
        """Run the stages in order, skipping any that have already completed."""
        for stage in (
            self.extract,
            self.check_quality,
            self.clean,
            self.enrich,
            self.measure_lift,
        ):
            self._run.stage(stage.__name__, stage)
        load_counts = self._run.stage("load", self.load)
        upserts = {name: Upserted(*counts) for name, counts in load_counts.items()}
        return self._run.finish(
            {name: sum(counts) for name, counts in upserts.items()}, upserts
        )

    def extract(self) -> None:
        """Read both CSVs by header, validate their columns and stage the raw strings as Parquet."""
        config = self.config
        raw_dfs = {
            dataset: read_csv(
                self.spark,
                config.path_of(dataset),
                config.schema_of(dataset),
                config.csv,
            )
            for dataset in ("order_lines", "catalog")
        }
        self._run.log_rows(
            {name: {"read": count} for name, count in self._keep(raw_dfs).items()}
        )

    def check_quality(self) -> None:
        """Run all cast and quality checks on order lines; only check that the catalog parses."""
        config = self.config
        try:
            validate(
                self._kept("order_lines"),
                config.schema_of("order_lines"),
                config.quality,
            )
            malformed_count = self._kept("catalog").filter(MALFORMED).count()
            raise_if_malformed(config.schema_of("catalog"), malformed_count)
        except RefusedInput as error:
            if config.stop_on_failed_checks:
                raise
            log.warning("carrying on after a failed check: %s", error)

    def clean(self) -> None:
        """Build the fact table and product dimension, and log row counts after each step."""
        lines_df = self._kept("order_lines")
        catalog_df = self._kept("catalog")
        facts_df = orders.fact_transactions(lines_df)
        products_df = orders.dim_products(catalog_df)
        row_counts = self._keep({FACTS.name: facts_df, PRODUCTS.name: products_df})
        dedup_counts = {"deduplicate": row_counts[FACTS.name]}
        self._run.log_rows(
            {
                "order_lines": rows_after_each_step("order_lines", lines_df)
                | dedup_counts,
                "catalog": rows_after_each_step("catalog", catalog_df),
            }
        )

    def enrich(self) -> None:
        """Join order lines to the product dimension and aggregate by household and week."""
        enriched_df = orders.enrich_order_lines(
            self._kept(FACTS.name), self._kept(PRODUCTS.name)
        )
        self._keep({WEEKLY.name: orders.household_weekly(enriched_df)})

    def measure_lift(self) -> None:
        """Compute each product's promotion lift."""
        threshold = self.config.promo_discount_threshold
        self._keep(
            {PROMO_LIFT.name: orders.promo_lift(self._kept(FACTS.name), threshold)}
        )

    def load(self) -> dict[str, Upserted]:
        """Enforce the schemas of all four tables, then upsert them. The load is idempotent.

        The fact and dimension tables load before the two aggregates derived from them. A
        relational database has limited connections, so its tables load one at a time.
        """

        def prepare_batch(target: Target) -> tuple[Target, DataFrame]:
            return target, enforce_schema(self._kept(target.name), target.schema)

        batches = run_concurrently(self.spark, prepare_batch, TARGETS)
        load_groups = (
            [[b] for b in batches]
            if self.config.database
            else [batches[:2], batches[2:]]
        )
        upserts = []
        for group in load_groups:
            upserts += run_concurrently(
                self.spark, lambda batch: self.load_table(*batch), group
            )
        return {target.name: counts for target, counts in zip(TARGETS, upserts)}

    def load_table(self, target: Target, df: DataFrame) -> Upserted:
        """Create the target table if it does not exist, and upsert ``df`` on the table's key."""
        config = self.config
        if config.database is not None:
            return target.created_in(self.spark, config.database).upsert(df)
        table = target.table_in(
            Warehouse(self.spark, config.warehouse, config.catalog_database)
        )
        table.create(target.schema)
        return table.upsert(df, target.key)

    def _keep(self, outputs: Mapping[str, DataFrame]) -> dict[str, int]:
        tables = [self._outputs.table(name) for name in outputs]
        counts = run_concurrently(
            self.spark, lambda table: table.replace(outputs[table.name]), tables
        )
        return dict(zip(outputs, counts))

    def _kept(self, name: str) -> DataFrame:
        return self._outputs.table(name).read()


def run_order_flow(
    spark: SparkSession, config: FlowConfig, run_id: str | None = None
) -> RunReport:
    """Run the order flow end to end, or resume the run identified by ``run_id``."""
    return OrderFlow(spark, config, run_id).run()


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each target table's row count and ``amount`` sum, treating missing tables as empty."""

    def compute_totals(target: Target) -> DataFrame:
        table = target.table_in(warehouse)
        df = (
            table.read()
            if table.exists()
            else empty_dataframe(warehouse.spark, target.schema)
        )
        amount = total(target.amount) if target.amount else lit(None).cast("double")
        return df.agg(
            lit(target.name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.alias("amount"),
        )

    return union_all(map(compute_totals, TARGETS))


def reconcile_weeks(warehouse: Warehouse) -> DataFrame:
    """Reconcile the four warehouse tables by week.

    After a complete run, ``fact_spend`` equals ``weekly_spend``. ``listed_lines`` and
    ``lift_lines`` count the fact rows with a matching product in the product dimension and the
    lift table, respectively.
    """
    facts_df, products_df, weekly_df, lift_df = (
        t.table_in(warehouse).read() for t in TARGETS
    )
    weekly_totals_df = weekly_df.groupBy("week_start").agg(
        F.count("*").alias("weekly_rows"), total("total_spend").alias("weekly_spend")
    )
    return (
        facts_df.groupBy(
            week_start("transaction_date").alias("week_start"), "product_id"
        )
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("spend"))
        .join(
            products_df.select("product_id", lit(1).alias("listed")),
            "product_id",
            "left",
        )
        .join(
            lift_df.select("product_id", lit(1).alias("lifted")), "product_id", "left"
        )
        .groupBy("week_start")
        .agg(
            F.sum("lines").alias("fact_lines"),
            total("spend").alias("fact_spend"),
            total(expr("lines * listed")).alias("listed_lines"),
            total(expr("lines * lifted")).alias("lift_lines"),
        )
        .join(weekly_totals_df, "week_start", "left")
    )
