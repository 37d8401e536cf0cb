"""Settings for the built-in queries and streams, read from ``spark.tillworks.*`` session config.

``spark.tillworks.config`` can point to the flow configuration file so that all jobs share its
schemas, thresholds and database. The other settings override individual values from that file.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.config import FlowConfig
from tillworks.schemas import DatasetSchema, QualityPolicy
from tillworks.scratch import is_single_process, new_scratch_path
from tillworks.warehouse.relational import Database
from tillworks.warehouse.tables import Warehouse

SETTINGS_PREFIX = "spark.tillworks"
CONFIG_SETTING = f"{SETTINGS_PREFIX}.config"
DERBY_MAX_VARCHAR_LENGTH = 32672


def load_config(spark: SparkSession) -> FlowConfig:
    """Load the configuration file, or return defaults with empty paths if none is set."""
    path = spark.conf.get(CONFIG_SETTING, None)
    return (
        FlowConfig(raw_data="", warehouse="")
        if path is None
        else FlowConfig.from_file(path)
    )


def resolve_schemas(
    spark: SparkSession, defaults: Sequence[DatasetSchema]
) -> list[DatasetSchema]:
    """Return each dataset's configured schema, falling back to its default."""
    configured = load_config(spark).schemas
    return [configured.get(schema.name, schema) for schema in defaults]


def get_quality_policy(spark: SparkSession) -> QualityPolicy:
    """Return the configured ``QualityPolicy``, applying any ``quality.<threshold>`` overrides."""
    configured = dataclasses.asdict(load_config(spark).quality)
    min_rows, *rates = (
        spark.conf.get(f"{SETTINGS_PREFIX}.quality.{name}", str(value))
        for name, value in configured.items()
    )
    return QualityPolicy(int(min_rows), *map(float, rates))


def promo_discount_threshold(spark: SparkSession) -> float:
    """Read ``promo_discount_threshold``, the discount above which a line counts as promoted."""
    configured = load_config(spark).promo_discount_threshold
    return float(
        spark.conf.get(f"{SETTINGS_PREFIX}.promo_discount_threshold", str(configured))
    )


def database(spark: SparkSession) -> Database:
    """Return the database at ``jdbc.url``, falling back to the one in the configuration file.

    ``jdbc.user``, ``jdbc.password`` and ``jdbc.driver`` are used with ``jdbc.url`` if set. If no
    database is configured, a local-mode session gets a new in-memory Derby database in its own
    JVM. This fallback is local-only because executors in other processes could not reach it.
    """
    url = spark.conf.get(f"{SETTINGS_PREFIX}.jdbc.url", None)
    if url is not None:
        names = ("user", "password", "driver")
        options = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.jdbc.{name}", None)
            for name in names
        }
        return Database(
            url, {name: value for name, value in options.items() if value is not None}
        )
    if configured := load_config(spark).database:
        return configured
    if not is_single_process(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}.jdbc.url to a database that every executor can reach"
        )
    return create_embedded_database(spark, f"tillworks_{uuid.uuid4().hex}")


def create_embedded_database(spark: SparkSession, name: str) -> Database:
    """Return an in-memory Derby database, suppressing its log file in the working directory."""
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:memory:{name};create=true", key_length=DERBY_MAX_VARCHAR_LENGTH
    )


def create_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """Return an empty warehouse in shared scratch storage, for queries that write tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), database)
