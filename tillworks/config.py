"""Configuration for the two ETL flows."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from tillworks.errors import SchemaError
from tillworks.schemas import ALL_SCHEMAS, DatasetSchema, QualityPolicy
from tillworks.sources.csv_files import CsvOptions
from tillworks.warehouse.relational import Database


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed stage and the delay before each retry."""

    retries: int = 2
    delay_seconds: float = 300.0


@dataclass(frozen=True)
class FlowConfig:
    """Input, output and validation settings for a flow.

    Attributes:
        raw_data: The CSV input directory.
        warehouse: The Parquet warehouse directory.
        processed_data: The directory for completed stage outputs; ``<warehouse>/_runs`` by default.
        schemas: The schema of each dataset.
        files: A dataset's file, directory or glob in ``raw_data``; ``<dataset>.csv`` by default.
        csv: The CSV format options of the input files.
        quality: The data quality thresholds.
        stop_on_failed_checks: If false, the order flow logs failed checks and continues.
        promo_discount_threshold: The discount above which an order line counts as promoted.
        database: If set, the order flow loads this database instead of the Parquet warehouse.
        retry: The retry policy for failed stages.
        catalog_database: If set, the Spark catalog database in which the Parquet warehouse's
            tables can be queried by name.
    """

    raw_data: str
    warehouse: str
    processed_data: str | None = None
    schemas: Mapping[str, DatasetSchema] = field(
        default_factory=lambda: {schema.name: schema for schema in ALL_SCHEMAS}
    )
    files: Mapping[str, str] = field(default_factory=dict)
    csv: CsvOptions = CsvOptions()
    quality: QualityPolicy = QualityPolicy()
    stop_on_failed_checks: bool = True
    promo_discount_threshold: float = 0.0
    database: Database | None = None
    retry: RetryPolicy = RetryPolicy()
    catalog_database: str | None = None

    def schema_of(self, dataset: str) -> DatasetSchema:
        """Return a dataset's schema, or raise ``SchemaError`` if none is configured."""
        if dataset not in self.schemas:
            raise SchemaError(f"the configuration has no schema for {dataset}")
        return self.schemas[dataset]

    def path_of(self, dataset: str) -> str:
        """Return the path to a dataset's CSV input."""
        return f"{self.raw_data}/{self.files.get(dataset, dataset + '.csv')}"

    @property
    def runs_folder(self) -> str:
        """The directory containing one subdirectory per run."""
        return self.processed_data or f"{self.warehouse}/_runs"

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> FlowConfig:
        """Build a configuration from nested settings, as laid out in ``examples/config.yaml``.

        Other top-level sections are ignored, so the file can be shared with other tools.
        """
        paths = settings["paths"]
        passthrough_keys = (
            "files",
            "stop_on_failed_checks",
            "promo_discount_threshold",
            "catalog_database",
        )
        section_classes = {
            "csv": CsvOptions,
            "quality": QualityPolicy,
            "retry": RetryPolicy,
        }
        options = {
            name: settings[name] for name in passthrough_keys if name in settings
        }
        for name, section_cls in section_classes.items():
            if name in settings:
                options[name] = section_cls(**settings[name])
        if "schemas" in settings:
            options["schemas"] = {
                name: DatasetSchema(name, **schema)
                for name, schema in settings["schemas"].items()
            }
        if "database" in settings:
            options["database"] = _build_database_config(**settings["database"])
        warehouse = (
            paths["warehouse_db"] if "warehouse_db" in paths else paths["warehouse"]
        )
        return cls(paths["raw_data"], warehouse, paths.get("processed_data"), **options)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> FlowConfig:
        """Load a configuration from a ``.json`` file or a YAML file (requires PyYAML)."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError("reading a YAML configuration needs PyYAML") from error
        return cls.from_mapping(yaml.safe_load(text))


def _build_database_config(
    url: str, properties: Mapping[str, Any] | None = None, **options: Any
) -> Database:
    """Build a ``Database``, expanding ``${NAME}`` env vars to keep passwords out of the file."""
    expanded_properties = {
        name: os.path.expandvars(str(value))
        for name, value in (properties or {}).items()
    }
    return Database(os.path.expandvars(url), expanded_properties, **options)
