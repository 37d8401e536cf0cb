"""Tests for the CLI and its configuration file."""

from __future__ import annotations

import dataclasses
import json
from pathlib import Path

import pytest

from tests import worked_examples as example
from tests.support import settings
from tillworks.cli import main
from tillworks.config import FlowConfig
from tillworks.queries.catalogue import all_queries
from tillworks.queries.settings import get_quality_policy

ROOT = Path(__file__).parent.parent
EXAMPLE_CONFIG = ROOT / "examples" / "config.yaml"


def write_config(tmp_path: Path, **sections: dict) -> str:
    config = example.write_example(tmp_path)
    paths = {"raw_data": config.raw_data, "warehouse_db": config.warehouse}
    (tmp_path / "config.json").write_text(json.dumps({"paths": paths, **sections}))
    return str(tmp_path / "config.json")


def test_flow_prints_report_and_tables_can_be_inspected(spark, tmp_path, capsys):
    config_path = write_config(
        tmp_path, quality=dataclasses.asdict(example.LENIENT_POLICY)
    )
    assert main(["baskets", config_path, "--run-id", "2025-01-09"], spark) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["run_id"], report["tables_loaded"]["baskets"]) == ("2025-01-09", 4)

    assert main(["log", config_path, "2025-01-09"], spark) == 0
    assert '"step": "drop_bad_dates", "row_count": 7' in capsys.readouterr().out

    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["verify", warehouse_dir], spark) == 0
    tables = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [table["row_count"] for table in tables] == [4, 3, 7]
    assert (
        main(["sql", warehouse_dir, "SELECT sum(total_spend) FROM baskets"], spark) == 0
    )
    assert "24.5" in capsys.readouterr().out
    assert main(["verify", warehouse_dir, "absent"], spark) == 1


def test_rejected_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["orders", write_config(tmp_path)], spark) == 1
    assert "QualityError: order_lines: too few rows (5)" in caplog.text


def test_missing_feed_error_includes_path(spark, tmp_path, caplog):
    assert main(["query", "dim_products", str(tmp_path)], spark) == 1
    assert f"MissingInput: no feed at {tmp_path}/raw_catalog.parquet" in caplog.text


def test_query_does_not_overwrite_existing_output(spark, odd, tmp_path):
    command = ["query", "dim_products", odd, "--output", str(tmp_path / "result")]
    assert main(command, spark) == 0
    assert spark.read.parquet(command[-1]).count() > 0
    assert main(command, spark) == 1


def test_example_config_matches_defaults():
    example_config = FlowConfig.from_file(EXAMPLE_CONFIG)
    assert example_config == FlowConfig(
        example_config.raw_data, example_config.warehouse, files=example_config.files
    )
    defaults = FlowConfig(example_config.raw_data, example_config.warehouse)
    assert all(
        example_config.path_of(name) == defaults.path_of(name)
        for name in example_config.schemas
    )


def test_password_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    # Dummy password used only by this test.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-real-password")
    database = {"url": "jdbc:x", "properties": {"password": "${WAREHOUSE_PASSWORD}"}}
    paths = {"raw_data": "raw", "warehouse": "warehouse"}
    config = FlowConfig.from_mapping({"paths": paths, "database": database})
    assert config.database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(config)


def test_queries_read_quality_thresholds_from_spark_conf(spark):
    with settings(spark, {"spark.tillworks.quality.max_null_pct": "0.2"}):
        assert dataclasses.astuple(get_quality_policy(spark)) == (10, 0.2, 0.01)


def test_queries_accept_flow_config(spark, odd, tmp_path):
    schemas = {"households": {"required_columns": ["household_id"]}}
    quality = {"max_null_pct": 1, "max_duplicate_pct": 1}
    config_path = write_config(tmp_path, schemas=schemas, quality=quality)
    output_dir = f"{tmp_path}/result"
    command = [
        "query",
        "extract_all",
        odd,
        "--config",
        config_path,
        "--output",
        output_dir,
    ]
    assert main(command, spark.newSession()) == 0
    verdicts = dict(
        spark.read.parquet(output_dir).select("dataset", "verdict").collect()
    )
    assert (verdicts["households"], verdicts["transactions"]) == ("ok", "bad_cast")


def test_rejects_rate_given_as_percentage(tmp_path):
    with pytest.raises(ValueError, match="fractions from 0 to 1"):
        FlowConfig.from_file(write_config(tmp_path, quality={"max_null_pct": 5}))


def test_every_query_is_documented():
    docs_text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in docs_text] == []
