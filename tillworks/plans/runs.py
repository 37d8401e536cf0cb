"""Run tracking shared by both flows: stage checkpoints, retries and audit logging."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.config import FlowConfig
from tillworks.errors import RefusedInput
from tillworks.operators.frames import keep_first
from tillworks.warehouse.checks import Upserted

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_LOG_ENTRY = """
    flow string, run_id string, logged_at double, dataset string, step string, row_count bigint,
    dropped_rows bigint, status string, error string
"""


@dataclass(frozen=True)
class RunReport:
    """The result of a successful run; a failed run raises an exception instead.

    ``tables_loaded`` holds the number of rows written to each table. For flows that upsert,
    ``upserts`` splits those counts into inserted and replaced rows.
    """

    run_id: str
    status: str
    elapsed_seconds: float
    tables_loaded: dict[str, int]
    upserts: dict[str, Upserted] = field(default_factory=dict)


class Run:
    """A single run of a flow. Restarting with the same run ID resumes from the failed stage."""

    def __init__(
        self,
        spark: SparkSession,
        config: FlowConfig,
        flow: str,
        run_id: str | None = None,
    ) -> None:
        self.id = run_id or uuid.uuid4().hex[:8]
        if not re.fullmatch(r"\w[\w.-]*", self.id):
            raise ValueError(f"not a valid run id: {self.id!r}")
        self.folder = f"{config.runs_folder}/{flow}/{self.id}"
        self._spark = spark
        self._flow = flow
        self._retry = config.retry
        self._label = f"{flow} run {self.id}"
        self._started = time.monotonic()

    def stage(self, name: str, stage_fn: Callable[[], Result]) -> Result:
        """Run a stage or return its checkpointed result, which must be JSON-serializable."""
        checkpoint_path = f"{self.folder}/{name}.json"
        if storage.exists(self._spark, checkpoint_path):
            log.info("%s: %s is already done", self._label, name)
            return storage.read_json(self._spark, checkpoint_path)
        log.info("%s: starting %s", self._label, name)
        try:
            result = self._with_retries(name, stage_fn)
        except Exception as error:
            log.error(
                "%s failed in %s after %.1f s: %s",
                self._label,
                name,
                self._elapsed,
                error,
            )
            error.add_note(f"{self._label} failed in its {name} stage")
            self._record(
                {"status": "FAILED", "error": f"{type(error).__name__}: {error}"}
            )
            raise
        storage.write_json(self._spark, checkpoint_path, result)
        return result

    def log_rows(self, counts: Mapping[str, Mapping[str, int]]) -> None:
        """Log each dataset's remaining and dropped row counts after each step, in order."""
        entries = []
        for dataset, step_counts in counts.items():
            previous_count = next(iter(step_counts.values()))
            for step, count in step_counts.items():
                dropped = previous_count - count
                previous_count = count
                log.info(
                    "%s: %s %s: %d rows, %d dropped",
                    self._label,
                    dataset,
                    step,
                    count,
                    dropped,
                )
                entries.append(
                    {
                        "dataset": dataset,
                        "step": step,
                        "row_count": count,
                        "dropped_rows": dropped,
                    }
                )
        self._record(*entries)

    def finish(
        self, tables_loaded: dict[str, int], upserts: dict[str, Upserted] | None = None
    ) -> RunReport:
        """Log the run as successful and return its report."""
        log.info("%s loaded %s in %.1f s", self._label, tables_loaded, self._elapsed)
        self.log_rows({name: {"load": count} for name, count in tables_loaded.items()})
        self._record({"status": "SUCCESS"})
        return RunReport(
            self.id, "SUCCESS", self._elapsed, tables_loaded, upserts or {}
        )

    def _record(self, *entries: dict) -> None:
        run_metadata = {"flow": self._flow, "run_id": self.id, "logged_at": time.time()}
        path = f"{self.folder}/log/{uuid.uuid4().hex}.json"
        storage.write_json(
            self._spark, path, [run_metadata | entry for entry in entries]
        )

    def _with_retries(self, name: str, stage_fn: Callable[[], Result]) -> Result:
        for _ in range(self._retry.retries):
            try:
                return stage_fn()
            except RefusedInput:
                raise
            except Exception as error:
                log.warning("%s: %s will be tried again: %s", self._label, name, error)
                time.sleep(self._retry.delay_seconds)
        return stage_fn()

    @property
    def _elapsed(self) -> float:
        return round(time.monotonic() - self._started, 3)


def read_run_log(spark: SparkSession, config: FlowConfig) -> DataFrame:
    """Return the row counts logged by all runs, with each run's latest ``status`` and ``error``.

    Runs that are in progress or were killed have no status yet. A run that failed before logging
    any counts has a single row with a null ``step``.
    """
    log_df = spark.read.schema(_LOG_ENTRY).json(f"{config.runs_folder}/*/*/log")
    run_key = ["flow", "run_id"]
    step_key = ["dataset", "step"]
    latest_first = ["logged_at DESC"]
    counts_df = keep_first(
        log_df.filter("step IS NOT NULL"), [*run_key, *step_key], latest_first
    )
    status_df = keep_first(log_df.filter("status IS NOT NULL"), run_key, latest_first)
    return counts_df.select(*run_key, *step_key, "row_count", "dropped_rows").join(
        status_df.select(*run_key, "status", "error"), run_key, "full"
    )
