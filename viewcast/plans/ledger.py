"""A run ledger: which steps of a multi-step job are complete, and where.

Each finished step appends one JSON record ``(step, path, done_ms)`` under
``<run_dir>/_steps``. A step writes into a fresh attempt folder and is recorded
only after its output is committed, so a rerun after a stop reuses finished
steps, redoes unfinished ones in new folders, and never reads a half-written
output. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_SCHEMA = "step STRING, path STRING, done_ms BIGINT"


class RunLedger:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.ledger_path = f"{self.run_dir}/_steps"

    def completed(self) -> dict[str, str]:
        """Finished steps and their output folders (first record wins)."""
        try:
            rows = self.spark.read.schema(_SCHEMA).json(self.ledger_path)
            firsts = rows.groupBy("step").agg(F.min_by("path", "done_ms").alias("path")).collect()
        except AnalysisException:
            return {}
        return {r["step"]: r["path"] for r in firsts}

    def record(self, step: str, path: str) -> None:
        row = [(step, path, int(time.time() * 1000))]
        self.spark.createDataFrame(row, _SCHEMA).coalesce(1).write.mode("append").json(
            self.ledger_path)

    def run(self, step: str, write: Callable[[str], None],
            completed: dict[str, str] | None = None) -> str:
        """Run ``write(path)`` unless ``step`` is already complete; return its folder."""
        done = self.completed() if completed is None else completed
        if step in done:
            return done[step]
        path = f"{self.run_dir}/{step}/attempt-{uuid.uuid4().hex[:12]}"
        write(path)
        self.record(step, path)
        return path
