"""Tables that grow by numbered parts: sums, bitmaps or plain rows.

A part is stored once; adding it again, as after a stop, changes nothing. Readers merge all
parts. Now and then the merged rows are stored as a snapshot as well, so a reader opens one
snapshot and the few parts after it, however long the table has been growing.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.plans.ledger import RunLedger

SNAPSHOT_EVERY = 16


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges rows with equal keys by adding up their other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in rows.columns if c not in keys])


class GrowingTable:
    """Parts and snapshots under ``folder``.

    ``merge`` must give the same rows for merged parts as for the parts themselves, in any
    order. Without it, parts are only put together and need no snapshots. Without ``schema``,
    a table that has no part yet can't be read. An object knows the parts that were there when
    it was made, and its own.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None,
                 merge: Callable[[DataFrame], DataFrame] | None = None, every: int = SNAPSHOT_EVERY):
        self.spark, self.schema, self.merge, self.every = spark, schema, merge, every
        self.ledger = RunLedger(spark, folder)
        self.done = self.ledger.completed()

    def _stored(self) -> tuple[dict[int, str], dict[int, str]]:
        """Folders of the parts and of the snapshots, by number."""
        parts, snapshots = ({int(step.split("/")[1]): path for step, path in self.done.items() if step.startswith(kind)}
                            for kind in ("part/", "snapshot/"))
        return parts, snapshots

    def next_number(self) -> int:
        """The number after the last part's."""
        return max(self._stored()[0], default=-1) + 1

    def part(self, number: int) -> DataFrame:
        """The rows of one part."""
        return self.spark.read.parquet(self._stored()[0][number])

    def read(self, before: float = math.inf) -> DataFrame:
        """The merged rows of all parts, or of those with a number below ``before``."""
        parts, snapshots = self._stored()
        last = max((n for n in snapshots if n < before), default=-1)
        paths = [snapshots[last]] if last >= 0 else []
        paths += [path for n, path in sorted(parts.items()) if last < n < before]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored under {self.ledger.run_dir}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        rows = reader.parquet(*paths)
        return self.merge(rows) if self.merge else rows

    def add(self, number: int, rows: DataFrame) -> None:
        """Store ``rows`` as part ``number``, unless that part is already there."""
        self._store(f"part/{number}", rows)
        if self.merge and (number + 1) % self.every == 0:
            self._store(f"snapshot/{number}", self.read(number + 1))

    def _store(self, step: str, rows: DataFrame) -> None:
        self.done[step] = self.ledger.run(step, rows.write.parquet, self.done)
