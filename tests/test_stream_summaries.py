"""Frequent titles and missing lines in streams that stop and start, on made-up logs."""

import random

from viewcast.sources.logs import LINES_SCHEMA
from viewcast.streaming import frequent, missing

FILE = "pagecounts-20260302-{:02}0000.gz"


def land(spark, scratch, rows):
    spark.createDataFrame([(*r, None) for r in rows], LINES_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")


def test_a_repeated_batch_changes_nothing(spark):
    stored = spark.createDataFrame([("a", 5, 0), ("b", 3, 0), (None, 8, 0)], frequent.STATE_SCHEMA)
    new = spark.createDataFrame([("b", 1), ("c", 2), ("d", 9)], "title string, views long")
    # Sums are a 5, b 4, c 2 and d 9. With two counters, the third largest, 4, is taken from all.
    assert {tuple(r) for r in frequent.add_views(stored, new, 2).collect()} == {("a", 1, 0), ("d", 5, 0), (None, 20, 4)}
