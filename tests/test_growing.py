"""Growing tables keep their sums over snapshots and repeated parts; bitmaps tell new lines from landed ones."""

import pytest

from viewcast.plans.growing import GrowingTable, sum_by

FILE = "pagecounts-20260302-{:02}0000.gz"


def test_sums_hold_over_snapshots_and_repeated_parts(spark, scratch):
    table = GrowingTable(spark, scratch, "word STRING, n BIGINT", sum_by("word"), every=3)
    assert table.read().count() == 0 and table.next_number() == 0
    for number in range(7):
        for _ in range(2):     # the second attempt changes nothing
            table.add(number, spark.createDataFrame([("a", 1), (None, number)], "word STRING, n BIGINT"))
    assert {tuple(r) for r in table.read().collect()} == {("a", 7), (None, 21)}
    assert {tuple(r) for r in table.read(before=4).collect()} == {("a", 4), (None, 6)}
    snapshots = table._stored()[1]
    assert sorted(snapshots) == [2, 5]
    assert {tuple(r) for r in spark.read.parquet(snapshots[5]).collect()} == {("a", 6), (None, 15)}
    assert table.next_number() == 7


def test_a_table_without_parts_or_schema_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        GrowingTable(spark, scratch).read()
