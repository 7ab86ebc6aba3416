"""Hourly views, rising titles and the landing audit, with answers worked by hand."""

from viewcast.plans import popularity
from viewcast.sources.logs import LINES_SCHEMA

HOUR = "pagecounts-20260302-{:02}0000.gz"


def log(spark, *rows):
    rows = [(HOUR.format(h) if isinstance(h, int) else h, no, line, None) for h, no, line in rows]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_titles_rise_over_the_hour_before(spark):
    lines = log(spark, (1, 1, "en A 10 1"), (1, 1, "en A 10 1"), (2, 1, "en A 15 1"), (2, 2, "de A 5 1"), (2, 3, "en B 10 1"),
                (2, 4, "en a 10 1"), (4, 1, "en A 99 1"), (2, 5, "en C 3000000000 1"), ("pagecounts-20261340-99.gz", 1, "en A 7 1"))
    hourly = popularity.hourly_views(lines)
    rows = {(r["title"], r["file_hour"] and r["file_hour"].hour): (r["records"], r["total_views"])
            for r in hourly.selectExpr("title", "file_hour", "records", "total_views").collect()}
    assert rows == {("A", 1): (1, 10), ("A", 2): (2, 20), ("B", 2): (1, 10), ("a", 2): (1, 10), ("A", 4): (1, 99),
                    ("A", None): (1, 7)}
    rising = sorted((r["rank"], r["title"], r["total_views"], r["rise"]) for r in popularity.rising_titles(hourly).collect())
    assert rising == [(1, "A", 20, 10), (2, "B", 10, 10), (3, "a", 10, 10)]


def test_audit_names_every_kind_of_file(spark):
    lines = log(spark, (1, 1, "é"), (1, 2, "x"), (1, 2, "x"), (2, 1, "x"), (3, 1, "x"), ("projectcounts-1", 1, "x"))
    manifest = spark.createDataFrame([(HOUR.format(1), 2, 5), (HOUR.format(2), 2, 4), (HOUR.format(5), 1, 2), ("projectcounts-1", 1, 2)],
                                     "file_name string, line_count long, byte_count long")
    status = {r["file_name"]: r["status"] for r in popularity.landing_audit(lines, manifest).collect()}
    assert status == {HOUR.format(1): "complete", HOUR.format(2): "mismatch", HOUR.format(3): "unlisted", HOUR.format(5): "missing"}
