"""Column expressions against plain-Python statements of the same rules, on
random strings made from the characters that matter (spaces, tabs, carriage
returns, signs, digits, underscores, letters, non-ASCII letters and digits)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewcast.functions import (
    bucket_of,
    fields,
    strict_long,
    title_token_array,
    valid_title,
)

ALPHABET = " \t\r_+-0123456789aZ:%é٣"
lines = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_fields(line):
    """Single-space split with trailing empty fields dropped."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts or [""]


def strict(text):
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII) is None:
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def tokens(title):
    stripped = title.rstrip("_")
    if stripped == "" and title != "":
        return []
    return stripped.split("_")


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s STRING")


@SETTINGS
@given(values=lines)
def test_fields_split_like_single_space_split(spark, values):
    got = [r[0] for r in frame(spark, values).select(fields("s")).collect()]
    assert got == [split_fields(v) for v in values]


@SETTINGS
@given(values=lines)
def test_strict_integers(spark, values):
    got = [r[0] for r in frame(spark, values).select(strict_long("s")).collect()]
    assert got == [strict(v) for v in values]


@SETTINGS
@given(values=lines)
def test_title_validity_and_tokens(spark, values):
    rows = frame(spark, values).select(valid_title("s"), title_token_array("s")).collect()
    for value, (valid, toks) in zip(values, rows):
        assert valid == (re.fullmatch(r"[A-Za-z0-9_]*", value, flags=re.ASCII) is not None)
        assert toks == tokens(value)


@SETTINGS
@given(views=st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1,
                      max_size=40), width=st.sampled_from([1, 10, 100, 7]))
def test_buckets_truncate_toward_zero(spark, views, width):
    df = spark.createDataFrame([(v,) for v in views], "v BIGINT")
    got = [r[0] for r in df.select(bucket_of("v", width)).collect()]
    assert got == [(abs(v) // width) * (1 if v >= 0 else -1) for v in views]


def test_file_hour_is_utc_in_any_session_zone(spark):
    from datetime import datetime, timezone

    from viewcast.functions import file_day, file_hour
    names = frame(spark, ["pagecounts-20260302-130000-017.gz", "projectcounts-x", "pagecounts-1"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = names.select(F.unix_timestamp(file_hour("s")), file_day("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = int(datetime(2026, 3, 2, 13, tzinfo=timezone.utc).timestamp())
    assert [tuple(r) for r in rows] == [(want, "20260302"), (None, ""), (None, "")]
