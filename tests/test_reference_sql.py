"""Each named batch query against its reference SQL, run in DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_tables
from conftest import data_dir
from viewcast.plans import queries
from viewcast.plans.reference_sql import reference_sql

SQL = reference_sql()
BATCH = sorted(n for n in SQL if hasattr(queries, n) and n != "hourly_backfill_train")
# Queries whose inputs carry nulls, copies and repeated keys in the odd tables.
ODD = ["parse_log_records", "quarantine_log_lines", "log_validation_summary", "train_job",
       "validate_model_export", "publish_job", "import_bucket_totals", "ground_truth_job",
       "popular_title_forecast", "profile_job", "hourly_profile",
       "vocabulary_stats", "sample_popular_titles", "stored_model_forecast_popular"]


@pytest.fixture(scope="module")
def small():
    return duckdb_tables(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd():
    return duckdb_tables(data_dir("odd"))


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference(spark, small, name):
    folder = data_dir("sf0.001")
    assert compare(getattr(queries, name)(spark, folder), small, SQL[name]) is None


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_rows(spark, odd, name):
    folder = data_dir("odd")
    assert compare(getattr(queries, name)(spark, folder), odd, SQL[name]) is None
