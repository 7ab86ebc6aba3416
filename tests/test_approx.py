"""The vocabulary size estimate stays within 3% of the exact count."""

from conftest import data_dir
from viewcast.plans import queries


def test_estimate_within_three_percent(spark):
    folder = data_dir("sf0.01")
    exact = queries.vocabulary_stats(spark, folder).first()
    approx = queries.approx_vocabulary_stats(spark, folder).first()
    assert approx["token_count"] == exact["token_count"]
    assert abs(approx["vocab_size_estimate"] - exact["vocab_size"]) <= 0.03 * exact["vocab_size"]
