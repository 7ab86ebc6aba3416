"""Single rules against answers worked out by hand."""

from pyspark.sql import functions as F

from viewcast.operators import features, model, quality
from viewcast.operators.joins import is_small
from viewcast.sources import store
from viewcast.sources.logs import LINES_SCHEMA


def test_a_title_listed_twice_is_drawn_more_easily(spark):
    # First 32 bits of md5("42:Ape") are 0.0155 of their range, of "42:Ram" 0.0811 and of "42:Cub" 0.1124. A title
    # is kept below 0.0476 when listed once, below 0.0929 when twice and below 0.1361 when three times.
    draw = lambda *titles: {r["title"] for r in features.sample_titles(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    assert draw("Ape", "Ram", "Cub") == {"Ape"}
    assert draw("Ape", "Ram", "Ram", "Cub", "Cub") == {"Ape", "Ram"}
    assert draw("Cub", "Cub", "Cub") == {"Cub"}


def test_every_broken_law_of_a_model_is_counted(spark):
    likelihoods = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 0.5), ("c", 1, 9.0), ("d", 1, 4.0)], "word string, bucket int, inverse_p double")
    totals = spark.createDataFrame([(1, 4)], "bucket int, total long")
    vocabulary = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    assert tuple(model.model_invariants(likelihoods, totals, vocabulary, 7).first()) == (1, 2, 3)


def test_quarantined_lines_and_their_summary(spark):
    texts = ["en A 5 1", "en A 5", "en A:B 5 1", "en A x 1", "en A 3000000000 1"]
    lines = spark.createDataFrame([("pagecounts-1", i, t, None) for i, t in enumerate(texts)], LINES_SCHEMA).drop("landed_at")
    reasons = {r["line_no"]: r["reason"] for r in quality.quarantine_lines(lines).collect()}
    assert reasons == {1: "field_count", 2: "invalid_title", 3: "views_not_integer", 4: "views_over_32_bits"}
    assert tuple(quality.validation_summary(lines.unionAll(lines)).first()) == ("pagecounts-1", 5, 1, 1, 1, 1, 1)


def test_arrays_count_towards_the_size_of_a_broadcast(spark):
    flags = spark.range(10).select("id", F.array_repeat(F.lit(True), 100_000).alias("flags"))
    assert not is_small(flags, max_bytes=500_000) and is_small(flags, max_bytes=10_000_000)
    assert is_small(flags.select("id"), max_bytes=100)


def test_looking_up_an_absent_word_reads_no_rows(spark, scratch):
    words = spark.range(400_000).selectExpr("md5(string(id)) AS word", "1 AS bucket", "2.0D AS inverse_p")
    store.publish_model(spark, scratch, words)

    def rows_read(word):
        found = store.lookup_model_words(store.read_stored_likelihoods(spark, scratch), [word])
        rows = found.collect()
        leaf = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return len(rows), leaf.metrics().apply("numOutputRows").value()

    there = words.first()["word"]
    absent = there[:-1] + ("0" if there[-1] != "0" else "1")     # within the range of the same file
    assert rows_read(there)[0] == 1 and rows_read(there)[1] > 0
    assert rows_read(absent) == (0, 0)
