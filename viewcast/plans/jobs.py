"""The batch jobs of the log-to-forecast workflow, each a Spark plan with outputs.

    logs ─┬─ profile ────────► max views, longest word
          ├─ vocabulary ─────► words, V
          ├─ train ──────────► likelihoods + totals (text export) ─► publish ─► stored model
          ├─ pick titles ────► popular-title list ─► sample ─► predict ─► ranked buckets
          └─ ground truth ───► mean views per listed title

Every job takes its inputs as DataFrames and its output locations as paths,
and returns the result as a DataFrame. Results that are both written and
returned are checkpointed first, so they are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import file_day
from viewcast.operators import corpus, evaluation, scoring
from viewcast.operators.features import DEFAULT_MAX_LEN, DEFAULT_WIDTH, sample_titles
from viewcast.operators.model import FIXED_VOCAB_SIZE, Model
from viewcast.plans import pipeline
from viewcast.plans.ledger import RunLedger
from viewcast.sources import model_text, store
from viewcast.sources.logs import LOG_PREFIX
from viewcast.sources.titles import load_titles
from viewcast.session import reliable_checkpoint


def profile_job(lines: DataFrame, out: str) -> DataFrame:
    """Profile the log and write ``max_views longest_word length`` as one line."""
    profile = reliable_checkpoint(corpus.corpus_profile(pipeline.log_records(lines)))
    store.write_report(profile.coalesce(1), out, " ")
    return profile


def vocabulary_job(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the distinct title words, one per line, and the vocabulary statistics.

    Returns ``(words, stats)``; the stats are also written to ``<out>_stats``. The log
    is parsed once for both.
    """
    valid = pipeline.shared_valid_records(lines)
    words = reliable_checkpoint(corpus.vocabulary(valid))
    store.write_report(words, out)
    stats = reliable_checkpoint(corpus.vocabulary_stats(valid))
    store.write_report(stats.coalesce(1), f"{out.rstrip('/')}_stats", " ")
    return words, stats


def export_model(spark: SparkSession, model: Model, out: str) -> None:
    """Write RANGE and TOTAL text under ``<out>/export`` and settings under ``<out>/metadata``."""
    lines = model_text.model_text_lines(model.likelihoods, model.totals)
    model_text.write_model_text(lines, f"{out.rstrip('/')}/export")
    model.metadata(spark).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/metadata")


def train_job(spark: SparkSession, lines: DataFrame, out: str, width: int = DEFAULT_WIDTH,
              max_len: int = DEFAULT_MAX_LEN, vocab_size: int | None = None) -> Model:
    """Train on the log and export the model as text, with its settings beside it."""
    model = pipeline.train_on_log(lines, width, max_len, vocab_size)
    export_model(spark, model, out)
    return model


def published_likelihoods(model_lines: DataFrame) -> DataFrame:
    """Likelihoods of an export, one row per (word, bucket), the smallest value kept."""
    imported = model_text.import_likelihoods(model_lines)
    return imported.groupBy("word", "bucket").agg(F.min("inverse_p").alias("inverse_p"))


def publish_job(spark: SparkSession, model_lines: DataFrame, root: str,
                vocab_size: int = FIXED_VOCAB_SIZE) -> DataFrame:
    """Load an export's likelihood lines (and totals) as the new stored model.

    An unparsable three-field line fails the job before anything is published.
    """
    likelihoods = reliable_checkpoint(published_likelihoods(model_lines))
    totals = reliable_checkpoint(model_text.import_bucket_totals(model_lines))
    model = Model(likelihoods, totals, vocab_size)
    store.publish_model(spark, root, likelihoods, totals, model.metadata(spark))
    return store.read_stored_likelihoods(spark, root)


def publish_trained_model(spark: SparkSession, lines: DataFrame, root: str,
                          width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train on the log and publish likelihoods, totals and settings as one model."""
    model = pipeline.train_on_log(lines, width)
    store.publish_model(spark, root, model.likelihoods, model.totals, model.metadata(spark))
    return store.read_stored_likelihoods(spark, root)


def pick_titles_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the popular-title list, one title per popular line."""
    store.write_report(pipeline.pick_titles(lines), out)
    # Popular titles are plain ASCII words, so the text reads back exactly.
    return spark.read.text(out).select(F.col("value").alias("title"))


def ground_truth_job(lines: DataFrame, title_lists: DataFrame, out: str) -> DataFrame:
    """Write ``title<TAB>mean`` for every listed title seen with 32-bit views."""
    titles = load_titles(title_lists, clean=False)
    means = evaluation.average_views(pipeline.records_with_views(lines), titles)
    result = reliable_checkpoint(means.select("title", "avg_views"))
    store.write_report(result, out, "\t")
    return result


def stored_model(spark: SparkSession, model_lines: DataFrame,
                 vocab_size: int = FIXED_VOCAB_SIZE) -> Model:
    """A model read from an export: published likelihoods and summed totals.

    Fails when the export has no likelihoods or no totals at all.
    """
    likelihoods = reliable_checkpoint(published_likelihoods(model_lines))
    totals = reliable_checkpoint(model_text.import_bucket_totals(model_lines))
    if likelihoods.isEmpty():
        raise FileNotFoundError("the model export holds no likelihoods")
    if totals.isEmpty():
        raise FileNotFoundError("the model export holds no bucket totals")
    return Model(likelihoods, totals, vocab_size)


def predict_job(spark: SparkSession, title_lists: DataFrame, model_lines: DataFrame,
                out: str, fraction: float = 0.04758, seed: int = 42,
                vocab_size: int = FIXED_VOCAB_SIZE) -> DataFrame:
    """Rank buckets for a seeded sample of listed titles with an exported model.

    Each sampled title is scored once; its buckets are written best first.
    """
    model = stored_model(spark, model_lines, vocab_size)
    sampled = sample_titles(load_titles(title_lists, clean=True), fraction, seed)
    ranked = scoring.predict_titles(sampled, model)
    store.write_predictions(ranked, out)
    return spark.read.parquet(out)


def stored_valid_records(spark: SparkSession, lines: DataFrame, run_dir: str) -> DataFrame:
    """The log's valid records, each line once, as a step of the run in ``run_dir``."""
    return spark.read.parquet(RunLedger(spark, run_dir).run("valid_records", pipeline.valid_records(lines).write.parquet))


def retrain_and_forecast(spark: SparkSession, lines: DataFrame, run_dir: str,
                         fraction: float = 0.04758, seed: int = 42) -> DataFrame:
    """Train, export, publish, pick and sample titles, predict and store predictions.

    Steps are recorded in a run ledger, so a rerun of the same ``run_dir``
    after a stop resumes at the first unfinished step and gives the same
    outputs. The first step stores the log's valid records, from which the
    others work, so the log is parsed once.
    """
    ledger = RunLedger(spark, run_dir)
    done = ledger.completed()
    valid = stored_valid_records(spark, lines, run_dir)
    model_root = f"{run_dir.rstrip('/')}/model"

    def train(path: str) -> None:
        export_model(spark, pipeline.train_on_valid(valid), path)

    export_dir = ledger.run("export", train, done)

    def publish(path: str) -> None:
        exported = model_text.read_model_text(spark, f"{export_dir}/export")
        meta = spark.read.parquet(f"{export_dir}/metadata")
        likelihoods = published_likelihoods(exported)
        totals = model_text.import_bucket_totals(exported)
        store.publish_model(spark, model_root, likelihoods, totals, meta)
        spark.createDataFrame([(store.current_version(spark, model_root),)], "version STRING") \
            .write.mode("errorifexists").json(path)

    ledger.run("publish", publish, done)

    titles_dir = ledger.run("popular_titles",
                            lambda path: store.write_report(pipeline.popular_from_valid(valid), path), done)

    def predict(path: str) -> None:
        model = store.load_model(spark, model_root)
        picked = spark.read.text(titles_dir).select(F.col("value").alias("title"))
        ranked = scoring.predict_titles(sample_titles(picked, fraction, seed), model)
        store.write_predictions(ranked, path)

    predictions_dir = ledger.run("predictions", predict, done)
    ledger.run("predictions_per_title", lambda path: store.write_predictions(
        spark.read.parquet(predictions_dir), path, per_title=True), done)
    return spark.read.parquet(predictions_dir)


def sampled_means(valid: DataFrame, fraction: float = 0.04758, seed: int = 42) -> DataFrame:
    """Observed mean views of the sampled popular titles among stored valid records."""
    sampled = sample_titles(pipeline.popular_from_valid(valid), fraction, seed)
    return evaluation.average_views(valid, sampled, deduplicate=False)


def forecast_vs_truth(spark: SparkSession, lines: DataFrame, run_dir: str) -> DataFrame:
    """Top predicted bucket of each sampled popular title against its observed mean."""
    predictions = retrain_and_forecast(spark, lines, run_dir)
    means = sampled_means(stored_valid_records(spark, lines, run_dir))
    return evaluation.forecast_vs_truth(predictions, means)


def popular_title_forecast(lines: DataFrame, vocab_size: int | None = None) -> DataFrame:
    """Train on the log and rank the buckets of every popular title of the log.

    The model and the titles come from one checkpointed pass over the log.
    """
    valid = pipeline.shared_valid_records(lines)
    model = pipeline.train_on_valid(valid, vocab_size=vocab_size)
    return scoring.predict_titles(pipeline.popular_from_valid(valid), model)


def popular_title_means(lines: DataFrame) -> DataFrame:
    """Observed mean views of every distinct popular title of the log.

    Popular titles are valid, so their records are exactly the valid records
    with those titles: titles and means come from one pass over the log.
    """
    valid = pipeline.shared_valid_records(lines)
    titles = pipeline.popular_from_valid(valid).distinct()
    return evaluation.average_views(valid, titles, deduplicate=False)


COMPARISON_SCHEMA = ("title STRING, predicted_bucket INT, avg_views DOUBLE, actual_bucket INT, "
                     "hit BOOLEAN")


def held_out_forecast(lines: DataFrame) -> DataFrame:
    """Forecast the last day of the log with a model trained on the days before it.

    The held-out day is the latest ``yyyyMMdd`` day in the file names (UTC). The
    model is trained on earlier files only; the titles are the distinct
    popular titles of the held-out day, and each forecast's rank-1 bucket is
    compared with the bucket of the title's mean views on that day, so the
    accuracy is measured on lines the model never saw.
    """
    day = file_day("file_name")
    last = lines.where(F.col("file_name").startswith(LOG_PREFIX)).agg(F.max(day)).first()[0]
    if not last:
        return lines.sparkSession.createDataFrame([], COMPARISON_SCHEMA)
    valid = pipeline.shared_valid_records(lines)
    model = pipeline.train_on_valid(valid.where(day < F.lit(last)))
    held_out = valid.where(day >= F.lit(last))
    titles = pipeline.popular_from_valid(held_out).distinct()
    predictions = scoring.predict_titles(titles, model)
    means = evaluation.average_views(held_out, titles, deduplicate=False)
    return evaluation.forecast_vs_truth(predictions, means)
