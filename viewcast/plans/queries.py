"""Named queries over a folder of tables.

Each function takes a session and a folder holding ``pagecount_lines``,
``title_lists`` and ``model_lines`` as Parquet, and returns a DataFrame.
Queries that also write outputs put them in a new folder under the shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import best_bucket, corpus, evaluation, features, model, quality, scoring
from viewcast.operators.model import FIXED_VOCAB_SIZE
from viewcast.plans import incremental, jobs, periods, pipeline, releases
from viewcast.session import checkpoint_dir, reliable_checkpoint, table_path, work_dir
from viewcast.sources import logs, model_text, store
from viewcast.sources.logs import once_per_line


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pagecount_lines"))


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "title_lists"))


def _model_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "model_lines"))


def _out(spark: SparkSession, name: str) -> str:
    checkpoint_dir(spark)
    return work_dir(spark, name)


# Sources and record filters -------------------------------------------------

def scan_pagecount_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the ``pagecounts-*`` files, each line once."""
    return logs.scan_pagecount_files(_lines(spark, folder))


def parse_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed four-field records of the log."""
    return logs.parse_log_records(_lines(spark, folder))


def valid_title_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose title is ASCII letters, digits and underscores."""
    recs = features.valid_title_records(pipeline.log_records(_lines(spark, folder)))
    return once_per_line(recs)


def view_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Training records labelled with their view bucket (width 100)."""
    return pipeline.training_records(_lines(spark, folder))


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each distinct valid log title."""
    return features.title_tokens(pipeline.log_titles(_lines(spark, folder)))


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 1-to-10-character words of each training record."""
    return features.title_features(pipeline.training_records(_lines(spark, folder)))


def title_word_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every 1-to-10-character word occurrence in valid log titles."""
    return features.title_word_occurrences(pipeline.valid_records(_lines(spark, folder)))


def sample_popular_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample of the popular-title list (p = 0.04758, seed 42)."""
    return features.sample_titles(pipeline.pick_titles(_lines(spark, folder)))


# Data quality ---------------------------------------------------------------

def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that cannot be training records, with the first reason; also
    written to their own table."""
    bad = quality.quarantine_lines(logs.scan_pagecount_files(_lines(spark, folder)))
    out = _out(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def log_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, training records and quarantined lines by reason."""
    return quality.validation_summary(logs.log_lines(_lines(spark, folder)))


def validate_model_export(spark: SparkSession, folder: str) -> DataFrame:
    """Model export lines that break the model's laws."""
    return quality.validate_model_export(_model_lines(spark, folder))


# Corpus statistics ----------------------------------------------------------

def profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest views and longest title word, written as a one-line report."""
    return jobs.profile_job(_lines(spark, folder), _out(spark, "profile"))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of each log file on its own."""
    return corpus.hourly_profile(logs.log_lines(_lines(spark, folder)))


def vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct title words, written one per line with the vocabulary statistics."""
    words, _ = jobs.vocabulary_job(_lines(spark, folder), _out(spark, "vocabulary"))
    return words


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact vocabulary size and word occurrence count."""
    return corpus.vocabulary_stats(pipeline.valid_records(_lines(spark, folder)))


def approx_vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size with the exact occurrence count."""
    return corpus.approx_vocabulary_stats(pipeline.valid_records(_lines(spark, folder)))


# Model ----------------------------------------------------------------------

def bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Training records per view bucket."""
    return model.bucket_totals(pipeline.training_records(_lines(spark, folder)))


def word_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training records per (bucket, word)."""
    feats = features.title_features(pipeline.training_records(_lines(spark, folder)))
    return model.word_bucket_counts(feats)


def word_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed inverse likelihood ``N_k / c(w, k)`` of each observed pair."""
    counts = model.bucket_word_counts(pipeline.training_records(_lines(spark, folder)))
    words, totals = model.split_counts(reliable_checkpoint(counts))
    return model.word_likelihoods(words, totals)


def bucket_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse prior ``N / N_k`` of each bucket."""
    totals = model.bucket_totals(pipeline.training_records(_lines(spark, folder)))
    return model.bucket_priors(reliable_checkpoint(totals))


def model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The settings stored with a model trained on the log."""
    root = _out(spark, "model")
    jobs.publish_trained_model(spark, _lines(spark, folder), root)
    return spark.read.parquet(f"{store.current_version(spark, root)}/metadata")


def train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the log and export RANGE and TOTAL text; returns the likelihoods."""
    trained = jobs.train_job(spark, _lines(spark, folder), _out(spark, "train"))
    return trained.likelihoods.select("word", "bucket", "inverse_p")


def train_fine_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Train with view buckets of width 10 and export it as text."""
    trained = jobs.train_job(spark, _lines(spark, folder), _out(spark, "train-fine"), width=10)
    return trained.likelihoods.select("word", "bucket", "inverse_p")


def export_model_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text export of the model trained on the log, as ``dataset, line``."""
    out = _out(spark, "export")
    jobs.train_job(spark, _lines(spark, folder), out)
    exported = spark.read.text(f"{out}/export")
    return exported.select(F.col("dataset"), F.col("value").alias("line"))


def model_invariants_check(spark: SparkSession, folder: str) -> DataFrame:
    """Law violations of the model trained on the log; all zero when correct."""
    valid = pipeline.shared_valid_records(_lines(spark, folder))
    trained = pipeline.train_on_valid(valid)
    vocab = corpus.vocabulary(valid)
    n_training = features.view_buckets(valid).count()
    return model.model_invariants(trained.likelihoods, trained.totals, vocab, n_training)


def top_words_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most typical words of each bucket of the model trained on the log."""
    return model.top_words_per_bucket(pipeline.train_on_log(_lines(spark, folder)).likelihoods)


def publish_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the log and publish the model; returns the stored likelihoods."""
    return jobs.publish_trained_model(spark, _lines(spark, folder), _out(spark, "model"))


# Model exports --------------------------------------------------------------

def import_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood lines of the model export."""
    return model_text.import_likelihoods(_model_lines(spark, folder))


def import_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket totals of the model export, repeats summed."""
    return model_text.import_bucket_totals(_model_lines(spark, folder))


def publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the export's likelihoods as the stored model."""
    return jobs.publish_job(spark, _model_lines(spark, folder), _out(spark, "published"))


# Scoring --------------------------------------------------------------------


def popular_title_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the log and rank the buckets of every popular title of the log."""
    return jobs.popular_title_forecast(_lines(spark, folder))


def predict_popular_fixed_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """As the popular-title forecast, smoothed with the fixed vocabulary size."""
    return jobs.popular_title_forecast(_lines(spark, folder), vocab_size=FIXED_VOCAB_SIZE)


def stored_model_forecast_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Rank popular log titles with the exported model and the fixed vocabulary."""
    exported = jobs.stored_model(spark, _model_lines(spark, folder))
    return scoring.predict_titles(pipeline.pick_titles(_lines(spark, folder)), exported)


def predictions_per_title_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Popular-title forecasts stored one folder per title, read back."""
    out = _out(spark, "per-title")
    # The layout reads the forecasts twice: for the titles and for their buckets.
    store.write_predictions(reliable_checkpoint(jobs.popular_title_forecast(_lines(spark, folder))), out,
                            per_title=True)
    return store.read_predictions_layout(spark, out)


# Jobs -----------------------------------------------------------------------

def pick_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The popular-title list, written one title per line."""
    return jobs.pick_titles_job(spark, _lines(spark, folder), _out(spark, "picked"))


def predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked buckets for a seeded sample of listed titles with the exported model."""
    return jobs.predict_job(spark, _lists(spark, folder), _model_lines(spark, folder),
                            _out(spark, "predictions"))


def ground_truth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean views of each listed title, written as tab-separated text."""
    return jobs.ground_truth_job(_lines(spark, folder), _lists(spark, folder),
                                 _out(spark, "ground-truth"))


def retrain_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The full chain from log to stored predictions for sampled popular titles."""
    return jobs.retrain_and_forecast(spark, _lines(spark, folder), _out(spark, "chain"))


def popular_title_means(spark: SparkSession, folder: str) -> DataFrame:
    """Observed mean views of every distinct popular title of the log."""
    return jobs.popular_title_means(_lines(spark, folder))


def sampled_title_means(spark: SparkSession, folder: str) -> DataFrame:
    """Observed mean views of the sampled popular titles, written as text."""
    means = jobs.sampled_means(pipeline.shared_valid_records(_lines(spark, folder))).select("title", "avg_views")
    result = reliable_checkpoint(means)
    store.write_report(result, _out(spark, "sampled-means"), "\t")
    return result


def forecast_vs_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Top predicted bucket of each sampled popular title against its mean views."""
    return jobs.forecast_vs_truth(spark, _lines(spark, folder), _out(spark, "chain"))


def bucket_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled popular titles per (predicted bucket, actual bucket) pair."""
    comparison = jobs.forecast_vs_truth(spark, _lines(spark, folder), _out(spark, "chain"))
    return evaluation.bucket_confusion(comparison)


def held_out_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the log's last day from a model trained on the days before."""
    return jobs.held_out_forecast(_lines(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate and mean bucket error of the sampled popular titles' forecasts."""
    comparison = jobs.forecast_vs_truth(spark, _lines(spark, folder), _out(spark, "chain"))
    return evaluation.forecast_accuracy(comparison)


# Incremental ----------------------------------------------------------------

def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records partitioned by file hour, with a quarantine table beside them."""
    root = _out(spark, "ingest")
    incremental.ingest_log_files(spark, _lines(spark, folder), root)
    return incremental.read_ingested(spark, root)


def incremental_train_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts after merging every landed log file once, in landing order."""
    return incremental.merge_all_landed(spark, _lines(spark, folder), _out(spark, "merge"))


def hourly_backfill_train(spark: SparkSession, folder: str) -> DataFrame:
    """The model rebuilt one log hour at a time, oldest first."""
    return incremental.backfill_log(spark, _lines(spark, folder), _out(spark, "backfill"))


# Releases and periods -------------------------------------------------------

LONG_WORDS = 20
SAMPLE_SIZE = 100


def publish_if_better(spark: SparkSession, folder: str) -> DataFrame:
    """The exported model and one trained on all days but the last, compared on that day; the better one stays published."""
    root = _out(spark, "model")
    jobs.publish_job(spark, _model_lines(spark, folder), root)
    return releases.publish_if_better(spark, _lines(spark, folder), root)


def forecast_all_log_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The best bucket of every title of the log by the exported model."""
    stored = jobs.stored_model(spark, _model_lines(spark, folder))
    return best_bucket.best_buckets(pipeline.log_records(_lines(spark, folder)), stored)


def balanced_range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Popular titles forecast in view ranges that hold about equally many records."""
    return releases.balanced_range_forecast(spark, _lines(spark, folder), _out(spark, "balanced"))


def rolling_window_train(spark: SparkSession, folder: str) -> DataFrame:
    """The model of every three days of the log, from stored daily counts."""
    return periods.rolling_window_train(spark, _lines(spark, folder), _out(spark, "rolling"))


def vocabulary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size of every period of whole days, from stored hourly summaries."""
    return periods.vocabulary_by_period(reliable_checkpoint(periods.hourly_vocabulary(_lines(spark, folder))))


def fixed_size_title_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A hundred popular titles, drawn so that samples of separate logs can be merged."""
    popular = features.popular_records(pipeline.log_records(_lines(spark, folder)))
    return features.smallest_draws(features.title_draws(popular), SAMPLE_SIZE)
