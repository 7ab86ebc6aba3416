"""Jobs that carry a model from training to use: by text export, or only if it proves better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import evaluation, ranges, scoring
from viewcast.operators.best_bucket import best_buckets
from viewcast.operators.features import view_buckets
from viewcast.operators.model import Model, train_model
from viewcast.plans import jobs, pipeline
from viewcast.session import reliable_checkpoint
from viewcast.sources import model_text, store
from viewcast.sources.logs import LOG_PREFIX, name_hour

COMPARISON_SCHEMA = "model STRING, titles BIGINT, forecast BIGINT, hits BIGINT, published BOOLEAN"


def load_export(spark: SparkSession, out: str) -> Model:
    """The model that ``jobs.train_job`` exported to ``out``, with the settings stored beside it."""
    model = jobs.stored_model(spark, model_text.read_model_text(spark, f"{out.rstrip('/')}/export"))
    settings = spark.read.parquet(f"{out.rstrip('/')}/metadata").first()
    return Model(model.likelihoods, model.totals, settings["vocab_size"], settings["width"],
                 settings["max_word_length"], settings["records"])


def forecast_with_export(spark: SparkSession, lines: DataFrame, titles: DataFrame, out: str, max_len: int) -> DataFrame:
    """Train with words of up to ``max_len`` characters, export to ``out``, and forecast from the export alone.

    A log without training records exports no model, and nothing is forecast.
    """
    trained = jobs.train_job(spark, lines, out, max_len=max_len)
    if not trained.record_count():
        return scoring.predict_titles(titles, trained)
    return scoring.predict_titles(titles, load_export(spark, out))


def _tested(model: Model, means: DataFrame) -> tuple[int, int]:
    """How many titles of ``means`` the model forecasts, and how many of them rightly."""
    best = best_buckets(means, model).withColumn("rank", F.lit(1))
    compared = evaluation.forecast_vs_truth(best, means, model.width)
    return compared.agg(F.count(F.lit(1)), F.count_if("hit")).first()


def publish_if_better(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Publish a new model under ``root`` only if it forecasts the log's last day better than the stored one.

    The new model learns from the files of all other days. Both forecast the popular titles of
    the last day, and a hit is the bucket of a title's mean views on that day. With more
    hits, the new likelihoods, totals and settings replace the stored ones in one step;
    otherwise nothing changes. It fails when another model was published meanwhile.
    Returns a row per model: ``model, titles, forecast, hits, published``.
    """
    version = store.current_version(spark, root)
    stored = store.load_model(spark, root)
    day = F.to_date(name_hour("file_name"))
    last = lines.where(F.col("file_name").startswith(LOG_PREFIX)).agg(F.max(day)).first()[0]
    valid = pipeline.shared_valid_records(lines)
    is_last = F.coalesce(day == F.lit(last), F.lit(False))
    tested = valid.where(is_last)
    new = pipeline.train_on_valid(valid.where(~is_last))
    means = reliable_checkpoint(evaluation.average_views(
        tested, pipeline.popular_from_valid(tested).distinct(), deduplicate=False))
    titles = means.count()
    results = {"new": _tested(new, means) if new.record_count() else (0, 0), "stored": _tested(stored, means)}
    winner = "new" if results["new"][1] > results["stored"][1] else "stored"
    if winner == "new":
        store.publish_model(spark, root, new.likelihoods, new.totals, new.metadata(spark), replaces=version)
    return spark.createDataFrame([(name, titles, *found, name == winner) for name, found in results.items()], COMPARISON_SCHEMA)


def balanced_range_forecast(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Train on ranges with equally many records, publish the model and forecast the popular titles.

    The ranges are stored with the model. Returns ``title, rank, lower_views, upper_views, log_score``.
    """
    valid = pipeline.shared_valid_records(lines)
    training = view_buckets(valid)
    labelled = reliable_checkpoint(ranges.label_ranges(training, ranges.range_borders(training)))
    limits = reliable_checkpoint(ranges.range_limits(labelled))
    model = train_model(labelled, pipeline.vocab_size_of(valid))
    store.publish_tables(spark, root, {
        "likelihoods": (store.sorted_model_table(model.likelihoods), None), "totals": (model.totals, None),
        "metadata": (model.metadata(spark), None), "ranges": (limits, None)})
    ranked = scoring.predict_titles(pipeline.popular_from_valid(valid), model)
    return ranked.join(F.broadcast(limits), "bucket").select("title", "rank", "lower_views", "upper_views", "log_score")
