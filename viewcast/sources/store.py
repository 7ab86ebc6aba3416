"""Stored model and result sinks.

A published model lives under a root folder as versions. Each publish writes a
new version folder (likelihoods sorted by word then bucket, totals, metadata)
and then appends one record to ``<root>/_published``. Readers take the latest
record, so they switch to a new model only once it is completely written, and
no row of an earlier model is ever read again. Earlier versions stay on disk
for rollback; their retention is left to the operator.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from viewcast.operators.model import Model

PUBLISHED = "_published"
TASK_FOLDERS = 200       # title folders that one task writes
WORD_INDEX = {"parquet.bloom.filter.enabled#word": "true", "parquet.bloom.filter.expected.ndv#word": "1000000"}


def sorted_model_table(likelihoods: DataFrame) -> DataFrame:
    """Likelihoods range-partitioned by word and sorted by (word, bucket).

    Files then hold disjoint word ranges, so Parquet statistics let a word
    lookup skip every row group that cannot contain the word.
    """
    rows = likelihoods.select("word", "bucket", "inverse_p")
    return rows.repartitionByRange("word", "bucket").sortWithinPartitions("word", "bucket")


def publish_tables(spark: SparkSession, root: str,
                   tables: dict[str, tuple[DataFrame, list[str] | None]], replaces: str | None = None) -> str:
    """Write named tables as a new version under ``root`` and make it current.

    Each entry is ``name: (df, partition_columns)``. The version becomes
    visible only after every table is committed; returns its folder. With
    ``replaces``, it becomes current only if that folder still is.
    """
    version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
    folder = f"{root.rstrip('/')}/{version}"
    for name, (df, partition_by) in tables.items():
        # Word ranges of files tell a lookup where a word could be; Bloom filters, whether it is there.
        writer = df.write.mode("errorifexists").options(**WORD_INDEX if "word" in df.columns else {})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder}/{name}")
    if replaces and current_version(spark, root) != replaces:
        raise RuntimeError(f"another version was published under {root} meanwhile")
    record = spark.createDataFrame(
        [(version, int(time.time() * 1000))], "version STRING, published_ms BIGINT")
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{PUBLISHED}")
    return folder


def publish_model(spark: SparkSession, root: str, likelihoods: DataFrame,
                  totals: DataFrame | None = None, metadata: DataFrame | None = None,
                  replaces: str | None = None) -> str:
    """Publish a model as the new current version under ``root``; returns its folder.

    ``likelihoods`` must be unique on (word, bucket). See :func:`publish_tables` for ``replaces``.
    """
    tables: dict[str, tuple[DataFrame, list[str] | None]] = {
        "likelihoods": (sorted_model_table(likelihoods), None)}
    if totals is not None:
        tables["totals"] = (totals.select("bucket", "total"), None)
    if metadata is not None:
        tables["metadata"] = (metadata, None)
    return publish_tables(spark, root, tables, replaces)


def has_version(spark: SparkSession, root: str) -> bool:
    """True when something has been published under ``root``."""
    try:
        current_version(spark, root)
        return True
    except (AnalysisException, FileNotFoundError):
        return False


def current_version(spark: SparkSession, root: str) -> str:
    """Folder of the latest published version under ``root``."""
    records = spark.read.schema("version STRING, published_ms BIGINT").json(
        f"{root.rstrip('/')}/{PUBLISHED}")
    latest = records.orderBy(F.desc("published_ms"), F.desc("version")).select("version").first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return f"{root.rstrip('/')}/{latest[0]}"


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the current version under ``root``."""
    return spark.read.parquet(f"{current_version(spark, root)}/{name}")


def read_stored_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The current stored likelihood table: ``word, bucket, inverse_p``."""
    return spark.read.parquet(f"{current_version(spark, root)}/likelihoods")


def load_model(spark: SparkSession, root: str) -> Model:
    """Load the current model with its totals and settings from one root."""
    folder = current_version(spark, root)
    likelihoods = spark.read.parquet(f"{folder}/likelihoods")
    totals = spark.read.parquet(f"{folder}/totals")
    meta = spark.read.parquet(f"{folder}/metadata").first()
    return Model(likelihoods, totals, int(meta["vocab_size"]), int(meta["width"]),
                 int(meta["max_word_length"]), int(meta["records"]))


def lookup_model_words(stored: DataFrame, words: DataFrame | list[str]) -> DataFrame:
    """Stored rows, from every bucket, whose word equals an asked word.

    A short Python list becomes an ``IN`` filter pushed into the Parquet scan;
    a DataFrame of words becomes a semi join, so asking twice adds nothing.
    """
    if isinstance(words, list):
        return stored.where(F.col("word").isin(sorted(set(words))))
    asked = words.select("word").distinct()
    return stored.join(asked, "word", "left_semi")


def write_predictions(ranked: DataFrame, path: str, per_title: bool = False) -> None:
    """Store rankings. ``per_title=True`` makes one folder per title holding its
    buckets one per line, best first, without scores; otherwise Parquet.

    Titles can be longer than a folder's name may be, so a title's folder is named by
    its SHA-256 hash, and ``titles`` beside ``buckets`` lists the full title of each."""
    if not per_title:
        ranked.write.mode("errorifexists").parquet(path)
        return
    # One task per title writes one file per title folder, in rank order. Making folders takes
    # longer than writing their few bytes, so their number decides how many tasks share them.
    keyed = ranked.withColumn("title_key", F.sha2("title", 256))
    keyed.select("title_key", "title").distinct().write.mode("errorifexists").parquet(f"{path}/titles")
    titles = ranked.sparkSession.read.parquet(f"{path}/titles").count()
    laid_out = keyed.repartition(max(1, math.ceil(titles / TASK_FOLDERS)), "title_key").sortWithinPartitions("title_key", "rank")
    laid_out.select(F.col("bucket").cast("string").alias("value"), "title_key") \
        .write.mode("errorifexists").partitionBy("title_key").text(f"{path}/buckets")


def read_predictions_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-title layout back as ``title, rank, bucket``.

    Rank is the line's position in its title's file.
    """
    raw = spark.read.schema("value STRING, title_key STRING").text(f"{path}/buckets")
    positioned = raw.select(
        "title_key",
        F.col("value").cast("int").alias("bucket"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    order = Window.partitionBy("title_key").orderBy("_file", "_pos")
    ranked = positioned.select("title_key", F.row_number().over(order).alias("rank"), "bucket")
    return ranked.join(spark.read.parquet(f"{path}/titles"), "title_key").select("title", "rank", "bucket")


def write_report(df: DataFrame, path: str, sep: str = " ") -> None:
    """Write rows as headerless text, columns joined by ``sep``. Fails if the path exists."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).write.mode("errorifexists").text(path)
