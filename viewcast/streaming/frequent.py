"""Titles that draw a notable share of all views, kept current in bounded space.

At most ``COUNTERS`` titles have a counter. When a micro-batch brings more, the largest
value that does not fit is taken from every counter and titles left without views go. Each
such cut removes as much from more than ``COUNTERS`` titles at once, so all cuts together stay
below ``1 / COUNTERS`` of all views, and no counter is further than that from the truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewcast.operators.features import valid_title_records, with_int32_views
from viewcast.plans.ledger import RunLedger
from viewcast.session import reliable_checkpoint
from viewcast.sources.logs import parse_lines
from viewcast.streaming.landed import start_new_lines

COUNTERS = 200_000
SHARE = 0.0001           # titles from this share of all views on are reported
TOLERANCE = 0.05         # of that share; a title further below it is not reported
# ``views`` and ``cut`` of the row without a title are the sums over the whole stream.
STATE_SCHEMA = "title STRING, views BIGINT, cut BIGINT"


def add_views(stored: DataFrame, new: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The counters after adding the views of ``new(title, views)`` to ``stored``."""
    rows = stored.select("title", "views").unionByName(new.select("title", F.col("views").cast("bigint").alias("views")))
    summed = reliable_checkpoint(rows.where("title IS NOT NULL").groupBy("title").agg(F.sum("views").alias("views")))
    most = summed.select("views").orderBy(F.desc("views")).limit(counters + 1)
    count, least = most.agg(F.count(F.lit(1)), F.min("views")).first()
    cut = least if count > counters else 0
    before = stored.where("title IS NULL").select("views", "cut")
    totals = before.unionByName(new.select(F.col("views").cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("cut")))
    totals = totals.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"), (F.coalesce(F.sum("cut"), F.lit(0)) + cut).alias("cut"))
    kept = summed.where(F.col("views") > cut).select("title", (F.col("views") - cut).alias("views"), F.lit(0).cast("bigint").alias("cut"))
    return kept.unionByName(totals.select(F.lit(None).cast("string").alias("title"), "views", "cut"))


def _batches(ledger: RunLedger) -> dict[int, str]:
    """Stored counters by micro-batch; of a repeated batch only the first that was recorded."""
    return {int(step.removeprefix("batch-")): path for step, path in ledger.completed().items()}


def start_frequent_titles(lines: DataFrame, out: str, checkpoint: str, counters: int = COUNTERS) -> StreamingQuery:
    """Count the positive 32-bit views of valid titles as log lines land, each line once.

    Every micro-batch stores new counters, made from those of the batch before. A batch
    repeated after a stop starts from the same ones, so no line is lost or counted twice.
    """
    def merge(new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        records = with_int32_views(valid_title_records(parse_lines(new))).where("views > 0")
        ledger = RunLedger(spark, out)
        earlier = {n: path for n, path in _batches(ledger).items() if n < batch_id}
        stored = (spark.read.parquet(earlier[max(earlier)]) if earlier else spark.createDataFrame([], STATE_SCHEMA))
        sums = reliable_checkpoint(records.groupBy("title").agg(F.sum("views").alias("views")))
        ledger.run(f"batch-{batch_id}", add_views(stored, sums, counters).write.parquet)

    return start_new_lines(lines, merge, out, checkpoint)


def read_frequent_titles(spark: SparkSession, out: str, share: float = SHARE) -> DataFrame:
    """``title, total_views`` of every title with at least ``share`` of all views.

    Titles down to ``TOLERANCE`` below that share may appear as well, none below.
    """
    done = _batches(RunLedger(spark, out))
    if not done:
        return spark.createDataFrame([], "title STRING, total_views BIGINT")
    counters = spark.read.parquet(done[max(done)])
    total = counters.where("title IS NULL").first()["views"]
    return counters.where(F.col("title").isNotNull() & (F.col("views") >= total * share * (1 - TOLERANCE))).select(
        "title", F.col("views").alias("total_views"))
