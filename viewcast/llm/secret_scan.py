"""Secret scans that link the parts of multipart credentials.

Three kinds of span are reported wherever they occur: assignments of a secret
(``assign``), access identifiers (``access``) and long hexadecimal strings
(``hex``). Three weak kinds say little alone: user names (``user``), long opaque
tokens (``opaque``) and endpoints (``endpoint``). A weak candidate is reported only
when a part with another role starts at most ``REACH`` characters away in the same
document, since an identifier, a secret and an endpoint close together make a
usable credential. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

REACH = 200
# Kind: role, pattern, measured group and its least length. The order breaks ties of position.
BASE = {
    "assign": ("secret", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("identifier", r"AKIA[A-Z0-9]+", 0, 16),
    "hex": ("secret", r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "user": ("identifier", r"""(?i:\b(user|username|login|account|client_id))["']?\x20*[:=]\x20*["']?"""
                           r"""([A-Za-z0-9_.@-]+)""", 2, 3),
    "opaque": ("secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40,}={0,2}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": ("endpoint", r"""(?i:\b(https?|ftp|postgres|postgresql|mysql|redis|amqp|mongodb))"""
                             r"""://[^\s"'<>]+""", 0, 10),
}


def running_sums(numbers: Column) -> Column:
    """Sum of an array's numbers up to each one; each pass adds what stands 1, 2, 4, ... places before."""
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))))
    before = lambda sums, i, step: F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0))
    return F.aggregate(passes, numbers, lambda sums, step: F.transform(sums, lambda x, i: x + before(sums, i, step)))


def _spans(text: Column, kind: str, rank: int) -> Column:
    """Leftmost matches of a kind that do not overlap, as ``(start, rank, kind, end, role)``.

    The text between matches gives their positions, in code points.
    """
    role, pattern, group, least = {**BASE, **WEAK}[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    measured = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,role:string,size:int>>")
    ends = running_sums(F.zip_with(F.slice(gaps, 1, F.size(sizes)), sizes, lambda gap, size: gap + size))
    matches = F.arrays_zip(ends.alias("end"), sizes.alias("size"), measured.alias("part"))
    found = F.transform(F.filter(matches, lambda m: m["part"] >= least), lambda m: F.struct(
        (m["end"] - m["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        m["end"].alias("end"), F.lit(role).alias("role"), m["part"].alias("size")))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _linked(parts: DataFrame) -> DataFrame:
    """Weak spans with a part of another role in reach, per document row.

    Parts are dealt into tiles of ``REACH`` characters and each tile keeps only the
    first and last start per role, so the interval join probes three tiles and
    never pairs up the parts of a long document.
    """
    tile = F.floor(F.col("span.start") / REACH).cast("int")
    parts = parts.withColumn("tile", tile)
    tiles = (parts.groupBy("row", "tile", F.col("span.role").alias("role"))
             .agg(F.min("span.start").alias("first"), F.max("span.start").alias("last")))
    asked = parts.where(F.col("span.kind").isin(*WEAK)).withColumn(
        "tile", F.explode(F.array(F.col("tile") - 1, F.col("tile"), F.col("tile") + 1)))
    a, t = asked.alias("a"), tiles.alias("t")
    near = lambda c: F.abs(F.col("a.span.start") - F.col(c)) <= REACH
    return (a.join(t, (F.col("a.row") == F.col("t.row")) & (F.col("a.tile") == F.col("t.tile"))
                   & (F.col("a.span.role") != F.col("t.role")) & (near("t.first") | near("t.last")), "left_semi")
            .groupBy("row").agg(F.collect_set("span").alias("linked")))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text of ``docs(doc_id, text)``; a null text is empty.

    Returns per row ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (of the listed base spans) and ``spans`` (base and linked spans).
    A span is listed as ``kind:start:end`` in code points with the end exclusive,
    by start. Repeated rows are scanned each on its own; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", *[_spans(text, k, i).alias(k) for i, k in enumerate({**BASE, **WEAK})])
    scanned = reliable_checkpoint(scanned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
        F.concat(*BASE).alias("base"), F.concat(*WEAK).alias("weak")))
    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("span"))
    linked = reliable_checkpoint(_linked(parts))
    return scanned.join(bounded_broadcast(linked), "row", "left").select(
        "doc_id", *[f"n_{k}" for k in BASE], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("linked", F.slice("base", 1, 0)))).alias("spans"))
