"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for broadcasting: rows, and bytes estimated as 8 per column plus the
# length of every string, binary, array, map and struct written as text. Bucket totals are
# two numbers per row; title lists and model slices a string and a few numbers.
SMALL_ROWS = 2_000_000
SMALL_BYTES = 64 * 1024 * 1024


def rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """How many rows ``df`` has, and about how many bytes.

    Every task counts its own rows and characters, so one row per task is all
    that meets in the last step.
    """
    text = lambda name, kind: F.col(f"`{name}`") if kind in ("string", "binary") else F.col(f"`{name}`").cast("string")
    wide = [text(name, kind) for name, kind in df.dtypes
            if kind in ("string", "binary") or kind.startswith(("array", "map", "struct"))]
    chars = sum((F.coalesce(F.length(c), F.lit(0)).cast("bigint") for c in wide), F.lit(0).cast("bigint"))
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(chars).alias("chars")).first()
    return row["rows"], row["rows"] * 8 * len(df.columns) + int(row["chars"] or 0)


def is_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Pass a stored table: its rows are read once here and again by the query that joins it.
    """
    rows, size = rows_and_bytes(df)
    return (rows <= (SMALL_ROWS if max_rows is None else max_rows)
            and size <= (SMALL_BYTES if max_bytes is None else max_bytes))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None,
                      max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its size is checked to be small.

    Otherwise it is returned as is, and Spark joins it by shuffling both sides,
    with adaptive execution splitting any skewed partition.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def broadcast_parts(key: str, *tables: DataFrame) -> list[tuple[DataFrame, ...]]:
    """Split stored tables by ``key`` into parts small enough to broadcast, and mark them for it.

    Rows with equal keys are in the same part of every table. A large table can so be joined
    part by part without shuffling the other side.
    """
    sizes = [rows_and_bytes(table) for table in tables]
    parts = max(1, *[math.ceil(max(rows / SMALL_ROWS, size / SMALL_BYTES)) for rows, size in sizes])
    if parts == 1:
        return [tuple(F.broadcast(table) for table in tables)]
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return [tuple(F.broadcast(table.where(part == i)) for table in tables) for i in range(parts)]
