"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("pagecount_lines", "title_lists", "model_lines", "log_manifest")


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=_key)


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both multisets match (floats within ``rel``), else a short report."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return f"row {i}: {g} != {w}"
                elif not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {g} != {w}"
            elif a != b:
                return f"row {i}: {g} != {w}"
    return None


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> str | None:
    """Compare a Spark DataFrame with reference SQL over the same tables."""
    columns = spark_df.columns
    got_pdf = pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=columns)
    want_pdf = run_sql(con, sql)
    if list(want_pdf.columns) != columns:
        return f"columns {columns} != {list(want_pdf.columns)}"
    return diff_rows(rows_of(got_pdf, columns), rows_of(want_pdf, columns), rel)
