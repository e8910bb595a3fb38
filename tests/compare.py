"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("crime_reports", "word_vectors", "report_feed", "feed_reviews", "documents", "embeddings", "part")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data_dir_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir_path, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _rows(records, places):
    return sorted((tuple(_norm(x, places) for x in r) for r in records), key=repr)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 9) -> list[str]:
    """Differences between the two results as multisets of rows (empty when equal)."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()], places)
    rel = con.sql(sql)
    want_cols = rel.columns
    problems = []
    if list(want_cols) != list(cols):
        problems.append(f"columns differ: spark {cols} vs sql {want_cols}")
    want = _rows(rel.fetchall(), places)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    gs, ws = set(got), set(want)
    only_spark = [r for r in got if r not in ws][:5]
    only_sql = [r for r in want if r not in gs][:5]
    if only_spark:
        problems.append(f"only in spark: {only_spark}")
    if only_sql:
        problems.append(f"only in sql: {only_sql}")
    return problems
