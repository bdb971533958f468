"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb

TABLES = [
    "ratings", "movies", "plays", "artist_aliases", "headlines", "reviews", "passengers", "bike_hours",
    "taxi_points", "baskets", "flowers", "houses", "body_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> int:
    """Assert equal columns and equal row multisets (floats to ``digits`` significant digits)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} spark-only and {sum((b - a).values())} duckdb-only rows; "
            f"spark-only e.g. {only_a}; duckdb-only e.g. {only_b}"
        )
    return len(s_rows)


def sql_name(name: str) -> str:
    return re.sub(r"[^A-Z0-9]+", "_", name.upper()) + "_SQL"
