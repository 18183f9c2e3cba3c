"""Compare a Spark query with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("measurements", "lab_results", "legacy_measurements", "parameter_map", "station_map",
          "fraction_map", "lab_stations", "assessments", "legacy_crosswalk", "registry",
          "target_catalogue", "code_lists", "published_deliveries")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, comparable form of one cell."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(canon(x) for x in r) for r in rel.fetchall()], rel.columns


def diff(spark_df, con, sql, limit=5):
    """Empty string when both sides hold the same multiset of rows, else a report."""
    s = spark_rows(spark_df)
    d, cols = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    cs, cd = Counter(s), Counter(d)
    if cs == cd:
        return ""
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"rows spark={len(s)} sql={len(d)}; only spark: {only_s}; only sql: {only_d}")
