"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

import math
from collections import Counter

import duckdb

TABLES = ["log_lines", "ip_ranges", "job_config", "field_config", "field_changes",
          "offset_ledger", "offset_cache", "offset_commits"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck):
    got = as_multiset([tuple(r) for r in spark_df.collect()])
    want = as_multiset(duck)
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
