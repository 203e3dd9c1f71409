"""Run reference SQL in DuckDB over Parquet tables and compare it with a DataFrame.

Rows are compared as multisets after normalising values (floats rounded,
arrays as tuples), so the order of rows does not matter; ordinal columns
carry the order where it matters.
"""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import DataFrame

from fleetreport.sources.tables import HISTORY_SCHEMAS, TABLE_NAMES


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in (*TABLE_NAMES, *HISTORY_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df: DataFrame, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows, else a short description of the difference."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if list(s_cols) != list(d_cols):
        d_index = {c: i for i, c in enumerate(d_cols)}
        if set(s_cols) != set(d_cols):
            return f"columns differ: {s_cols} vs {d_cols}"
        d_rows = [tuple(r[d_index[c]] for c in s_cols) for r in d_rows]
    a, b = collections.Counter(s_rows), collections.Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
