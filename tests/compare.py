"""Compare a Spark result with rows from DuckDB as multisets, doubles to 1e-9."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

from puddlecast.sources.tables import SCHEMAS, table_path


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(spark_df, duck_cols, duck_data, name=""):
    spark_cols = spark_df.columns
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (name, spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_data), key=_key)
    assert len(left) == len(right), f"{name}: {len(left)} Spark rows, {len(right)} reference rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _same(a, b), f"{name}: row {i} differs:\n spark {a}\n ref   {b}"
