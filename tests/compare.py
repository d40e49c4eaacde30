"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, f"{round(f, places) + 0.0:.{places}f}")
    if isinstance(v, (list, tuple)):
        return (4, str([_norm(x, places) for x in v]))
    if isinstance(v, int):
        return (3, f"{float(v):.{places}f}")
    return (5, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, sf_dir: str, sql: str, places: int = 6, ordered: bool = False):
    cols, expected = duck(sf_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    a = [tuple(_norm(v, places) for v in r) for r in got]
    b = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), (len(a), len(b))
    assert len(b) > 0, "oracle returned no rows"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
