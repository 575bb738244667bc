"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)):
        return ("n", decimal.Decimal(v).normalize() if not isinstance(v, int) else decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", decimal.Decimal(repr(v)).normalize())
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), column names included."""
    cols, drows = duck_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if not ordered:
        srows.sort(key=_key)
        drows.sort(key=_key)
    assert len(srows) == len(drows), f"row count spark={len(srows)} duckdb={len(drows)}"
    diffs = [(a, b) for a, b in zip(srows, drows) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
