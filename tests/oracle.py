"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else x) for x in row)


def _sortable(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)):
            out.append((1, float(x)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def rows_equal(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, con, sql, ordered=False, tol=1e-6):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_cur = con.execute(sql)
    exp = [tuple(_norm(v) for v in r) for r in exp_cur.fetchall()]
    cols = [d[0] for d in exp_cur.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if not ordered:
        got = sorted(got, key=_sortable)
        exp = sorted(exp, key=_sortable)
    assert len(got) == len(exp), (len(got), len(exp), got[:5], exp[:5])
    bad = [(g, e) for g, e in zip(got, exp) if not rows_equal(g, e, tol)]
    assert not bad, bad[:5]
