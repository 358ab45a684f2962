"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_result(folder: str, sql: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) and isinstance(b, (decimal.Decimal, int)):
        return a == b
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return na == nb


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows (or a sequence)."""
    ours_cols = df.columns
    theirs_cols, theirs = duck_result(folder, sql)
    assert [c.lower() for c in ours_cols] == [c.lower() for c in theirs_cols], (ours_cols, theirs_cols)
    ours = [tuple(r) for r in df.collect()]
    assert len(ours) == len(theirs), f"{len(ours)} rows against {len(theirs)}"
    if not ordered:
        ours = sorted(ours, key=_key)
        theirs = sorted(theirs, key=_key)
    for i, (a, b) in enumerate(zip(ours, theirs)):
        bad = [c for c, x, y in zip(ours_cols, a, b) if not _close(x, y)]
        assert not bad, f"row {i} differs in {bad}:\n ours   {a}\n theirs {b}"
    return len(ours)
