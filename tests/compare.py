"""Row comparison helpers for Spark results against reference answers."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, norm_rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, norm_rows(df.collect())


def assert_same_rows(got, want, ordered=()) -> None:
    """Compare two (columns, rows) pairs as multisets.

    ``ordered`` names the columns that define the row order; their values
    must then also appear in the same sequence (rows tied on them may come
    in any order).
    """
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    g, w = Counter(grows), Counter(wrows)
    assert g == w, _diff(grows, wrows)
    if ordered:
        idx = [gcols.index(c) for c in ordered]
        assert [tuple(r[i] for i in idx) for r in grows] == [tuple(r[i] for i in idx) for r in wrows], "order differs"


def _diff(grows, wrows) -> str:
    g, w = Counter(grows), Counter(wrows)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(grows)} vs {len(wrows)} rows; unexpected {extra}; missing {missing}"
