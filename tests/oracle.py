"""Helpers comparing Spark results with DuckDB over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

DESK_TABLES = ["accounts", "contacts", "cases", "case_comments", "case_history", "users"]


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]


def duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in DESK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """``df`` and the SQL give the same columns and the same multiset (or sequence) of rows."""
    rows = df.collect()
    cols, expected = duckdb_query(data_dir, sql)
    assert df.columns == cols
    got, want = norm_rows(rows), norm_rows(expected)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (list(missing.elements())[:3], list(extra.elements())[:3])
