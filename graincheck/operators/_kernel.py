"""Shared building blocks: key validation, grouped counts and row counts.

A *key* is the list of columns that should identify one row of a table (its
grain). Every operator that counts rows per key goes through ``group_counts``,
so NULL key values always form a group of their own (as SQL ``GROUP BY`` does),
never dropped the way ``count(DISTINCT a, b)`` drops them.

Any operator that counts rows also accepts a ``weight`` column. A weighted
frame stands for a multiset in which each row occurs ``weight`` times; see
``graincheck.operators.bags``. Without a weight every row counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Private working names, chosen so they cannot clash with a user's key.
N = "__grain_n"
TOTAL = "__grain_total"
GROUPS = "__grain_groups"


def as_keys(keys: str | Sequence[str]) -> list[str]:
    """Normalize a key argument to a non-empty list of column names."""
    if isinstance(keys, str):
        keys = [keys]
    keys = list(keys)
    if not keys:
        raise ValueError("a key needs at least one column")
    for k in keys:
        if not isinstance(k, str) or not k:
            raise ValueError(f"key columns are given by name, got {k!r}")
    if len(set(keys)) != len(keys):
        raise ValueError(f"key columns repeat: {keys}")
    return keys


def check_columns(df: DataFrame, columns: Sequence[str], reserved: Sequence[str] = ()) -> None:
    """Fail early with a clear message on unknown or clashing column names."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"columns {missing} are not in the input {df.columns}")
    clash = [c for c in columns if c in set(reserved)]
    if clash:
        raise ValueError(f"key columns {clash} clash with output columns {list(reserved)}")


def group_counts(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per key combination, NULL a value: ``keys..., __grain_n``.

    Spark aggregates partially before the shuffle, so a key holding a third of
    all rows is reduced to one row per map task before it moves.
    """
    if weight is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.sum(F.col(weight).cast("long"))
    return df.groupBy(*keys).agg(agg.alias(N))


def total_rows(df: DataFrame, weight: str | None = None, name: str = TOTAL) -> DataFrame:
    """One-row frame with the (weighted) row count of ``df``; 0 for no rows."""
    if weight is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.coalesce(F.sum(F.col(weight).cast("long")), F.lit(0)).cast("long").alias(name))


def rows_and_groups(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """One row: total rows and distinct key combinations, from a single scan.

    Both numbers come from the same grouped frame: ``sum(n)`` is the row count
    and ``count(*)`` the number of groups. Two exchanges, one read of ``df``.
    """
    return group_counts(df, keys, weight).agg(
        F.coalesce(F.sum(N), F.lit(0)).cast("long").alias(TOTAL),
        F.count(F.lit(1)).alias(GROUPS),
    )


def order_largest_first(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Largest count first, ties broken by key ascending with NULLs last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]
