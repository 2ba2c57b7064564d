"""Weighted bags: count what a join would produce without producing it.

A *bag* is a DataFrame with a ``weight`` column: each row stands for ``weight``
identical rows. ``to_bag`` folds a table into a bag over the columns a question
needs (one row per distinct combination), and ``bag_left_join`` joins two bags
with left-join multiset semantics: a matched pair carries the product of the
weights, an unmatched left row keeps its weight with NULL right columns.

Because each side holds one row per distinct key before the join, a key with a
third of all child rows is a single row here, and multi-level joins whose full
result is too large to store (two children of one parent, multiplying each
other) are counted exactly. Every counting operator accepts such a bag through
its ``weight`` argument.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincheck.operators._kernel import check_columns
from graincheck.operators.repair import Link

WEIGHT = "weight"


def to_bag(df: DataFrame, columns: Sequence[str], weight: str | None = None,
           name: str = WEIGHT) -> DataFrame:
    """Distinct combinations of ``columns`` with how many rows each stands for.

    ``weight`` names an existing weight column when ``df`` is itself a bag.
    """
    columns = list(columns)
    check_columns(df, columns + ([weight] if weight else []), reserved=[name])
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    return df.groupBy(*columns).agg(agg.cast("long").alias(name))


def bag_left_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    left_weight: str = WEIGHT,
    right_weight: str = WEIGHT,
    name: str = WEIGHT,
) -> DataFrame:
    """Left join of two bags: left columns, right columns except its key, and ``name``.

    ``on`` is ``(left_col, right_col)``; keys match on non-NULL equality. The
    output weight is ``left * right`` for a match and ``left`` otherwise, which
    is exactly how many rows the left join of the unfolded tables would yield.
    """
    left_on, right_on = on
    check_columns(left, [left_on, left_weight])
    check_columns(right, [right_on, right_weight])
    right_cols = [c for c in right.columns if c not in (right_on, right_weight)]
    clash = set(right_cols) & set(left.columns)
    if clash:
        raise ValueError(f"right bag columns {sorted(clash)} clash with the left bag")
    r = right.select(
        F.col(right_on).alias("__grain_rk"),
        *right_cols,
        F.col(right_weight).cast("long").alias("__grain_rw"),
    )
    joined = left.join(r, left[left_on] == r["__grain_rk"], "left")
    out_weight = left[left_weight].cast("long") * F.coalesce(r["__grain_rw"], F.lit(1).cast("long"))
    return joined.select(
        *[left[c] for c in left.columns if c != left_weight],
        *[r[c] for c in right_cols],
        out_weight.alias(name),
    )


def forecast_rows(root: DataFrame, links: Sequence[Link]) -> DataFrame:
    """How many rows ``join_chain(root, links)`` has after each link, without joining them.

    One row per level: ``level`` (0 for ``root`` itself) and ``row_count``. Counts are passed upwards:
    each table is counted per key, multiplied by what hangs below it, and summed for the
    table above, so every join is one row per key however far the chain would expand. A count that does not
    fit a ``long`` fails rather than wraps around.
    """
    levels = [
        _expanded(root, None, {c: c for c in root.columns}, links[:n], 0)
        .agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("row_count"))
        .select(F.lit(n).alias("level"), "row_count")
        for n in range(len(links) + 1)
    ]
    return reduce(DataFrame.unionAll, levels)


def _columns(link: Link) -> dict[str, str]:
    """The columns that a link adds: name in the chain to name in the child."""
    if isinstance(link.columns, Mapping):
        return {name: source for source, name in link.columns.items()}
    return {c: c for c in (link.child.columns if link.columns is None else link.columns)
            if link.columns is not None or c != link.child_on}


def _expanded(table: DataFrame, key: str | None, columns: Mapping[str, str], later: Sequence[Link], start: int) -> DataFrame:
    """``table`` as a bag over ``key`` whose weights count the rows that ``later`` links make of it.

    ``columns`` are those it adds to the chain; links that join on one of them hang below it. Links before
    ``start`` belong to tables above.
    """
    below = [(n, link) for n, link in enumerate(later) if n >= start and link.parent_on in columns]
    used = list(dict.fromkeys([*([key] if key else []), *(columns[link.parent_on] for _, link in below)]))
    rows = table.where(F.col(key).isNotNull()) if key else table
    bag = to_bag(rows, used) if used else rows.agg(F.count(F.lit(1)).alias(WEIGHT))
    for n, link in below:
        counts = _expanded(link.child, link.child_on, _columns(link), later, n + 1).groupBy(
            F.col(link.child_on).alias("__grain_rk")).agg(F.sum(WEIGHT).alias("__grain_rw"))
        on = F.col(columns[link.parent_on]) == F.col("__grain_rk")
        bag = bag.join(counts, on, "left").select(
            *used, (F.col(WEIGHT) * F.coalesce("__grain_rw", F.lit(1))).alias(WEIGHT))
    return bag
