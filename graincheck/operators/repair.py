"""Joins and repairs: operators that return data at a chosen grain.

``attach_children`` and ``join_chain`` expand parents to one row per child (the
joins that cause fanout); ``rollup_children`` joins children without changing
the parent's grain; ``keep_first`` restores a grain by keeping one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graincheck.operators._kernel import as_keys, check_columns


def _sort_orders(order_by: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    orders = [F.col(o) if isinstance(o, str) else o for o in order_by]
    if not orders:
        raise ValueError("keep_first needs at least one sort order")
    return orders


def keep_first(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Column | Sequence[str | Column],
) -> DataFrame:
    """Keep one row per key combination: the first in ``order_by``.

    ``order_by`` takes ``Column`` sort orders such as
    ``F.col("created_at").desc_nulls_last()``; a plain string is a column name
    sorted ascending. Text like ``"created_at DESC"`` is rejected rather than
    silently sorted ascending. Rows tied on the whole order leave the survivor
    open; add a tie-breaker to pin it. NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a partial per-partition group limit
    before the shuffle, so a hot key is cut to one row per map task first.
    """
    keys = as_keys(keys)
    check_columns(df, keys)
    for o in [order_by] if isinstance(order_by, (str, Column)) else order_by:
        if isinstance(o, str) and o not in df.columns:
            raise ValueError(f"sort column {o!r} is not in the input; pass Column sort orders")
    window = Window.partitionBy(*keys).orderBy(*_sort_orders(order_by))
    return (
        df.withColumn("__grain_rn", F.row_number().over(window))
        .where(F.col("__grain_rn") == 1)
        .drop("__grain_rn")
    )


def _pairs(on: str | tuple[str, str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, tuple) and len(on) == 2 and all(isinstance(x, str) for x in on):
        return [on]
    pairs = [tuple(p) for p in on]
    if not pairs:
        raise ValueError("a join needs at least one key pair")
    return pairs


def _prepare(parent: DataFrame, child: DataFrame, on, child_columns):
    pairs = _pairs(on)
    check_columns(parent, [p for p, _ in pairs])
    check_columns(child, [c for _, c in pairs])
    if child_columns is None:
        child_keys = {c for _, c in pairs}
        child_columns = {c: c for c in child.columns if c not in child_keys}
    elif not isinstance(child_columns, Mapping):
        child_columns = {c: c for c in child_columns}
    clash = set(child_columns.values()) & set(parent.columns)
    if clash:
        raise ValueError(f"child columns {sorted(clash)} clash with parent columns; rename them")
    renamed = child.select(
        *[F.col(c).alias(f"__grain_k{i}") for i, (_, c) in enumerate(pairs)],
        *[F.col(src).alias(dst) for src, dst in child_columns.items()],
    )
    return pairs, dict(child_columns), renamed


def _condition(parent: DataFrame, other: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for i, (p, _) in enumerate(pairs):
        term = parent[p] == other[f"__grain_k{i}"]
        cond = term if cond is None else cond & term
    return cond


def join_children(
    parent: DataFrame,
    child: DataFrame,
    on: str | tuple[str, str] | Sequence[tuple[str, str]],
    child_columns: Mapping[str, str] | Sequence[str] | None = None,
    split_hot_keys: bool | str = False,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """The matched half of ``attach_children``: one row per (parent, matching child) pair.

    With ``split_hot_keys=True``, keys that a sample shows holding more than
    ``rows_per_task`` child rows are salted: each such key's child rows are
    spread over ``ceil(rows / rows_per_task)`` buckets by a hash of the row,
    which is stable across task retries, and its parent rows are copied once
    per bucket. The join then runs on (key, bucket), so no single task receives
    a hot key whole, whether or not adaptive execution is on. The result is
    the same rows as without it. ``"auto"`` salts only when the session's
    adaptive execution would not split a skewed partition of this inner join
    by itself (adaptive execution or its skew-join handling switched off).
    """
    pairs, child_columns, renamed = _prepare(parent, child, on, child_columns)
    if split_hot_keys == "auto":
        split_hot_keys = not _adaptive_splits_skew(parent.sparkSession)
    if not split_hot_keys:
        return parent.join(renamed, _condition(parent, renamed, pairs), "inner").select(
            *[parent[c] for c in parent.columns], *[renamed[c] for c in child_columns.values()]
        )
    from graincheck.operators.approx import sampled_hot_keys

    key_cols = [f"__grain_k{i}" for i in range(len(pairs))]
    sampled = sampled_hot_keys(renamed, key_cols).select(
        *key_cols,
        F.greatest(F.lit(1), F.ceil(F.col("est_rows") / F.lit(rows_per_task)).cast("int")).alias("__grain_buckets"),
    )
    # Both sides must see the very same buckets, so the hot keys (at most a
    # thousand rows, by the sample's share threshold) are fixed once here.
    hot = parent.sparkSession.createDataFrame(sampled.collect(), sampled.schema)
    buckets = F.coalesce(F.col("__grain_buckets"), F.lit(1))
    child_side = (
        renamed.join(F.broadcast(hot), key_cols, "left")
        .withColumn("__grain_salt", F.pmod(F.xxhash64(*[F.col(c) for c in renamed.columns]), buckets).cast("int"))
        .drop("__grain_buckets")
        .alias("__grain_c")
    )
    parent_hot = hot.select(*[F.col(k).alias(f"__grain_p{i}") for i, k in enumerate(key_cols)],
                            "__grain_buckets").alias("__grain_h")
    base = parent.alias("__grain_b")
    hot_cond = None
    for i, (p, _) in enumerate(pairs):
        term = _qualified("__grain_b", p) == _qualified("__grain_h", f"__grain_p{i}")
        hot_cond = term if hot_cond is None else hot_cond & term
    parent_side = base.join(F.broadcast(parent_hot), hot_cond, "left").select(
        *[_qualified("__grain_b", c).alias(c) for c in parent.columns],
        F.explode(F.sequence(F.lit(0), buckets - 1)).alias("__grain_salt"),
    ).alias("__grain_p")
    cond = _qualified("__grain_p", "__grain_salt") == _qualified("__grain_c", "__grain_salt")
    for i, (p, _) in enumerate(pairs):
        cond = cond & (_qualified("__grain_p", p) == _qualified("__grain_c", f"__grain_k{i}"))
    return parent_side.join(child_side, cond, "inner").select(
        *[_qualified("__grain_p", c).alias(c) for c in parent.columns],
        *[_qualified("__grain_c", c).alias(c) for c in child_columns.values()],
    )


def _adaptive_splits_skew(spark) -> bool:
    """Whether adaptive execution will split skewed partitions of sort-merge joins."""
    def on(key: str) -> bool:
        return str(spark.conf.get(key, "true")).lower() == "true"

    return on("spark.sql.adaptive.enabled") and on("spark.sql.adaptive.skewJoin.enabled")


def _qualified(alias: str, name: str) -> Column:
    return F.col(f"`{alias}`.`{name}`")


def pad_childless(
    parent: DataFrame,
    child: DataFrame,
    on: str | tuple[str, str] | Sequence[tuple[str, str]],
    child_columns: Mapping[str, str] | Sequence[str] | None = None,
) -> DataFrame:
    """The padded half of ``attach_children``: parents without a matching child, child columns NULL.

    Matching is against the distinct child keys, reduced map-side first, so a
    key holding a third of the children moves as one row per map task.
    """
    pairs, child_columns, renamed = _prepare(parent, child, on, child_columns)
    child_keys = renamed.select(*[f"__grain_k{i}" for i in range(len(pairs))]).distinct()
    child_types = dict(renamed.dtypes)
    return parent.join(child_keys, _condition(parent, child_keys, pairs), "left_anti").select(
        *[parent[c] for c in parent.columns],
        *[F.lit(None).cast(child_types[c]).alias(c) for c in child_columns.values()],
    )


def attach_children(
    parent: DataFrame,
    child: DataFrame,
    on: str | tuple[str, str] | Sequence[tuple[str, str]],
    child_columns: Mapping[str, str] | Sequence[str] | None = None,
    split_hot_keys: bool | str = False,
) -> DataFrame:
    """Left-join: one row per (parent row, matching child row), childless parents padded.

    ``on`` names the key (same name on both sides) or ``(parent_col, child_col)``
    pairs; keys match on non-NULL equality. ``child_columns`` picks the child
    columns to keep, optionally renamed (``{"created_date": "case_created_date"}``);
    by default every child column except its join keys. Output: parent columns,
    then child columns. Repeats on either side multiply, as a join does.

    Written as an inner join plus the unmatched parents (an anti join against
    the distinct child keys) rather than a left outer join: adaptive execution
    can split a skewed key on either side of an inner join, but only the
    preserved side of an outer join, and here the skew is in the children.
    ``split_hot_keys`` salts hot keys explicitly (see ``join_children``).
    """
    return join_children(parent, child, on, child_columns, split_hot_keys).unionByName(
        pad_childless(parent, child, on, child_columns)
    )


@dataclass(frozen=True)
class Link:
    """One one-to-many step of a join chain.

    ``child`` joins the rows built so far where ``parent_on`` equals
    ``child_on``; ``columns`` picks (and optionally renames) child columns;
    ``split_hot_keys`` salts keys that hold very many children.
    """

    child: DataFrame
    parent_on: str
    child_on: str
    columns: Mapping[str, str] | Sequence[str] | None = field(default=None)
    split_hot_keys: bool | str = False


def join_chain(root: DataFrame, links: Sequence[Link]) -> DataFrame:
    """Expand ``root`` through several one-to-many levels, padding at each level.

    A fold of ``attach_children``: every level keeps rows without a match, with
    NULL child columns, and clashing child columns must be renamed in ``columns``.
    The result can be far larger than its inputs; when only counts or latest
    values are needed, ``rollup_children`` keeps the parent grain instead.
    """
    out = root
    for link in links:
        out = attach_children(out, link.child, (link.parent_on, link.child_on), link.columns, link.split_hot_keys)
    return out


def rollup_children(
    parent: DataFrame,
    child: DataFrame,
    on: str | tuple[str, str],
    group_cols: Sequence[str],
    counts: Mapping[str, str] | None = None,
    maxes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join children without changing the grain: a count and a latest value per group.

    The result equals: left-join every parent row to every child row with an
    equal non-NULL key, group by ``group_cols`` (NULL equal to NULL) and take
    ``counts`` (output name -> child column; joined rows with that column
    non-NULL, 0 when childless) and ``maxes`` (output name -> child column;
    NULL when childless).

    Children are aggregated per key before the join (eager aggregation, Yan and
    Larson 1995), so the join is one-to-one and a hot key never expands; the
    regroup afterwards (``sum`` of counts, ``max`` of maxima) keeps the result
    exact with repeated parent rows and NULL keys.
    """
    parent_on, child_on = (on, on) if isinstance(on, str) else on
    group_cols = list(group_cols)
    counts = dict(counts or {})
    maxes = dict(maxes or {})
    if not counts and not maxes:
        raise ValueError("rollup_children needs at least one count or max")
    check_columns(parent, [parent_on] + group_cols)
    check_columns(child, [child_on] + list(counts.values()) + list(maxes.values()))
    clash = (set(counts) | set(maxes)) & set(group_cols)
    if clash:
        raise ValueError(f"output names {sorted(clash)} clash with group columns")

    per_key = (
        child.where(F.col(child_on).isNotNull())
        .groupBy(F.col(child_on).alias("__grain_fk"))
        .agg(
            *[F.count(src).alias(f"__grain_c_{name}") for name, src in counts.items()],
            *[F.max(src).alias(f"__grain_m_{name}") for name, src in maxes.items()],
        )
    )
    joined = parent.join(per_key, parent[parent_on] == per_key["__grain_fk"], "left")
    return joined.groupBy(*[parent[c] for c in group_cols]).agg(
        *[
            F.coalesce(F.sum(f"__grain_c_{name}"), F.lit(0)).cast("long").alias(name)
            for name in counts
        ],
        *[F.max(f"__grain_m_{name}").alias(name) for name in maxes],
    )
