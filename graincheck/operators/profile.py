"""Diagnostics: measurements of how and where a table fans out.

Diagnostics never fail a run; they return DataFrames that can be stored,
joined or shown. Results that can be as large as the input (``oversized_groups``)
stay distributed; the drill-downs are top-k reports whose limit is the feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graincheck.functions import percent_half_up, safe_ratio
from graincheck.operators._kernel import (
    GROUPS,
    N,
    TOTAL,
    as_keys,
    check_columns,
    group_counts,
    order_largest_first,
    rows_and_groups,
    total_rows,
)

PROFILE_COLUMNS = ["total_rows", "distinct_groups", "fanout_ratio", "fanout_pct", "fanout_detected"]
ID_PROFILE_COLUMNS = ["total_rows", "distinct_ids", "fanout_ratio", "fanout_detected"]


def id_profile(df: DataFrame, id_col: str, weight: str | None = None) -> DataFrame:
    """Rows, distinct **non-NULL** values of one ID column, their ratio and a flag.

    One row: ``total_rows``, ``distinct_ids``, ``fanout_ratio`` (0 when there
    is no non-NULL id), ``fanout_detected`` (ratio > 1). NULL ids raise the
    ratio because they count as rows but not as ids.
    """
    check_columns(df, [id_col] + ([weight] if weight else []))
    if weight is None:
        rows = F.count(F.lit(1))
    else:
        rows = F.coalesce(F.sum(F.col(weight).cast("long")), F.lit(0)).cast("long")
    summary = df.agg(rows.alias("total_rows"), F.count_distinct(F.col(id_col)).alias("distinct_ids"))
    return summary.select(
        "total_rows",
        "distinct_ids",
        safe_ratio(F.col("total_rows"), F.col("distinct_ids")).alias("fanout_ratio"),
    ).withColumn("fanout_detected", F.col("fanout_ratio") > F.lit(1.0))


def key_profile(
    df: DataFrame,
    keys: str | Sequence[str],
    tolerance: float = 1.001,
    weight: str | None = None,
) -> DataFrame:
    """Rows, distinct key combinations (NULL a value), ratio, overhead and flag.

    One row: ``total_rows``, ``distinct_groups``, ``fanout_ratio`` (0 with no
    groups), ``fanout_pct`` = (rows - groups) * 100 / groups rounded half up to
    two places and NULL unless flagged, ``fanout_detected`` = ratio > tolerance.
    One scan of ``df``.
    """
    keys = as_keys(keys)
    check_columns(df, keys + ([weight] if weight else []))
    summary = rows_and_groups(df, keys, weight)
    ratio = safe_ratio(F.col(TOTAL), F.col(GROUPS))
    flagged = ratio > F.lit(float(tolerance))
    return summary.select(
        F.col(TOTAL).alias("total_rows"),
        F.col(GROUPS).alias("distinct_groups"),
        ratio.alias("fanout_ratio"),
        F.when(flagged, percent_half_up(F.col(TOTAL) - F.col(GROUPS), F.col(GROUPS))).alias("fanout_pct"),
        flagged.alias("fanout_detected"),
    )


def top_duplicates(
    df: DataFrame,
    keys: str | Sequence[str],
    limit: int = 5,
    count_name: str = "row_count",
    weight: str | None = None,
) -> DataFrame:
    """The ``limit`` most repeated key combinations, NULL a value.

    Only groups with more than one row qualify; the largest come first and ties
    are broken by key ascending with NULLs last. Spark runs this as a partial
    aggregate, a shuffle and a per-partition top-k, never a full sort.
    """
    keys = as_keys(keys)
    check_columns(df, keys + ([weight] if weight else []), reserved=[count_name])
    counts = group_counts(df, keys, weight).where(F.col(N) > 1)
    return (
        counts.orderBy(*order_largest_first(N, keys))
        .limit(int(limit))
        .select(*keys, F.col(N).alias(count_name))
    )


def top_duplicate_ids(df: DataFrame, id_col: str, limit: int = 5, weight: str | None = None) -> DataFrame:
    """The ``limit`` most repeated values of one ID column: ``id``, ``occurrences``."""
    return top_duplicates(df, [id_col], limit, count_name="occurrences", weight=weight)


def top_duplicate_keys(
    df: DataFrame, keys: str | Sequence[str], limit: int = 5, weight: str | None = None
) -> DataFrame:
    """The ``limit`` most repeated key combinations: keys, ``row_count``."""
    return top_duplicates(df, keys, limit, count_name="row_count", weight=weight)


def profile_with_examples(
    df: DataFrame, keys: str | Sequence[str], limit: int = 5, tolerance: float = 1.001, weight: str | None = None
) -> DataFrame:
    """``key_profile`` and, for a table that fans out, its ``limit`` most repeated keys beside it.

    The profile columns, then ``example_rank`` (from 1), the keys and ``row_count``: one row per
    example. A table not flagged gives one row with those NULL. Profile and examples come from the
    same grouped counts, so ``df`` is read and shuffled once.
    """
    keys = as_keys(keys)
    check_columns(df, keys + ([weight] if weight else []), reserved=[*PROFILE_COLUMNS, "example_rank", "row_count"])
    counts = group_counts(df, keys, weight)
    examples = top_duplicate_keys(counts, keys, limit, weight=N)
    # At most ``limit`` rows, so neither the ranking nor the join needs a shuffle.
    rank = F.row_number().over(Window.orderBy(*order_largest_first("row_count", keys)))
    examples = examples.select(rank.alias("example_rank"), *keys, "row_count")
    return key_profile(counts, keys, tolerance, weight=N).join(
        F.broadcast(examples), F.col("fanout_detected"), "left")


#: Text longer than this is told apart by its digest, so that long values need no shuffle of their own.
LONGEST_VALUE = 64


def compact_text(value: Column) -> Column:
    """A column as text of a bounded length; equal exactly where the values are.

    Values longer than ``LONGEST_VALUE`` become their SHA-256, marked by a length that no short value has.
    """
    text = value.cast("string")
    digest = F.rpad(F.sha2(text.cast("binary"), 256), LONGEST_VALUE + 1, "#")
    return F.when(F.length(text) > LONGEST_VALUE, digest).otherwise(text)


def describe_columns(df: DataFrame) -> DataFrame:
    """Every column of a table: type, rows, NULLs and the exact number of distinct values.

    One row per column: ``position`` (from 1), ``column_name``, ``data_type``, ``row_count``, ``null_rows``
    and ``distinct_values`` (non-NULL; text as stored). All columns are counted in one pass: each row
    gives one (column, value) pair per column, and the pairs are counted together, so
    a value that fills a column is one row per map task by the time it is shuffled.
    """
    columns = df.sparkSession.createDataFrame(
        [(n, name, kind) for n, (name, kind) in enumerate(df.dtypes, 1)],
        "position int, column_name string, data_type string",
    )
    pairs = F.array(*(
        F.struct(F.lit(n).alias("position"), compact_text(df[name]).alias("value")) for n, name in enumerate(df.columns, 1)
    ))
    counts = group_counts(df.select(F.inline(pairs)), ["position", "value"])
    found = counts.groupBy("position").agg(
        F.sum(N).alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col(N))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    numbers = ["row_count", "null_rows", "distinct_values"]
    return columns.join(found, "position", "left").select(
        *columns.columns, *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers))


def oversized_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    threshold: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Every key group with more than ``threshold`` rows and its share of all rows.

    Columns: keys, ``group_row_count``, ``percent_of_total`` (of every row of
    ``df``, rounded half up to two places); largest first, ties by key ascending
    with NULLs last. The total comes from the grouped frame itself, so ``df`` is
    read once; the one-row total is joined by a broadcast nested loop. The
    result is unbounded and stays distributed.
    """
    keys = as_keys(keys)
    return unsorted_groups(df, keys, threshold, weight).orderBy(*order_largest_first("group_row_count", keys))


def unsorted_groups(df: DataFrame, keys: Sequence[str], threshold: int = 1, weight: str | None = None) -> DataFrame:
    """The rows of ``oversized_groups`` in no order, for callers that combine them further."""
    check_columns(df, keys + ([weight] if weight else []), reserved=["group_row_count", "percent_of_total"])
    counts = group_counts(df, keys, weight)
    total = counts.agg(F.coalesce(F.sum(N), F.lit(0)).cast("long").alias(TOTAL))
    return (
        counts.where(F.col(N) > int(threshold))
        .crossJoin(F.broadcast(total))
        .select(
            *keys,
            F.col(N).alias("group_row_count"),
            percent_half_up(F.col(N), F.col(TOTAL)).alias("percent_of_total"),
        )
    )


def child_count_distribution(
    parent: DataFrame,
    child: DataFrame,
    on: str | tuple[str, str],
    parent_keys: Sequence[str],
    child_id: str,
    count_name: str = "child_count",
    groups_name: str = "parent_count",
) -> DataFrame:
    """Histogram of children per parent group, parents without children included.

    The result equals: left-join every parent row to every child row with an
    equal non-NULL key, group by ``parent_keys`` (NULL equal to NULL), count the
    joined rows with a non-NULL ``child_id``; then one row per distinct count
    with the number of groups having it and their share of all groups.

    Children are counted per key before the join (eager aggregation), so a key
    holding a third of the children is reduced map-side and the join is
    one-to-one; the regroup afterwards keeps repeated parent rows exact.
    Output sorted by count ascending.
    """
    parent_on, child_on = (on, on) if isinstance(on, str) else on
    parent_keys = list(parent_keys)
    check_columns(parent, [parent_on] + parent_keys)
    check_columns(child, [child_on, child_id])
    per_key = (
        child.where(F.col(child_on).isNotNull())
        .groupBy(F.col(child_on).alias("__grain_fk"))
        .agg(F.count(child_id).alias("__grain_c"))
    )
    joined = parent.join(per_key, parent[parent_on] == per_key["__grain_fk"], "left")
    per_group = joined.groupBy(*[parent[k] for k in parent_keys]).agg(
        F.coalesce(F.sum("__grain_c"), F.lit(0)).cast("long").alias(count_name)
    )
    histogram = per_group.groupBy(count_name).agg(F.count(F.lit(1)).alias(groups_name))
    groups = histogram.agg(F.coalesce(F.sum(groups_name), F.lit(0)).cast("long").alias(TOTAL))
    return (
        histogram.crossJoin(F.broadcast(groups))
        .select(
            count_name,
            groups_name,
            percent_half_up(F.col(groups_name), F.col(TOTAL)).alias("percent_of_total"),
        )
        .orderBy(count_name)
    )


def row_counts(tables: Mapping[str, DataFrame], label: str = "model") -> DataFrame:
    """Row count of each table in one result: ``model``, ``row_count``.

    One global count per table, combined with ``unionByName``; the order of
    ``tables`` is kept.
    """
    if not tables:
        raise ValueError("no tables to count")
    out = None
    for position, (name, table) in enumerate(tables.items()):
        one = total_rows(table, name="row_count").select(
            F.lit(name).alias(label), "row_count", F.lit(position).alias("__grain_pos")
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("__grain_pos").drop("__grain_pos")
