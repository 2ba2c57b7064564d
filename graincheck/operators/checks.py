"""Assertions: each returns a lazy DataFrame of violations; no rows means pass.

Building an assertion starts no Spark job. The caller's action (``count``,
``collect``, a write) runs it, so assertions compose with ``df.transform`` and
with ``run_checks``.

Three different notions of fanout live here and intentionally disagree:

* ``check_key_ratio`` compares rows with distinct key combinations (NULL a value);
* ``check_row_growth`` and its variants compare row counts with a baseline table
  and never read the key, so NULL-padded outer-join rows count like any other and
  lost rows can hide duplicated ones;
* ``check_not_null`` returns rows whose column is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincheck.functions import safe_ratio
from graincheck.operators._kernel import (
    GROUPS,
    TOTAL,
    as_keys,
    check_columns,
    rows_and_groups,
    total_rows,
)

KEY_RATIO_COLUMNS = [
    "failure_reason",
    "row_count",
    "unique_combinations",
    "fanout_ratio",
    "max_allowed_ratio",
    "excess_ratio",
]


def check_key_ratio(
    df: DataFrame,
    keys: str | Sequence[str],
    max_ratio: float = 1.05,
    weight: str | None = None,
) -> DataFrame:
    """Fail when rows per distinct key combination exceed ``max_ratio``.

    One row (``failure_reason`` 'Fanout detected', ``row_count``,
    ``unique_combinations``, ``fanout_ratio``, ``max_allowed_ratio``,
    ``excess_ratio``) when the ratio is strictly above the limit, else none.
    An empty table has ratio 0 and passes.
    """
    keys = as_keys(keys)
    check_columns(df, keys + ([weight] if weight else []))
    limit = float(max_ratio)
    summary = rows_and_groups(df, keys, weight)
    ratio = safe_ratio(F.col(TOTAL), F.col(GROUPS))
    return (
        summary.select(
            F.lit("Fanout detected").alias("failure_reason"),
            F.col(TOTAL).alias("row_count"),
            F.col(GROUPS).alias("unique_combinations"),
            ratio.alias("fanout_ratio"),
            F.lit(limit).alias("max_allowed_ratio"),
        )
        .withColumn("excess_ratio", F.col("fanout_ratio") - F.col("max_allowed_ratio"))
        .where(F.col("fanout_ratio") > F.col("max_allowed_ratio"))
    )


def _count_pair(df: DataFrame, base: DataFrame, model_name: str, base_name: str,
                weight: str | None = None) -> DataFrame:
    # Two one-row aggregates side by side. The cross join pairs exactly one row
    # with one row, so its size is proven and Spark plans it as a broadcast
    # nested-loop join of a single row.
    return total_rows(df, weight, name=model_name).crossJoin(total_rows(base, name=base_name))


def check_row_growth(df: DataFrame, base: DataFrame, weight: str | None = None) -> DataFrame:
    """Fail when ``df`` has more rows than ``base`` (repeats counted).

    Columns: ``error_message`` 'Potential fanout detected', ``model_rows``,
    ``compare_model_rows``, ``difference``. Join keys are deliberately not read:
    only the two counts decide. ``weight`` counts ``df`` as a bag.
    """
    pair = _count_pair(df, base, "model_rows", "compare_model_rows", weight)
    return pair.where(F.col("model_rows") > F.col("compare_model_rows")).select(
        F.lit("Potential fanout detected").alias("error_message"),
        "model_rows",
        "compare_model_rows",
        (F.col("model_rows") - F.col("compare_model_rows")).alias("difference"),
    )


def check_base_count(df: DataFrame, base: DataFrame, model: str | None = None,
                     weight: str | None = None) -> DataFrame:
    """Same rule as ``check_row_growth``, reported as ``issue``, ``base_count``,
    ``model_count``, ``row_difference``; with ``model`` a leading label column."""
    pair = _count_pair(df, base, "model_count", "base_count", weight)
    cols = [
        F.lit("Fanout detected").alias("issue"),
        "base_count",
        "model_count",
        (F.col("model_count") - F.col("base_count")).alias("row_difference"),
    ]
    if model is not None:
        cols = [F.lit(model).alias("model")] + cols
    return pair.where(F.col("model_count") > F.col("base_count")).select(*cols)


def check_join_growth(df: DataFrame, base: DataFrame, join_key: str,
                      weight: str | None = None) -> DataFrame:
    """Same rule again, labelled with the join key's name: ``join_key``,
    ``model_count``, ``base_model_count``, ``issue``. Always these four columns,
    with or without a failure."""
    pair = _count_pair(df, base, "model_count", "base_model_count", weight)
    return pair.where(F.col("model_count") > F.col("base_model_count")).select(
        F.lit(str(join_key)).alias("join_key"),
        "model_count",
        "base_model_count",
        F.lit("Fanout detected").alias("issue"),
    )


def check_against_base(
    tables: Mapping[str, DataFrame | tuple[DataFrame, str]],
    base: DataFrame,
    context: DataFrame,
    context_name: str = "context_count",
    base_name: str = "base_count",
) -> DataFrame:
    """Compare several tables with one baseline; one labelled row per offender.

    ``tables`` maps the issue label reported for a table to the table, or to a
    ``(bag, weight column)`` pair. Each offender's row carries the context
    table's count, the baseline count and its own count (``issue``,
    ``context_name``, ``base_name``, ``model_count``).
    """
    if not tables:
        raise ValueError("no tables to compare")
    labelled = None
    for label, table in tables.items():
        table, weight = table if isinstance(table, tuple) else (table, None)
        one = total_rows(table, weight, name="model_count").select(F.lit(label).alias("issue"), "model_count")
        labelled = one if labelled is None else labelled.unionByName(one)
    counts = total_rows(context, name=context_name).crossJoin(total_rows(base, name=base_name))
    return (
        labelled.crossJoin(counts)
        .where(F.col("model_count") > F.col(base_name))
        .select("issue", context_name, base_name, "model_count")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, with all input columns. Empty text is not NULL."""
    check_columns(df, [column])
    return df.where(F.col(column).isNull())
