"""Jobs that explain row counts: which source rows a model lost or repeated, and how rows of one key differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.operators.bags import WEIGHT, to_bag
from graincheck.plans import models
from graincheck.sources.desk import ID_COLUMNS, Desk


def lost_and_multiplied_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many source rows never reach ``account_case_comments``, and how many reach it several times.

    One row per ``source_table``: ``source_rows``, ``lost_rows``, ``single_rows``, ``multiplied_rows`` and
    ``model_rows``, the model rows that hold a row of the table. Each row's uses follow from how often its
    key occurs above and below it, so the model is never joined.
    """
    d = Desk(spark, data_dir)
    accounts = to_bag(d.accounts, ["account_id"])
    comments = to_bag(d.case_comments, ["case_id"])
    above = accounts.select("account_id", F.col(WEIGHT).alias("accounts"))
    below = comments.select("case_id", F.col(WEIGHT).alias("comments"))
    cases = to_bag(d.cases, ["account_id", "case_id"]).join(above, "account_id", "left").join(below, "case_id", "left").select(
        "account_id", "case_id", WEIGHT, F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.coalesce("comments", F.lit(1)).alias("comments"),
    )
    per_account = cases.groupBy("account_id").agg(F.sum(F.col(WEIGHT) * F.col("comments")).alias("uses"))
    per_case = cases.groupBy("case_id").agg(F.sum(F.col(WEIGHT) * F.col("accounts")).alias("uses"))
    uses = {
        "accounts": accounts.join(per_account, "account_id", "left").select(WEIGHT, F.coalesce("uses", F.lit(1)).alias("uses")),
        "cases": cases.select(WEIGHT, (F.col("accounts") * F.col("comments")).alias("uses")),
        "case_comments": comments.join(per_case, "case_id", "left").select(WEIGHT, F.coalesce("uses", F.lit(0)).alias("uses")),
    }

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(WEIGHT))), F.lit(0))

    return reduce(DataFrame.unionAll, (
        table.agg(
            rows(F.lit(True)).alias("source_rows"), rows(F.col("uses") == 0).alias("lost_rows"),
            rows(F.col("uses") == 1).alias("single_rows"), rows(F.col("uses") > 1).alias("multiplied_rows"),
            F.coalesce(F.sum(F.col(WEIGHT) * F.col("uses")), F.lit(0)).alias("model_rows"),
        ).select(F.lit(name).alias("source_table"), "*")
        for name, table in uses.items()
    ))


def _spread(table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows per ``key`` (``rows``) and, for each column, whether they hold two different values (``differs_<column>``).

    NULL is a value. Values are compared by 64-bit hashes, whose smallest and largest are kept: that
    is a fixed size per key and column, so a key with very many rows is folded before it is shuffled.
    """
    hashes = {c: F.xxhash64(F.col(c).isNull(), c) for c in columns}
    return table.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), *((F.min(h) != F.max(h)).alias(f"differs_{c}") for c, h in hashes.items()))


def _differences(name: str, spread: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: keys with more than one row, and those whose rows differ in the column."""
    counts = spread.where("rows > 1").agg(
        F.count(F.lit(1)).alias("keys"), *(F.count_if(f"differs_{c}").alias(f"n{n}") for n, c in enumerate(columns)))
    each = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{n}").alias("differing_keys")) for n, c in enumerate(columns)
    ))
    return counts.select("keys", F.inline(each)).select(
        F.lit(name).alias("table_name"), "column_name", F.col("keys").alias("repeated_keys"), "differing_keys")


def explain_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every table with repeated keys, in which columns the rows of one key differ.

    Copies differ in no column, versions in some, joined children in the child's columns. One row per
    table and column other than its key: ``table_name``, ``column_name``, ``repeated_keys`` and
    ``differing_keys``. The joined model ``account_case_comments`` is judged from its two sides, each
    folded to one row per case, instead of its rows.
    """
    d = Desk(spark, data_dir)
    found = []
    for name, key in ID_COLUMNS.items():
        table = getattr(d, name)
        columns = [c for c in table.columns if c != key]
        found.append(_differences(name, _spread(table, key, columns), columns))

    parents = models.account_cases_for_comments(d.accounts, d.cases)
    upper = [c for c in parents.columns if c != "case_id"]
    comments = d.case_comments.select("case_id", *(F.col(c).alias(name) for c, name in models.COMMENT_COLUMNS.items()))
    lower = list(models.COMMENT_COLUMNS.values())
    children = _spread(comments, "case_id", lower).withColumnRenamed("rows", "children")
    both = _spread(parents, "case_id", upper).join(children, "case_id", "left").withColumn(
        "rows", F.col("rows") * F.coalesce("children", F.lit(1)))
    return reduce(DataFrame.unionAll, [*found, _differences("account_case_comments", both, [*upper, *lower])])
