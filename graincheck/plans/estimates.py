"""Estimates and discovery over the desk's extracts.

Cheaper-than-exact measurements (sketches and samples) for very large
extracts, and the discovery of the cases extract's grain.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.functions import safe_ratio
from graincheck.operators.approx import (
    approx_distinct,
    approx_quantiles,
    heavy_hitters,
    key_sample,
)
from graincheck.operators.grain import minimal_grains
from graincheck.sources.desk import CASES, Desk
from graincheck.sources.store import shared_root


def discover_case_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal column sets (up to three columns) identifying a row of the distinct cases.

    The distinct rows are checkpointed to the shared checkpoint folder once,
    then each width is checked in one grouping-sets job.
    """
    shared_root(spark)
    cases = Desk(spark, data_dir).cases
    distinct_rows = cases.distinct().checkpoint(eager=True)
    grains = minimal_grains(distinct_rows, max_width=3)
    return spark.createDataFrame(
        [(list(g), len(g)) for g in grains], "key_columns array<string>, width int"
    )


def approx_distinct_comment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct comment ids and case ids of the raw comments, and the ratio."""
    comments = Desk(spark, data_dir).case_comments
    est = approx_distinct(comments, ["comment_id", "case_id"])
    return est.select(
        "total_rows",
        F.col("approx_distinct_comment_id").alias("approx_distinct_comment_ids"),
        F.col("approx_distinct_case_id").alias("approx_distinct_case_ids"),
        safe_ratio(F.col("total_rows"), F.col("approx_distinct_comment_id")).alias("approx_ratio"),
    )


def approx_top_cases_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases holding at least 1% of all comment rows, with their row counts."""
    return heavy_hitters(Desk(spark, data_dir).case_comments, ["case_id"], min_share=0.01)


def approx_comments_per_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment rows per case, and the exact maximum."""
    d = Desk(spark, data_dir)
    cases = d.cases.select("case_id").distinct()
    per_case = d.case_comments.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("rows"))
    counts = cases.join(per_case, "case_id", "left").select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    out = approx_quantiles(counts, "rows", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out


SAMPLE_FRACTION = 0.05


def sampled_fanout_estimate(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                            seed: int = 42) -> DataFrame:
    """Rows per ``case_id`` of ``account_case_comments``, estimated from samples of its inputs.

    Three samples of the same ``fraction`` add up to the model:

    * comment rows, drawn one by one, so that a case with very many comments counts
      by its share instead of being wholly in or out;
    * case ids, for the number of keys and for the cases without a comment;
    * account ids, for the accounts without a case, which share the NULL key.

    With n sampled comment rows and k sampled case ids, the relative standard error of the
    ratio is about ``sqrt(1/n + 1/k)``, and a little more where cases come in many
    versions; with ``fraction=1`` the result is exact. Output: ``sample_fraction``,
    ``sampled_keys``, ``sampled_rows``, ``estimated_ratio``, ``estimated_rows``, ``estimated_keys``.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"a sample fraction must be in (0, 1], got {fraction}")
    d = Desk(spark, data_dir)
    accounts, cases = d.accounts.select("account_id"), d.cases.select("case_id", "account_id")
    comments = d.case_comments.select("case_id")

    def some(df: DataFrame, key: str) -> DataFrame:
        return df.where(key_sample(F.col(key), fraction, seed))

    drawn = comments.sample(fraction=fraction, seed=seed).groupBy("case_id").agg(F.count(F.lit(1)).alias("n"))
    commented = cases.join(drawn, "case_id").join(accounts, "account_id").agg(F.sum("n").alias("rows"))

    per_case = some(cases, "case_id").join(accounts, "account_id").groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n"))
    has_comment = some(comments, "case_id").distinct().withColumn("commented", F.lit(True))
    by_case = per_case.join(has_comment, "case_id", "left").agg(
        F.count("case_id").alias("keys"),
        F.sum(F.when(F.col("commented").isNull(), F.col("n"))).alias("rows"),
        F.count_if(F.col("case_id").isNull()).alias("missing"),
    )
    childless = some(accounts, "account_id").join(some(cases, "account_id"), "account_id", "left_anti").agg(
        F.count(F.lit(1)).alias("rows"))

    def part(df: DataFrame, keys=F.lit(0), missing=F.lit(0)) -> DataFrame:
        return df.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), keys.cast("long").alias("keys"),
                         missing.cast("long").alias("missing"))

    parts = part(commented).unionByName(part(by_case, F.col("keys"), F.col("missing"))).unionByName(
        part(childless, missing=F.col("rows")))
    total = parts.agg(F.sum("rows").alias("rows"), F.sum("keys").alias("keys"),
                      (F.sum("missing") > 0).cast("long").alias("null_key"))
    share = F.lit(float(fraction))
    return total.select(
        share.alias("sample_fraction"),
        (F.col("keys") + F.col("null_key")).alias("sampled_keys"),
        F.col("rows").alias("sampled_rows"),
        (F.col("rows") / share).alias("estimated_rows"),
        (F.col("keys") / share + F.col("null_key")).alias("estimated_keys"),
    ).select(
        "sample_fraction", "sampled_keys", "sampled_rows",
        safe_ratio(F.col("estimated_rows"), F.col("estimated_keys")).alias("estimated_ratio"),
        "estimated_rows", "estimated_keys",
    )


def _grain_sql() -> str:
    # Expected-result SQL: every column set of one to three columns, its distinct
    # count against the distinct rows, and the minimal ones among the grains.
    cols = [f.name for f in CASES.fields]
    parts = []
    for width in (1, 2, 3):
        for combo in combinations(cols, width):
            names = ", ".join(f"'{c}'" for c in combo)
            parts.append(
                f"SELECT [{names}] AS key_columns, {width} AS width, "
                f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(combo)} FROM d)) AS n FROM (SELECT 1)"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH d AS (SELECT DISTINCT * FROM cases),
total AS (SELECT count(*) AS n FROM d),
sets AS ({body}),
grains AS (SELECT key_columns, width FROM sets WHERE n = (SELECT n FROM total))
SELECT g.key_columns, g.width::INTEGER AS width FROM grains g
WHERE NOT EXISTS (
  SELECT 1 FROM grains h WHERE h.width < g.width AND list_has_all(g.key_columns, h.key_columns)
)
"""


DISCOVER_CASE_GRAIN_SQL = _grain_sql()
