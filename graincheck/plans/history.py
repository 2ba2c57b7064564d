"""Jobs about time: which case version was valid, and when a model began to fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graincheck.functions import safe_ratio, utc_date
from graincheck.operators._kernel import GROUPS, N, TOTAL, group_counts, rows_and_groups
from graincheck.operators.bags import WEIGHT
from graincheck.operators.repair import keep_first
from graincheck.operators.versions import attach_version
from graincheck.plans import models
from graincheck.sources.desk import Desk

CASE_AT_DELIVERY = {
    "account_id": "account_id", "subject": "subject", "priority": "priority", "status": "status",
    "last_modified": "version_at",
}


def comments_as_of_case_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its case as it stood when the comment was first delivered.

    One row per ``comment_id``, however many versions its case has. A comment delivered before the first
    known version gets that one; without a known case the case columns are NULL.
    """
    d = Desk(spark, data_dir)
    comments = keep_first(d.case_comments, ["comment_id"], [F.col("loaded_at").asc()]).select(
        "comment_id", "case_id", F.col("created_date").alias("comment_created_date"), "loaded_at")
    return attach_version(comments, d.cases, "case_id", "loaded_at", "last_modified", CASE_AT_DELIVERY)


def model_fanout_over_time(spark: SparkSession, data_dir: str, tolerance: float = 1.001) -> DataFrame:
    """Rows per case of ``account_case_comments`` as it stood at the end of each month of comment loads.

    A month adds its comment rows, once for every row of their case in ``account_cases``, less the
    padded rows that first comments replace. These additions come from counts per case and
    month and are summed up over the months, so that no month's model is built or joined.
    Comments without a load time belong to no month.
    """
    d = Desk(spark, data_dir)
    parents = models.account_cases_bag(d.accounts, d.cases)
    start = rows_and_groups(parents, ["case_id"], WEIGHT)
    copies = group_counts(parents.where(F.col("case_id").isNotNull()), ["case_id"], WEIGHT).withColumnRenamed(N, "copies")

    month = F.date_format(utc_date(F.col("loaded_at")), "yyyy-MM")
    loads = d.case_comments.select("case_id", month.alias("load_month")).where(F.col("load_month").isNotNull())
    loads = group_counts(loads, ["case_id", "load_month"])
    first = F.row_number().over(Window.partitionBy("case_id").orderBy("load_month")) == 1
    added = loads.withColumn("new", F.col(N) - F.when(first, 1).otherwise(0)).join(copies, "case_id", "left")
    months = added.groupBy("load_month").agg(F.coalesce(F.sum(F.col("new") * F.col("copies")), F.lit(0)).alias("added"))

    # One row per month from here on.
    so_far = F.sum("added").over(Window.orderBy("load_month"))
    ratio = safe_ratio(F.col("total_rows"), F.col("distinct_groups"))
    return (
        months.select("load_month", so_far.alias("so_far"))
        .crossJoin(F.broadcast(start))
        .select("load_month", (F.col(TOTAL) + F.col("so_far")).alias("total_rows"), F.col(GROUPS).alias("distinct_groups"))
        .select("*", ratio.alias("fanout_ratio"), (ratio > F.lit(float(tolerance))).alias("fanout_detected"))
    )


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments and field changes of every known case in one order, each event with its contents.

    Stacked instead of joined, the two can't multiply each other. One row per event: ``case_id``,
    ``event_no`` (from 1), ``event_at``, ``event_type``, ``event_id`` and the columns of its type.
    Events are numbered within each month and then moved up by the case's earlier months,
    so that even a case with a large share of all events is ordered by many tasks.
    """
    d = Desk(spark, data_dir)
    comments = keep_first(d.case_comments, ["comment_id"], [F.col("loaded_at").asc()]).select(
        "case_id", F.col("loaded_at").alias("event_at"), F.lit("comment").alias("event_type"),
        F.col("comment_id").alias("event_id"), "comment_body")
    rest = [F.col(c).asc_nulls_last() for c in d.case_history.columns if c != "history_id"]
    changes = keep_first(d.case_history, ["history_id"], rest).select(
        "case_id", F.col("changed_at").alias("event_at"), F.lit("change").alias("event_type"),
        F.col("history_id").cast("string").alias("event_id"), "field", "old_value", "new_value")
    events = comments.unionByName(changes, allowMissingColumns=True)
    events = events.withColumn("month", F.trunc(utc_date(F.col("event_at")), "month"))
    events = events.join(d.cases.select("case_id").distinct(), "case_id", "left_semi")

    earlier = Window.partitionBy("case_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = group_counts(events, ["case_id", "month"]).select(
        "case_id", "month", F.coalesce(F.sum(N).over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("case_id", "month").orderBy("event_at", "event_type", "event_id"))
    return events.withColumn("place", place).join(offsets, ["case_id", "month"]).select(
        "case_id", (F.col("before") + F.col("place")).alias("event_no"), "event_at", "event_type", "event_id",
        "comment_body", "field", "old_value", "new_value",
    )
