"""The desk's streaming jobs over arriving extract files.

Each job reads an extract as a file stream, keeps its state in the stream's
checkpoint under the workspace, and processes what is available before
returning the current result. Rerunning a job resumes from its checkpoint:
files already processed are not read again and nothing is counted twice. A
file that was changed after it was read stops the job with an error.

Exact distinct counts need to remember every id seen, so those jobs keep
their de-duplication state for as long as late rows may arrive. Unless the
session names a state store, they keep it in RocksDB, off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from graincheck.functions import safe_ratio
from graincheck.operators.profile import key_profile
from graincheck.sources.desk import CASE_COMMENTS, USERS, table_path
from graincheck.sources.store import workspace
from graincheck.streaming.changelog import (
    merge_latest_batch,
    read_changes,
    read_files,
    read_latest,
    run_available,
    write_batch,
)


def _comments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, data_dir, "case_comments", CASE_COMMENTS)


def _location(spark: SparkSession, data_dir: str, job: str, warehouse: str | None) -> str:
    return f"{workspace(spark, data_dir, warehouse)}/streams/{job}"


def stream_comments_batch_checks(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                                 max_ratio: float = 1.0) -> DataFrame:
    """The ``comment_id`` key check on every micro-batch of the comment stream, one row per batch.

    Columns: ``batch_id``, ``row_count``, ``unique_combinations``,
    ``fanout_ratio``, ``max_allowed_ratio``, ``passed``. A batch passes when
    its rows per distinct ``comment_id`` (NULL a value) stay within the limit.
    """
    location = _location(spark, data_dir, "comment_batch_checks", warehouse)
    results = f"{location}/results"

    def check(batch: DataFrame, batch_id: int) -> None:
        row = key_profile(batch, ["comment_id"], tolerance=max_ratio).select(
            F.col("total_rows").alias("row_count"),
            F.col("distinct_groups").alias("unique_combinations"),
            "fanout_ratio",
            F.lit(float(max_ratio)).alias("max_allowed_ratio"),
            (~F.col("fanout_detected")).alias("passed"),
        )
        write_batch(row, results, batch_id)

    run_available(_comments_stream(spark, data_dir).writeStream.foreachBatch(check),
                  f"{location}/_checkpoint", table_path(data_dir, "case_comments"))
    changes = read_changes(spark, results, "row_count bigint, unique_combinations bigint, fanout_ratio double, "
                                           "max_allowed_ratio double, passed boolean")
    return changes.select("batch_id", "row_count", "unique_combinations", "fanout_ratio", "max_allowed_ratio",
                          "passed")


def stream_case_comments_dedup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Streaming load of comments into a table, one row per ``comment_id``, however late it arrives.

    The Parquet file sink commits each micro-batch exactly once through its
    log, and the de-duplication state lives in the checkpoint, so a restart
    neither loses nor repeats rows.
    """
    location = _location(spark, data_dir, "case_comments_dedup", warehouse)
    table = f"{location}/table"
    deduped = _comments_stream(spark, data_dir).dropDuplicates(["comment_id"])
    run_available(deduped.writeStream.format("parquet").option("path", table).outputMode("append"),
                  f"{location}/_checkpoint", table_path(data_dir, "case_comments"))
    try:
        return spark.read.schema(CASE_COMMENTS).parquet(table)
    except AnalysisException:
        # No micro-batch has written yet.
        return spark.createDataFrame([], CASE_COMMENTS)


def stream_comment_counts_per_case(spark: SparkSession, data_dir: str, warehouse: str | None = None
                                   ) -> DataFrame:
    """Running count of distinct comments per ``case_id`` (NULL a group of its own).

    Each ``(case_id, comment_id)`` pair counts once, so redeliveries and repeats
    never double count. Counts only grow, so the current value of a case is the
    largest one emitted for it.
    """
    location = _location(spark, data_dir, "comment_counts_per_case", warehouse)
    changes = f"{location}/changes"
    counts = (
        _comments_stream(spark, data_dir)
        .where(F.col("comment_id").isNotNull())
        .dropDuplicates(["case_id", "comment_id"])
        .groupBy("case_id")
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: merge_latest_batch(batch, changes, batch_id, ["case_id"], "comment_count")),
        f"{location}/_checkpoint", table_path(data_dir, "case_comments"))
    return read_latest(spark, changes, "case_id string, comment_count bigint", ["case_id"], "comment_count")


def stream_key_profile_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running fanout monitor on ``comment_id``: rows, distinct ids, ratio and flag.

    The stream keeps a running row count per ``comment_id``; the profile sums
    the latest count of every id (NULL included in the rows, not in the ids).
    """
    location = _location(spark, data_dir, "comment_key_profile", warehouse)
    changes = f"{location}/changes"
    per_id = _comments_stream(spark, data_dir).groupBy("comment_id").agg(F.count(F.lit(1)).alias("rows"))
    run_available(per_id.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: merge_latest_batch(batch, changes, batch_id, ["comment_id"], "rows")),
        f"{location}/_checkpoint", table_path(data_dir, "case_comments"))
    latest = read_latest(spark, changes, "comment_id string, rows bigint", ["comment_id"], "rows")
    summary = latest.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.count("comment_id").alias("distinct_ids"),
    )
    return summary.select(
        "total_rows", "distinct_ids", safe_ratio(F.col("total_rows"), F.col("distinct_ids")).alias("fanout_ratio")
    ).withColumn("fanout_detected", F.col("fanout_ratio") > F.lit(1.0))


def _newest(created_at: str = "created_at"):
    # Orders versions: any timestamp beats NULL, then the later timestamp wins.
    return F.struct(F.col(created_at).isNotNull().alias("has_time"), F.col(created_at).alias("time"))


def stream_users_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Current users table, one row per ``customer_id``: the version with the newest ``created_at``.

    The stream keeps the newest version per customer as state; each batch's
    changed customers are appended under its batch id, and the table is the
    newest version per customer among them, so an older version never
    overwrites a newer one, whatever order versions arrive in.
    """
    location = _location(spark, data_dir, "users_latest", warehouse)
    changes = f"{location}/changes"
    users = read_files(spark, data_dir, "users", USERS)
    latest = users.groupBy("customer_id").agg(
        F.max(F.struct(_newest().alias("rank"), F.col("name"), F.col("email"))).alias("v"))
    flat = latest.select("customer_id", F.col("v.rank.time").alias("created_at"), "v.name", "v.email")
    run_available(flat.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: merge_latest_batch(batch, changes, batch_id, ["customer_id"], [_newest().desc()])),
        f"{location}/_checkpoint", table_path(data_dir, "users"))
    newest = read_latest(spark, changes, "customer_id bigint, created_at timestamp, name string, email string",
                         ["customer_id"], [_newest().desc()])
    return newest.select("customer_id", "name", "email", "created_at")


def stream_daily_comment_volume(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct comments per written date (``created_date`` text), late arrivals included.

    Files may arrive in any order and however late: there is no watermark, so
    no first delivery is ever dropped, and the stream remembers every comment
    it has counted.
    """
    location = _location(spark, data_dir, "daily_comment_volume", warehouse)
    changes = f"{location}/changes"
    daily = (
        _comments_stream(spark, data_dir)
        .where(F.col("comment_id").isNotNull())
        .dropDuplicates(["created_date", "comment_id"])
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    run_available(daily.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: merge_latest_batch(batch, changes, batch_id, ["created_date"], "comments")),
        f"{location}/_checkpoint", table_path(data_dir, "case_comments"))
    return read_latest(spark, changes, "created_date string, comments bigint", ["created_date"], "comments")


STREAM_COMMENT_COUNTS_PER_CASE_SQL = """
SELECT case_id, count(DISTINCT comment_id)::BIGINT AS comment_count FROM case_comments GROUP BY case_id
"""

STREAM_KEY_PROFILE_COMMENTS_SQL = """
WITH s AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT comment_id)::BIGINT AS distinct_ids
           FROM case_comments)
SELECT total_rows, distinct_ids,
       CASE WHEN distinct_ids = 0 THEN 0.0 ELSE total_rows::DOUBLE / distinct_ids END AS fanout_ratio,
       (CASE WHEN distinct_ids = 0 THEN 0.0 ELSE total_rows::DOUBLE / distinct_ids END) > 1 AS fanout_detected
FROM s
"""

STREAM_DAILY_COMMENT_VOLUME_SQL = """
SELECT created_date, count(DISTINCT comment_id)::BIGINT AS comments FROM case_comments GROUP BY created_date
"""
