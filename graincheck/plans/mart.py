"""The case mart: one clean row per case for reporting, published only if its key checks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.operators.repair import keep_first
from graincheck.operators.suite import Check, key_ratio_check, not_null_check, publish_if_passing
from graincheck.sources.desk import Desk
from graincheck.sources.store import publish, read_published, workspace

CASE_COLUMNS = ["subject", "priority", "status", "created_date", "last_modified"]


def _once(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``; of differing rows the first in column order."""
    rows = table.where(F.col(key).isNotNull()).select(key, *columns)
    return keep_first(rows, [key], [F.col(c).asc_nulls_last() for c in columns])


def _activity(children: DataFrame, id_col: str, time: str, count: str, latest: str) -> DataFrame:
    """Distinct children of each case and the latest ``time``. A hot case is counted by its children first."""
    known = children.where(F.col("case_id").isNotNull())
    return known.groupBy("case_id").agg(F.count_distinct(id_col).alias(count), F.max(time).alias(latest))


def case_mart(
    accounts: DataFrame, contacts: DataFrame, cases: DataFrame, comments: DataFrame, history: DataFrame
) -> DataFrame:
    """One row per case, from its newest version, with its account, contact and activity.

    Every side is brought to one row per key before it is joined, so no join can multiply rows.
    Columns of an unknown account or contact are NULL; a case without activity has counts of 0.
    """
    newest = keep_first(cases, ["case_id"], [F.col("last_modified").desc_nulls_last()])
    said = _activity(comments, "comment_id", "created_date", "comment_count", "latest_comment_date")
    changed = _activity(history, "history_id", "changed_at", "change_count", "latest_change_at")
    rows = (
        newest.join(said, "case_id", "left").join(changed, "case_id", "left")
        .join(_once(accounts, "account_id", ["account_name", "industry", "segment"]), "account_id", "left")
        .join(_once(contacts, "contact_id", ["contact_name", "email"]), "contact_id", "left")
    )
    return rows.select(
        "case_id", "account_id", "account_name", "industry", "segment", "contact_id", "contact_name", "email", *CASE_COLUMNS,
        F.coalesce("comment_count", F.lit(0)).alias("comment_count"),
        F.coalesce("change_count", F.lit(0)).alias("change_count"),
        "latest_comment_date", "latest_change_at",
    )


def mart_checks(table: DataFrame) -> list[Check]:
    """What a build must pass before it is published."""
    return [not_null_check("case_mart", table, "case_id"), key_ratio_check("case_mart", table, ["case_id"], 1.0)]


def publish_case_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the case mart aside, check it, publish it if it passes, and return what readers see.

    Readers use the name ``case_mart``. A build that fails leaves them the one before it; the results
    of the last checks are in the table ``case_mart_checks``.
    """
    d = Desk(spark, data_dir)
    root = workspace(spark, data_dir, warehouse)
    mart = case_mart(d.accounts, d.contacts, d.cases, d.case_comments, d.case_history)
    results = publish_if_passing(mart, f"{root}/case_mart", mart_checks, "case_mart")
    publish(results, f"{root}/case_mart_checks", "case_mart_checks")
    return read_published(spark, f"{root}/case_mart", mart.schema)
