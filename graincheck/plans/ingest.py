"""Loading the desk's extracts into clean tables.

* ``ingest_case_comments_clean`` validates raw comments, writes the failures to
  a quarantine table and the first delivery of every valid comment to the
  clean table (``quarantine_case_comments`` returns the quarantine side);
* ``ingest_accounts_dedup`` loads accounts without their repeated rows;
* ``dedupe_comment_redeliveries`` keeps the first delivery of every comment;
* ``upsert_cases_current`` merges case versions into a current-state table,
  merged on read;
* ``snapshot_case_versions`` keeps every version with the period it was valid in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.functions import is_iso_date
from graincheck.operators.ingest import split_valid
from graincheck.operators.repair import keep_first
from graincheck.operators.versions import version_periods
from graincheck.sources.desk import CASES, Desk, read_table, table_path
from graincheck.sources.files import unseen_rows
from graincheck.sources.store import LatestTable, publish, workspace


def comment_rules() -> list:
    """Validation of a raw comment, in priority order: the first rule a row breaks is its reason."""
    return [
        ("missing_case_id", F.col("case_id").isNotNull()),
        ("bad_created_date", is_iso_date(F.col("created_date"))),
    ]


def load_comments(raw: DataFrame, clean_location: str, quarantine_location: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``raw`` comments; write the quarantine and the clean table; return both as written.

    The clean table holds one row per valid ``comment_id``: its earliest
    delivery by ``loaded_at``, all columns as delivered. Both tables are
    published as new versions that replace an earlier load, so a rerun over
    the same files leaves the same tables.
    """
    valid, _ = split_valid(raw, comment_rules())
    quarantine = quarantine_comments(raw, quarantine_location)
    clean = publish(keep_first(valid, ["comment_id"], [F.col("loaded_at").asc()]), clean_location)
    return clean, quarantine


def quarantine_comments(raw: DataFrame, location: str) -> DataFrame:
    """Write the ``raw`` comments that fail validation, with their reason; return them as written."""
    return publish(split_valid(raw, comment_rules())[1], location)


def ingest_case_comments_clean(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load raw comments into the clean comments table (invalid rows quarantined)."""
    ws = workspace(spark, data_dir, warehouse)
    raw = read_table(spark, data_dir, "case_comments")
    return load_comments(raw, f"{ws}/case_comments_clean", f"{ws}/case_comments_quarantine")[0]


def quarantine_case_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine side of the comment load: failing rows with their reason.

    The table lies beside the clean comments, which this job neither reads nor writes.
    """
    location = f"{workspace(spark, data_dir, warehouse)}/case_comments_quarantine"
    return quarantine_comments(read_table(spark, data_dir, "case_comments"), location)


def ingest_accounts_dedup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the accounts extract without its exact repeated rows, replacing an earlier load."""
    accounts = read_table(spark, data_dir, "accounts").distinct()
    return publish(accounts, f"{workspace(spark, data_dir, warehouse)}/accounts")


def dedupe_comment_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery, by ``loaded_at``, of every comment; no other validation."""
    comments = Desk(spark, data_dir).case_comments
    return keep_first(comments, ["comment_id"], [F.col("loaded_at").asc()])


def merge_new_files(spark: SparkSession, path: str, target: LatestTable) -> bool:
    """Merge the files at ``path`` that ``target`` has not seen in their present version; False if there are none."""
    rows, files = unseen_rows(spark, path, target.schema, target.log.covered())
    return bool(files) and target.merge(f"files-{uuid.uuid4().hex}", rows, covers=files)


def upsert_cases_current(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the files of the cases extract into the current-state cases table, newest version winning.

    Each run merges the files that are new, or that were exported again under their old name, since the
    last one. The target is merged on read (``LatestTable``): rows and the list of files
    they came from are committed together, so a restart applies a file once, and a merge costs the
    new files, not the table. The current state keeps, per ``case_id``, the version with the greatest
    ``last_modified``, in whatever order versions arrive.
    """
    location = f"{workspace(spark, data_dir, warehouse)}/cases_current"
    target = LatestTable(spark, f"{location}/versions", CASES, ["case_id"], "last_modified")
    merge_new_files(spark, table_path(data_dir, "cases"), target)
    return target.current()


def snapshot_case_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the cases extract into the history of every case, and return each version with its period.

    One row per ``case_id`` and ``last_modified``: the columns of the version, ``valid_from``, ``valid_to``
    (NULL for the newest) and ``is_current``. Periods follow from the versions merged so far, so a
    version that arrives late splits the period it falls into, and merging a version again changes nothing.
    """
    location = f"{workspace(spark, data_dir, warehouse)}/case_versions"
    versions = LatestTable(spark, location, CASES, ["case_id", "last_modified"], "last_modified")
    merge_new_files(spark, table_path(data_dir, "cases"), versions)
    periods = version_periods(versions.current(), "case_id", "last_modified").drop("last_modified")
    return periods.withColumn("is_current", F.col("valid_to").isNull())


INGEST_CASE_COMMENTS_CLEAN_SQL = """
SELECT comment_id, case_id, comment_body, created_date, is_public, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY loaded_at) AS rn
  FROM case_comments
  WHERE case_id IS NOT NULL
    AND regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(created_date, '%Y-%m-%d'), '%Y-%m-%d') = created_date
) WHERE rn = 1
"""

QUARANTINE_CASE_COMMENTS_SQL = """
SELECT comment_id, case_id, comment_body, created_date, is_public, loaded_at,
       CASE WHEN case_id IS NULL THEN 'missing_case_id' ELSE 'bad_created_date' END AS reason
FROM case_comments
WHERE case_id IS NULL
   OR created_date IS NULL
   OR NOT regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR coalesce(strftime(try_strptime(created_date, '%Y-%m-%d'), '%Y-%m-%d') <> created_date, TRUE)
"""

INGEST_ACCOUNTS_DEDUP_SQL = "SELECT DISTINCT * FROM accounts"

DEDUPE_COMMENT_REDELIVERIES_SQL = """
SELECT comment_id, case_id, comment_body, created_date, is_public, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY loaded_at) AS rn FROM case_comments)
WHERE rn = 1
"""

UPSERT_CASES_CURRENT_SQL = """
SELECT case_id, account_id, contact_id, subject, priority, status, origin, created_date, last_modified
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY last_modified DESC) AS rn FROM cases)
WHERE rn = 1
"""

SNAPSHOT_CASE_VERSIONS_SQL = """
SELECT case_id, account_id, contact_id, subject, priority, status, origin, created_date,
       last_modified AS valid_from,
       lead(last_modified) OVER (PARTITION BY case_id ORDER BY last_modified) AS valid_to,
       lead(last_modified) OVER (PARTITION BY case_id ORDER BY last_modified) IS NULL AS is_current
FROM (SELECT DISTINCT ON (case_id, last_modified) * FROM cases)
"""
