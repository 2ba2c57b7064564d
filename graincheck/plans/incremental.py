"""Models kept current by signed changes instead of being joined anew.

Both models join accounts, cases and comments. When rows of any of the three arrive, only
what they change is joined: new accounts with all cases, new cases with the accounts before, and new
comments with the cases they belong to. An account's padded row is taken back when its first case
arrives. The changes are added to the stored groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from graincheck.operators.bags import WEIGHT, to_bag
from graincheck.operators.repair import join_children
from graincheck.plans.models import ACCOUNT_CASE_GRAIN, ACCOUNT_COLUMNS, CASE_COLUMNS, COMMENT_COLUMNS
from graincheck.sources.desk import SCHEMAS, table_path
from graincheck.sources.files import unseen_rows
from graincheck.sources.store import CommitLog, TallyTable, workspace

TABLES = ["accounts", "cases", "case_comments"]
_GRAIN = [StructField(c, StringType()) for c in ACCOUNT_CASE_GRAIN]
PADDING = StructType([*_GRAIN, StructField("joined_rows", LongType())])
CHANGES = StructType([*PADDING, StructField("comment_count", LongType()), StructField("latest_comment_date", StringType())])
COMMENT_ROWS = StructType([*_GRAIN, *(StructField(c, StringType()) for c in COMMENT_COLUMNS.values())])


def _folded(name: str, rows: DataFrame) -> DataFrame:
    """What the model needs of a table's rows, one row per distinct combination."""
    if name == "accounts":
        return to_bag(rows, ACCOUNT_COLUMNS)
    if name == "cases":
        named = rows.where(F.col("account_id").isNotNull()).withColumnRenamed("created_date", "case_created_date")
        return to_bag(named, ["account_id", *CASE_COLUMNS, "case_created_date"])
    return rows.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count("comment_id").alias("comments"), F.max("created_date").alias("latest"))


def _pairs(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Joined accounts and cases as a bag over the model's columns."""
    cases = cases.withColumnRenamed(WEIGHT, "copies")
    return accounts.join(cases, "account_id").select(*ACCOUNT_CASE_GRAIN, (F.col(WEIGHT) * F.col("copies")).alias(WEIGHT))


def model_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """How the groups of the model change when ``new`` rows join the ``old``; all tables folded.

    ``joined_rows`` counts the account and case rows behind a group, padded ones included.
    """
    both = {name: old[name].unionByName(new[name]) for name in old}
    comments = both["case_comments"].groupBy("case_id").agg(
        F.sum("comments").alias("comments"), F.max("latest").alias("latest"))
    fresh = _pairs(new["accounts"], both["cases"]).unionByName(_pairs(old["accounts"], new["cases"]))
    fresh = fresh.join(comments, "case_id", "left").withColumn("joined", F.col(WEIGHT))
    touched = old["cases"].join(new["case_comments"].select("case_id"), "case_id", "left_semi")
    known = _pairs(old["accounts"], touched).join(new["case_comments"], "case_id").withColumn("joined", F.lit(0))
    changes = fresh.unionByName(known).select(
        *ACCOUNT_CASE_GRAIN, F.col("joined").alias("joined_rows"),
        (F.col(WEIGHT) * F.coalesce("comments", F.lit(0))).alias("comment_count"), F.col("latest").alias("latest_comment_date"),
    )

    padding = _childless_accounts(old, new).select(
        "*", F.lit(0).cast("long").alias("comment_count"), F.lit(None).cast("string").alias("latest_comment_date"))
    return changes.unionByName(padding)


def _childless_accounts(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Padded rows of accounts without a case: added with a new account, taken back with its first case."""
    def padded(accounts: DataFrame, sign: int) -> DataFrame:
        return accounts.select(
            *ACCOUNT_COLUMNS, *(F.lit(None).cast("string").alias(c) for c in ACCOUNT_CASE_GRAIN if c not in ACCOUNT_COLUMNS),
            (F.lit(sign) * F.col(WEIGHT)).alias("joined_rows"),
        )

    had, have = (cases.select("account_id").distinct() for cases in (old["cases"], new["cases"]))
    alone = new["accounts"].join(had.union(have).distinct(), "account_id", "left_anti")
    no_longer = old["accounts"].join(have, "account_id", "left_semi").join(had, "account_id", "left_anti")
    return padded(alone, 1).unionByName(padded(no_longer, -1))


def comment_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """New rows of ``account_case_comments`` with a comment, and changes of its rows without one.

    The comments are given as they are, accounts and cases folded. The second result counts the model's
    padded rows (``joined_rows``): those of cases without a comment and of accounts without a case.
    """
    both = {name: old[name].unionByName(new[name]) for name in old}
    fresh = _pairs(new["accounts"], both["cases"]).unionByName(_pairs(old["accounts"], new["cases"]))
    known = _pairs(old["accounts"], old["cases"])
    rows = reduce(DataFrame.unionByName, (
        join_children(pairs, comments, "case_id", COMMENT_COLUMNS, split_hot_keys="auto")
        for pairs, comments in ((fresh, both["case_comments"]), (known, new["case_comments"]))
    ))
    copies = F.explode(F.array_repeat(F.lit(0), F.col(WEIGHT).cast("int"))).alias("copy")
    rows = rows.select(*ACCOUNT_CASE_GRAIN, *COMMENT_COLUMNS.values(), copies).drop("copy")

    told = {name: tables["case_comments"].select("case_id").distinct()
            for name, tables in (("old", old), ("new", new), ("both", both))}
    silent = fresh.join(told["both"], "case_id", "left_anti").select(*ACCOUNT_CASE_GRAIN, F.col(WEIGHT).alias("joined_rows"))
    answered = known.join(told["new"], "case_id", "left_semi").join(told["old"], "case_id", "left_anti").select(
        *ACCOUNT_CASE_GRAIN, (-F.col(WEIGHT)).alias("joined_rows"))
    padding = silent.unionByName(answered).unionByName(_childless_accounts(old, new).select(*ACCOUNT_CASE_GRAIN, "joined_rows"))
    return rows, padding


def _take_in(
    spark: SparkSession, data_dir: str, location: str, seen: set[str], fold: Callable[[str, DataFrame], DataFrame]
) -> tuple[str, list[str], dict[str, DataFrame], dict[str, DataFrame]]:
    """Store the rows of all files not ``seen`` yet: an id for them, the files, and each table's old and new rows.

    They count from the moment a commit covers the id. A run that dies before that leaves rows that nobody reads.
    """
    arrived = {name: unseen_rows(spark, table_path(data_dir, name), SCHEMAS[name], seen, changed_too=False) for name in TABLES}
    files = reduce(list.__add__, (ids for _, ids in arrived.values()))
    taken, old, new = f"input-{uuid.uuid4().hex}", {}, {}
    for name, (rows, _) in arrived.items() if files else ():
        log, folded = CommitLog(spark, f"{location}/{name}"), fold(name, rows)
        old[name] = _counted(log.rows(folded.schema), seen)
        new[name] = log.batch(taken, log.append(taken, folded, known_new=True), folded.schema)
    return taken, files, old, new


def _counted(rows: DataFrame, seen: set[str]) -> DataFrame:
    """The rows of a log whose batches a commit covers."""
    return rows.where(F.col("batch").isin(sorted(b for b in seen if b.startswith("input-")))).drop("batch")


def incremental_account_cases_with_fix(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """``account_cases_with_fix`` kept current while accounts, cases and comments arrive in any order.

    Each run takes in the files that are new since the last one and adds what they change to the stored
    model; it equals a full build from all rows so far. Comments are kept as counts per case, so theirs
    are never read again. Everything a run adds becomes visible with one commit, so a run that
    dies is repeated in full and one that succeeds never is. A file that changed is an error.
    """
    location = f"{workspace(spark, data_dir, warehouse)}/incremental_account_cases_with_fix"
    model = TallyTable(spark, f"{location}/model", CHANGES, ACCOUNT_CASE_GRAIN,
                       ["joined_rows", "comment_count"], ["latest_comment_date"])
    taken, files, old, new = _take_in(spark, data_dir, location, model.log.covered(), _folded)
    if files:
        model.merge(f"changes-{taken}", model_changes(old, new), covers=[taken, *files])
    return model.current().select(*ACCOUNT_CASE_GRAIN, "comment_count", "latest_comment_date")


def incremental_account_case_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """``account_case_comments`` kept current while accounts, cases and comments arrive in any order.

    Rows with a comment only ever come in addition, so each run appends those that its new files give rise
    to; reading them joins nothing. Padded rows go when a first comment or case arrives, so they are kept as
    running totals. The result equals a full build from all rows so far, and a run is applied as a
    whole or not at all. A file that changed is an error.
    """
    location = f"{workspace(spark, data_dir, warehouse)}/incremental_account_case_comments"
    padding = TallyTable(spark, f"{location}/padding", PADDING, ACCOUNT_CASE_GRAIN, ["joined_rows"], [])

    def fold(name: str, rows: DataFrame) -> DataFrame:
        if name != "case_comments":
            return _folded(name, rows)
        return rows.where("case_id IS NOT NULL").select("case_id", *COMMENT_COLUMNS)

    taken, files, old, new = _take_in(spark, data_dir, location, padding.log.covered(), fold)
    model = CommitLog(spark, f"{location}/rows")
    if files:
        rows, padded = comment_changes(old, new)
        model.append(taken, rows, known_new=True)
        padding.merge(f"changes-{taken}", padded, covers=[taken, *files])
    with_comment = _counted(model.rows(COMMENT_ROWS), padding.log.covered())
    copies = F.explode(F.array_repeat(F.lit(0), F.col("joined_rows").cast("int"))).alias("copy")
    without = padding.current().select(
        *ACCOUNT_CASE_GRAIN, *(F.lit(None).cast("string").alias(c) for c in COMMENT_COLUMNS.values()), copies).drop("copy")
    return with_comment.unionByName(without)
