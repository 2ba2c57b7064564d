"""The desk's declared tests and referential checks, as jobs over the extracts.

Each returns the violations of one test (no rows is a pass) or, for the suites
of checks, one result row per check. Tests on the models count them through
their bags (``graincheck.plans.models``) so that no test expands the joins it
checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.operators.bags import WEIGHT
from graincheck.operators.checks import (
    check_against_base,
    check_base_count,
    check_join_growth,
    check_key_ratio,
    check_not_null,
    check_row_growth,
)
from graincheck.operators.suite import key_ratio_check, not_null_check, run_checks
from graincheck.plans import models
from graincheck.sources.desk import Desk
from graincheck.sources.store import publish, workspace


def detect_fanout_account_case_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-ratio test of ``account_case_comments`` on ``case_id`` at the default limit 1.05."""
    d = Desk(spark, data_dir)
    bag = models.account_case_comments_bag(d.accounts, d.cases, d.case_comments)
    return check_key_ratio(bag, ["case_id"], 1.05, weight=WEIGHT)


def no_fanout_account_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-growth test: ``account_cases`` against ``accounts``."""
    d = Desk(spark, data_dir)
    return check_row_growth(models.account_cases_bag(d.accounts, d.cases), d.accounts, weight=WEIGHT)


def labelled_growth_check_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-growth test of ``account_case_comments`` against ``cases``, labelled 'case_id'."""
    d = Desk(spark, data_dir)
    bag = models.account_case_comments_bag(d.accounts, d.cases, d.case_comments)
    return check_join_growth(bag, d.cases, "case_id", weight=WEIGHT)


def case_fanout_one_off_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both account models against ``cases``, each offender carrying the account count."""
    d = Desk(spark, data_dir)
    tables = {
        "account_cases has unexpected fanout": (models.account_cases_bag(d.accounts, d.cases), WEIGHT),
        "account_case_comments has expected fanout": (
            models.account_case_comments_bag(d.accounts, d.cases, d.case_comments), WEIGHT),
    }
    return check_against_base(tables, d.cases, d.accounts, context_name="account_count", base_name="case_count")


def no_case_fanout_on_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline test of both account models against ``cases``, one row per offender."""
    d = Desk(spark, data_dir)
    ac = check_base_count(models.account_cases_bag(d.accounts, d.cases), d.cases, "account_cases", WEIGHT)
    acc = check_base_count(
        models.account_case_comments_bag(d.accounts, d.cases, d.case_comments), d.cases,
        "account_case_comments", WEIGHT,
    )
    return ac.unionByName(acc)


def key_ratio_check_comment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict key test on raw comments: rows per ``comment_id`` above 1.0 fail."""
    return check_key_ratio(Desk(spark, data_dir).case_comments, ["comment_id"], 1.0)


def key_ratio_check_case_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key test on raw cases keyed on ``(case_id, last_modified)`` at 1.05."""
    return check_key_ratio(Desk(spark, data_dir).cases, ["case_id", "last_modified"], 1.05)


def not_null_comment_case_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row without a ``case_id``."""
    return check_not_null(Desk(spark, data_dir).case_comments, "case_id")


def not_null_account_cases_case_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NULL-padded rows of ``account_cases``: accounts without a case."""
    d = Desk(spark, data_dir)
    return check_not_null(models.account_cases(d.accounts, d.cases), "case_id")


def orphan_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case rows naming an account that is not in the accounts extract."""
    d = Desk(spark, data_dir)
    known = d.accounts.select("account_id")
    return d.cases.where(F.col("account_id").isNotNull()).join(known, "account_id", "left_anti").select(
        *d.cases.columns
    )


def orphan_case_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Comment rows whose ``case_id`` names no case in the cases extract.

    The unknown case ids are found and written first, from the id columns alone.
    Spark then knows their size: a short list is broadcast, so that no comment
    body is shuffled, and a long one is joined like any other table.
    """
    d = Desk(spark, data_dir)
    comments = d.case_comments.where(F.col("case_id").isNotNull())
    unknown = publish(
        comments.select("case_id").distinct().join(d.cases.select("case_id"), "case_id", "left_anti"),
        f"{workspace(spark, data_dir, warehouse)}/orphan_case_ids",
    )
    return comments.join(unknown, "case_id", "left_semi").select(*d.case_comments.columns)


def run_declared_checks_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key and not-null checks on the raw extracts, one result row per check."""
    d = Desk(spark, data_dir)
    checks = [
        key_ratio_check("accounts", d.accounts, ["account_id"], 1.0),
        key_ratio_check("contacts", d.contacts, ["contact_id"], 1.0),
        key_ratio_check("cases", d.cases, ["case_id", "last_modified"], 1.0),
        key_ratio_check("case_comments", d.case_comments, ["comment_id", "loaded_at"], 1.0),
        key_ratio_check("case_history", d.case_history, ["history_id"], 1.0),
        not_null_check("contacts", d.contacts, "account_id"),
        not_null_check("cases", d.cases, "account_id"),
        not_null_check("case_comments", d.case_comments, "case_id"),
        not_null_check("case_history", d.case_history, "case_id"),
    ]
    return run_checks(checks)


def _key_ratio_sql(source: str, keys: str, limit: str) -> str:
    # Expected-result SQL for one key-ratio test over ``source``.
    return f"""
WITH t AS ({source}),
s AS (SELECT (SELECT count(*) FROM t)::BIGINT AS row_count,
             (SELECT count(*) FROM (SELECT {keys} FROM t GROUP BY {keys}))::BIGINT AS unique_combinations),
r AS (SELECT *, CASE WHEN unique_combinations = 0 THEN 0.0
                     ELSE row_count::DOUBLE / unique_combinations END AS fanout_ratio FROM s)
SELECT 'Fanout detected' AS failure_reason, row_count, unique_combinations, fanout_ratio,
       {limit}::DOUBLE AS max_allowed_ratio, fanout_ratio - {limit}::DOUBLE AS excess_ratio
FROM r WHERE fanout_ratio > {limit}::DOUBLE
"""


DETECT_FANOUT_ACCOUNT_CASE_COMMENTS_SQL = _key_ratio_sql(models.ACCOUNT_CASE_COMMENTS_SQL, "case_id", "1.05")
KEY_RATIO_CHECK_COMMENT_ID_SQL = _key_ratio_sql("SELECT * FROM case_comments", "comment_id", "1.0")
KEY_RATIO_CHECK_CASE_VERSIONS_SQL = _key_ratio_sql("SELECT * FROM cases", "case_id, last_modified", "1.05")

NO_FANOUT_ACCOUNT_CASES_SQL = f"""
WITH m AS (SELECT count(*)::BIGINT AS n FROM ({models.ACCOUNT_CASES_SQL})),
b AS (SELECT count(*)::BIGINT AS n FROM accounts)
SELECT 'Potential fanout detected' AS error_message, m.n AS model_rows, b.n AS compare_model_rows,
       m.n - b.n AS difference
FROM m CROSS JOIN b WHERE m.n > b.n
"""

LABELLED_GROWTH_CHECK_COMMENTS_SQL = f"""
WITH m AS (SELECT count(*)::BIGINT AS n FROM ({models.ACCOUNT_CASE_COMMENTS_SQL})),
b AS (SELECT count(*)::BIGINT AS n FROM cases)
SELECT 'case_id' AS join_key, m.n AS model_count, b.n AS base_model_count, 'Fanout detected' AS issue
FROM m CROSS JOIN b WHERE m.n > b.n
"""

NO_CASE_FANOUT_ON_MODELS_SQL = f"""
WITH b AS (SELECT count(*)::BIGINT AS base_count FROM cases),
m AS (
  SELECT 'account_cases' AS model, count(*)::BIGINT AS model_count FROM ({models.ACCOUNT_CASES_SQL})
  UNION ALL
  SELECT 'account_case_comments', count(*)::BIGINT FROM ({models.ACCOUNT_CASE_COMMENTS_SQL})
)
SELECT m.model, 'Fanout detected' AS issue, b.base_count, m.model_count, m.model_count - b.base_count AS row_difference
FROM m CROSS JOIN b WHERE m.model_count > b.base_count
"""

NOT_NULL_COMMENT_CASE_ID_SQL = "SELECT * FROM case_comments WHERE case_id IS NULL"

NOT_NULL_ACCOUNT_CASES_CASE_ID_SQL = f"SELECT * FROM ({models.ACCOUNT_CASES_SQL}) WHERE case_id IS NULL"

ORPHAN_CASES_SQL = """
SELECT * FROM cases c
WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
"""

ORPHAN_CASE_COMMENTS_SQL = """
SELECT * FROM case_comments cc
WHERE cc.case_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.case_id = cc.case_id)
"""


def _key_check_row(pos: int, model: str, keys: str) -> str:
    return f"""SELECT {pos} AS pos, '{model}' AS model, 'key_ratio:{keys.replace(' ', '')}' AS check_name,
  CASE WHEN (SELECT count(*) FROM (SELECT {keys} FROM {model} GROUP BY {keys})) = 0 THEN 0
       WHEN (SELECT count(*) FROM {model})::DOUBLE
            / (SELECT count(*) FROM (SELECT {keys} FROM {model} GROUP BY {keys})) > 1.0 THEN 1
       ELSE 0 END AS failures"""


def _not_null_row(pos: int, model: str, column: str) -> str:
    return (f"SELECT {pos} AS pos, '{model}' AS model, 'not_null:{column}' AS check_name, "
            f"(SELECT count(*) FROM {model} WHERE {column} IS NULL) AS failures")


RUN_DECLARED_CHECKS_RAW_SQL = "SELECT model, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM (\n" + \
    "\nUNION ALL\n".join([
        _key_check_row(0, "accounts", "account_id"),
        _key_check_row(1, "contacts", "contact_id"),
        _key_check_row(2, "cases", "case_id, last_modified"),
        _key_check_row(3, "case_comments", "comment_id, loaded_at"),
        _key_check_row(4, "case_history", "history_id"),
        _not_null_row(5, "contacts", "account_id"),
        _not_null_row(6, "cases", "account_id"),
        _not_null_row(7, "case_comments", "case_id"),
        _not_null_row(8, "case_history", "case_id"),
    ]) + "\n) ORDER BY pos"
