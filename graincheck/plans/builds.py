"""Jobs that build the desk's models and write them as tables.

Each job takes the Spark session and the folder holding the raw extracts,
reads them with their declared schemas, writes its result under the workspace
(``graincheck.sources.store``) as a new committed version that replaces an
earlier build without deleting it, and returns the table as written. Every
session that shares the catalog can also read the latest build by the model's
name, for example with ``spark.table("account_cases")``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.operators.bags import forecast_rows
from graincheck.operators.profile import PROFILE_COLUMNS, describe_columns, key_profile, row_counts
from graincheck.operators.repair import Link
from graincheck.operators.suite import Check, key_ratio_check, not_null_check, run_checks
from graincheck.operators.checks import check_base_count
from graincheck.plans import models
from graincheck.sources.desk import Desk
from graincheck.sources.store import publish, workspace


def _write(spark: SparkSession, data_dir: str, name: str, df: DataFrame, warehouse: str | None) -> DataFrame:
    return publish(df, f"{workspace(spark, data_dir, warehouse)}/{name}", name)


def build_account_cases(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``account_cases``: every account with each of its cases, childless accounts padded."""
    d = Desk(spark, data_dir)
    return _write(spark, data_dir, "account_cases", models.account_cases(d.accounts, d.cases), warehouse)


def build_account_case_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``account_case_comments``: accounts to cases to comments, one row per comment."""
    d = Desk(spark, data_dir)
    df = models.account_case_comments(d.accounts, d.cases, d.case_comments)
    return _write(spark, data_dir, "account_case_comments", df, warehouse)


def build_account_cases_with_fix(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``account_cases_with_fix``: account and case columns with comment count and latest date."""
    d = Desk(spark, data_dir)
    df = models.account_cases_with_fix(d.accounts, d.cases, d.case_comments)
    return _write(spark, data_dir, "account_cases_with_fix", df, warehouse)


def build_no_duplicates_users(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``no_duplicates``: one user row per customer, the most recently created version."""
    d = Desk(spark, data_dir)
    return _write(spark, data_dir, "no_duplicates", models.no_duplicates(d.users), warehouse)


def build_and_test_models(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the four models, then run every declared test on the written tables.

    The comment models are built on ``account_cases`` as written, the way
    models build on models, so the accounts-to-cases join runs once and its
    lineage ends at the written table. Tests run only after all builds have
    finished, against the tables as written; the results are written as
    ``model_test_results`` and returned, one row per test: ``model``,
    ``check_name``, ``failures``, ``passed``. A rerun rebuilds and replaces
    every output.
    """
    d = Desk(spark, data_dir)
    account_cases = _write(spark, data_dir, "account_cases", models.account_cases(d.accounts, d.cases), warehouse)
    parents = models.parents_from_account_cases(account_cases)
    comments_model = _write(
        spark, data_dir, "account_case_comments", models.attach_comments(parents, d.case_comments), warehouse,
    )
    fixed = _write(
        spark, data_dir, "account_cases_with_fix", models.fix_comments(parents, d.case_comments), warehouse,
    )
    _write(spark, data_dir, "no_duplicates", models.no_duplicates(d.users), warehouse)

    def no_case_fanout(model: str, table: DataFrame) -> Check:
        return Check(model, table, "no_case_fanout", lambda df: check_base_count(df, d.cases))

    checks = [
        key_ratio_check("account_cases", account_cases, ["case_id"], 1.0, name="detect_fanout"),
        not_null_check("account_cases", account_cases, "case_id", name="not_null_case_id"),
        not_null_check("account_cases", account_cases, "account_id", name="not_null_account_id"),
        key_ratio_check("account_case_comments", comments_model, ["case_id"], 1.05, name="detect_fanout"),
        key_ratio_check("account_cases_with_fix", fixed, ["case_id"], 1.0, name="detect_fanout"),
        no_case_fanout("account_cases", account_cases),
        no_case_fanout("account_case_comments", comments_model),
    ]
    return _write(spark, data_dir, "model_test_results", run_checks(checks), warehouse)


def describe_models_by_name(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the three account models, then describe every column of the tables read by their names.

    One row per model and column: ``model``, ``position``, ``column_name``, ``data_type``, ``row_count``,
    ``null_rows`` and ``distinct_values`` (exact, NULL left out).
    """
    jobs = [build_account_cases, build_account_case_comments, build_account_cases_with_fix]
    names = [job.__name__.removeprefix("build_") for job in jobs]
    for job in jobs:
        job(spark, data_dir, warehouse)
    return reduce(DataFrame.unionByName, (
        describe_columns(spark.table(name)).select(F.lit(name).alias("model"), "*") for name in names
    ))


def guarded_model_builds(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, max_growth: float = 10.0
) -> DataFrame:
    """Forecast the rows of each joined model, and build only those within ``max_growth`` rows per baseline row.

    One row per model: ``model``, ``base_count``, ``forecast_rows`` (exact, from counts per key),
    ``growth_ratio``, ``status`` (``built`` or ``refused``) and ``written_rows``, counted in the table as
    written and NULL for a refused model, of which nothing is joined or written.
    """
    d = Desk(spark, data_dir)
    cases = Link(d.cases, "account_id", "account_id", ["case_id"])
    comments = Link(d.case_comments, "case_id", "case_id", {"comment_id": "comment_id"})
    history = Link(d.case_history, "case_id", "case_id", {"history_id": "history_id"})
    # Model: the table it starts from, its links, how many of them its baseline has, and how to build it.
    plans = {
        "account_contacts": (d.accounts, [Link(d.contacts, "account_id", "account_id", ["contact_id"])], 0,
                             lambda: models.account_contacts(d.accounts, d.contacts)),
        "account_cases": (d.accounts, [cases], 0, lambda: models.account_cases(d.accounts, d.cases)),
        "account_case_comments": (d.accounts, [cases, comments], 1,
                                  lambda: models.account_case_comments(d.accounts, d.cases, d.case_comments)),
        "account_case_history": (d.accounts, [cases, history], 1,
                                 lambda: models.account_case_history(d.accounts, d.cases, d.case_history)),
        "case_comments_history": (d.cases, [comments, history], 0,
                                  lambda: models.case_comments_history(d.cases, d.case_comments, d.case_history)),
    }
    results = []
    for model, (root, links, base_level, build) in plans.items():
        levels = {row["level"]: row["row_count"] for row in forecast_rows(root, links).collect()}  # one per link
        base, forecast = levels[base_level], levels[len(links)]
        ratio = forecast / base if base else 0.0
        allowed = ratio <= max_growth
        written = _write(spark, data_dir, model, build(), warehouse).count() if allowed else None
        results.append((model, base, forecast, ratio, "built" if allowed else "refused", written))
    return spark.createDataFrame(
        results, "model string, base_count bigint, forecast_rows bigint, growth_ratio double, status string, "
                 "written_rows bigint"
    )


def post_hook_profile_account_cases(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``account_cases``, then profile the written table on ``account_id``.

    The profile reads the files as written (the model's query is not run again)
    and the table stays in place whatever the profile shows.
    """
    d = Desk(spark, data_dir)
    written = _write(spark, data_dir, "account_cases", models.account_cases(d.accounts, d.cases), warehouse)
    return key_profile(written, ["account_id"]).select(F.lit("account_cases").alias("model"), *PROFILE_COLUMNS)


def log_row_count_around_model(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row count of ``case_comments`` before building ``account_case_comments``, and of the model after.

    The upstream count is taken before the build starts. The model's rows are
    counted in the written table, from the metadata of its Parquet files.
    """
    d = Desk(spark, data_dir)
    before = d.case_comments.count()
    model = models.account_case_comments(d.accounts, d.cases, d.case_comments)
    after = _write(spark, data_dir, "account_case_comments", model, warehouse).count()
    return spark.createDataFrame(
        [("case_comments", int(before)), ("account_case_comments", int(after))],
        "model string, row_count bigint",
    )


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six raw extracts, repeats included: ``model``, ``row_count``."""
    d = Desk(spark, data_dir)
    names = ["accounts", "contacts", "cases", "case_comments", "case_history", "users"]
    return row_counts({n: getattr(d, n) for n in names})


def account_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with one row per matching contact, accounts without contacts padded."""
    d = Desk(spark, data_dir)
    return models.account_contacts(d.accounts, d.contacts)


def contact_rollup_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with their contact count and latest contact date, one row per account group."""
    d = Desk(spark, data_dir)
    return models.contact_rollup_per_account(d.accounts, d.contacts)


def account_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts to cases to field changes, padded at both levels."""
    d = Desk(spark, data_dir)
    return models.account_case_history(d.accounts, d.cases, d.case_history)


def account_cases_with_history_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and case columns with the count and latest time of field changes."""
    d = Desk(spark, data_dir)
    return models.account_cases_with_history_fix(d.accounts, d.cases, d.case_history)


BUILD_AND_TEST_MODELS_SQL = f"""
WITH ac AS ({models.ACCOUNT_CASES_SQL}),
acc AS ({models.ACCOUNT_CASE_COMMENTS_SQL}),
fix AS ({models.ACCOUNT_CASES_WITH_FIX_SQL}),
n_cases AS (SELECT count(*) AS n FROM cases),
results AS (
  SELECT 0 AS pos, 'account_cases' AS model, 'detect_fanout' AS check_name,
         CASE WHEN (SELECT count(*) FROM ac)::DOUBLE
                   / nullif((SELECT count(*) FROM (SELECT case_id FROM ac GROUP BY case_id)), 0) > 1.0
              THEN 1 ELSE 0 END::BIGINT AS failures
  UNION ALL SELECT 1, 'account_cases', 'not_null_case_id', (SELECT count(*) FROM ac WHERE case_id IS NULL)
  UNION ALL SELECT 2, 'account_cases', 'not_null_account_id', (SELECT count(*) FROM ac WHERE account_id IS NULL)
  UNION ALL SELECT 3, 'account_case_comments', 'detect_fanout',
         CASE WHEN (SELECT count(*) FROM acc)::DOUBLE
                   / nullif((SELECT count(*) FROM (SELECT case_id FROM acc GROUP BY case_id)), 0) > 1.05
              THEN 1 ELSE 0 END
  UNION ALL SELECT 4, 'account_cases_with_fix', 'detect_fanout',
         CASE WHEN (SELECT count(*) FROM fix)::DOUBLE
                   / nullif((SELECT count(*) FROM (SELECT case_id FROM fix GROUP BY case_id)), 0) > 1.0
              THEN 1 ELSE 0 END
  UNION ALL SELECT 5, 'account_cases', 'no_case_fanout',
         CASE WHEN (SELECT count(*) FROM ac) > (SELECT n FROM n_cases) THEN 1 ELSE 0 END
  UNION ALL SELECT 6, 'account_case_comments', 'no_case_fanout',
         CASE WHEN (SELECT count(*) FROM acc) > (SELECT n FROM n_cases) THEN 1 ELSE 0 END
)
SELECT model, check_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM results ORDER BY pos
"""

POST_HOOK_PROFILE_ACCOUNT_CASES_SQL = f"""
WITH m AS ({models.ACCOUNT_CASES_SQL}),
s AS (SELECT count(*)::BIGINT AS total_rows,
             (SELECT count(*) FROM (SELECT account_id FROM m GROUP BY account_id))::BIGINT AS distinct_groups
      FROM m),
r AS (SELECT *, CASE WHEN distinct_groups = 0 THEN 0.0
                     ELSE total_rows::DOUBLE / distinct_groups END AS fanout_ratio FROM s)
SELECT 'account_cases' AS model, total_rows, distinct_groups, fanout_ratio,
       CASE WHEN fanout_ratio > 1.001
            THEN ((20000 * (total_rows - distinct_groups) + distinct_groups) // (2 * distinct_groups))::DOUBLE / 100
       END AS fanout_pct,
       fanout_ratio > 1.001 AS fanout_detected
FROM r
"""

LOG_ROW_COUNT_AROUND_MODEL_SQL = f"""
SELECT 'case_comments' AS model, count(*)::BIGINT AS row_count FROM case_comments
UNION ALL
SELECT 'account_case_comments', count(*)::BIGINT FROM ({models.ACCOUNT_CASE_COMMENTS_SQL})
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'accounts' AS model, count(*)::BIGINT AS row_count FROM accounts
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'cases', count(*) FROM cases
UNION ALL SELECT 'case_comments', count(*) FROM case_comments
UNION ALL SELECT 'case_history', count(*) FROM case_history
UNION ALL SELECT 'users', count(*) FROM users
"""
