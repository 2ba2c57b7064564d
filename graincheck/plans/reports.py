"""Diagnostic reports over the desk's extracts and models.

Profiles, drill-downs, histograms, suites and rollups. Reports about the
joined models are computed from the models' bags whenever only counts are
asked for, so they stay exact and cheap even where the joined relation would
be too large to store.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.functions import percent_half_up, safe_ratio, utc_date
from graincheck.operators.bags import WEIGHT, bag_left_join, to_bag
from graincheck.operators.profile import (
    PROFILE_COLUMNS,
    child_count_distribution,
    id_profile,
    key_profile,
    oversized_groups,
    profile_with_examples,
    top_duplicate_ids,
    top_duplicate_keys,
)
from graincheck.operators.references import find_references
from graincheck.operators.repair import keep_first
from graincheck.operators.suite import (
    SuiteEntry,
    growth_details,
    growth_summary,
    profile_tables,
    write_and_profile,
)
from graincheck.operators._kernel import total_rows
from graincheck.plans import models
from graincheck.sources.desk import ID_COLUMNS, Desk
from graincheck.sources.store import workspace


def _weighted_profile(model: str, bag: DataFrame, keys: list[str]) -> DataFrame:
    return key_profile(bag, keys, weight=WEIGHT).select(F.lit(model).alias("model"), *PROFILE_COLUMNS)


def analyze_fanout_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of the three account models on ``case_id`` in one report."""
    d = Desk(spark, data_dir)
    parts = [
        _weighted_profile("account_cases", models.account_cases_bag(d.accounts, d.cases), ["case_id"]),
        _weighted_profile("account_case_comments",
                          models.account_case_comments_bag(d.accounts, d.cases, d.case_comments), ["case_id"]),
        key_profile(models.account_cases_with_fix(d.accounts, d.cases, d.case_comments), ["case_id"]).select(
            F.lit("account_cases_with_fix").alias("model"), *PROFILE_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fanout_profile_with_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of the three account models on ``case_id``, each with its five most repeated cases.

    One row per example (``example_rank``, ``case_id``, ``row_count``); a model that does not fan out
    has one row without an example.
    """
    d = Desk(spark, data_dir)
    tables = {
        "account_cases": (models.account_cases_bag(d.accounts, d.cases), WEIGHT),
        "account_case_comments": (models.account_case_comments_bag(d.accounts, d.cases, d.case_comments), WEIGHT),
        "account_cases_with_fix": (models.account_cases_with_fix(d.accounts, d.cases, d.case_comments), None),
    }
    return reduce(DataFrame.unionByName, (
        profile_with_examples(table, ["case_id"], weight=weight).select(F.lit(model).alias("model"), "*")
        for model, (table, weight) in tables.items()
    ))


def map_join_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the raw extracts refer to another extract's ids, and how many rows a join gives."""
    d = Desk(spark, data_dir)
    return find_references({name: getattr(d, name) for name in ID_COLUMNS}, ID_COLUMNS)


def _suite_entries(d: Desk) -> list[SuiteEntry]:
    # The declared suite: each model against its own baseline, with drill-down keys.
    return [
        SuiteEntry("account_cases", models.account_cases_bag(d.accounts, d.cases), d.accounts,
                   ("account_id",), weight=WEIGHT),
        SuiteEntry("account_case_comments", models.account_case_comments_bag(d.accounts, d.cases, d.case_comments),
                   d.cases, ("case_id",), weight=WEIGHT),
    ]


def fanout_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared model's row count against its baseline, with its status."""
    return growth_summary(_suite_entries(Desk(spark, data_dir)))


def fanout_suite_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key group with more than one row, for each declared model that grew."""
    return growth_details(_suite_entries(Desk(spark, data_dir)))


def growth_suite_join_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every join step of the desk's models against its baseline; the raw comments have none."""
    return growth_summary(_join_step_entries(Desk(spark, data_dir)))


def _join_step_entries(d: Desk) -> list[SuiteEntry]:
    # Every join step of the desk's models against its baseline, with drill-down keys.
    account_cases = models.account_cases_bag(d.accounts, d.cases)
    return [
        SuiteEntry("account_contacts", models.account_contacts_bag(d.accounts, d.contacts), d.accounts,
                   ("account_id",), weight=WEIGHT),
        SuiteEntry("account_cases", account_cases, d.accounts, ("account_id",), weight=WEIGHT),
        SuiteEntry("account_case_comments", models.account_case_comments_bag(d.accounts, d.cases, d.case_comments),
                   account_cases, ("case_id",), weight=WEIGHT, base_weight=WEIGHT),
        SuiteEntry("account_case_history", models.account_case_history_bag(d.accounts, d.cases, d.case_history),
                   account_cases, ("case_id",), weight=WEIGHT, base_weight=WEIGHT),
        SuiteEntry("users", d.users, models.no_duplicates(d.users), ("customer_id",)),
        SuiteEntry("case_comments", d.case_comments, None),
    ]


def join_step_fanout_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every join step that grew, each key group with more than one row and its share."""
    return growth_details(_join_step_entries(Desk(spark, data_dir)))


def account_contacts_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of ``account_contacts`` on ``(account_id, contact_id)``, from per-key counts.

    The pair should identify a row; repeated account or contact rows multiply it.
    """
    d = Desk(spark, data_dir)
    return _weighted_profile("account_contacts", models.account_contacts_bag(d.accounts, d.contacts),
                             ["account_id", "contact_id"])


def padding_rows_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-padded rows at each level of the account models, and their share.

    Padding is what makes a row-count baseline check fire without any
    duplication: level 1 counts ``account_cases`` rows of accounts without a
    case, level 2 counts ``account_case_comments`` rows without a comment
    (accounts without a case, and cases without a comment). Columns:
    ``level``, ``model``, ``padded_rows``, ``model_rows``, ``padded_pct``
    (half up, two places). Counted from per-key counts, never from the
    joined rows.
    """
    d = Desk(spark, data_dir)
    cases_bag = models.account_cases_bag(d.accounts, d.cases)
    commented = d.case_comments.where(F.col("case_id").isNotNull()).select(
        F.col("case_id").alias("__commented")).distinct()
    level1 = cases_bag.agg(
        F.coalesce(F.sum(F.when(F.col("case_id").isNull(), F.col(WEIGHT))), F.lit(0)).cast("long").alias("padded"),
        F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("rows"),
    )
    uncommented = cases_bag.join(commented, cases_bag["case_id"] == commented["__commented"], "left_anti")
    level2 = uncommented.agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("padded")).crossJoin(
        total_rows(models.account_case_comments_bag(d.accounts, d.cases, d.case_comments), WEIGHT, name="rows"))
    out = level1.select(F.lit(1).alias("level"), F.lit("account_cases").alias("model"), "padded", "rows").unionByName(
        level2.select(F.lit(2).alias("level"), F.lit("account_case_comments").alias("model"), "padded", "rows"))
    return out.select(
        "level", "model", F.col("padded").alias("padded_rows"), F.col("rows").alias("model_rows"),
        percent_half_up(F.col("padded"), F.col("rows")).alias("padded_pct"),
    )


def history_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of ``account_case_history`` on ``case_id``, from per-key counts."""
    d = Desk(spark, data_dir)
    return _weighted_profile("account_case_history",
                             models.account_case_history_bag(d.accounts, d.cases, d.case_history), ["case_id"])


def case_comment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of comments per case (case_id, subject, status), cases without comments included."""
    d = Desk(spark, data_dir)
    return child_count_distribution(
        d.cases, d.case_comments, "case_id", ["case_id", "subject", "status"], "comment_id",
        count_name="comment_count", groups_name="case_count",
    )


def history_per_case_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of field changes per case, cases without changes included."""
    d = Desk(spark, data_dir)
    return child_count_distribution(
        d.cases, d.case_history, "case_id", ["case_id", "subject", "status"], "history_id",
        count_name="change_count", groups_name="case_count",
    )


def simple_fanout_detector_account_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-ID profile of ``account_cases`` on ``case_id``."""
    d = Desk(spark, data_dir)
    return id_profile(models.account_cases_bag(d.accounts, d.cases), "case_id", weight=WEIGHT)


def top_duplicated_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated ``case_id`` values of ``account_case_comments``."""
    d = Desk(spark, data_dir)
    bag = models.account_case_comments_bag(d.accounts, d.cases, d.case_comments)
    return top_duplicate_ids(bag, "case_id", weight=WEIGHT)


def top_duplicate_account_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated ``(account_id, case_id)`` pairs of ``account_case_comments``."""
    d = Desk(spark, data_dir)
    bag = models.account_case_comments_bag(d.accounts, d.cases, d.case_comments)
    return top_duplicate_keys(bag, ["account_id", "case_id"], weight=WEIGHT)


def analyze_case_fanout_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``case_id`` group of ``account_case_comments`` with more than one row, largest first."""
    d = Desk(spark, data_dir)
    bag = models.account_case_comments_bag(d.accounts, d.cases, d.case_comments)
    return oversized_groups(bag, ["case_id"], threshold=1, weight=WEIGHT)


def comment_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-ID profile of the raw comments on ``comment_id``."""
    return id_profile(Desk(spark, data_dir).case_comments, "comment_id")


def top_duplicate_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated ``comment_id`` values of the raw comments."""
    return top_duplicate_ids(Desk(spark, data_dir).case_comments, "comment_id")


def case_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of the raw cases on ``case_id``."""
    return key_profile(Desk(spark, data_dir).cases, ["case_id"])


def top_duplicate_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated ``case_id`` values of the raw cases."""
    return top_duplicate_keys(Desk(spark, data_dir).cases, ["case_id"])


def oversized_cases_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases holding more than 100 raw comment rows, with their share of all comment rows."""
    return oversized_groups(Desk(spark, data_dir).case_comments, ["case_id"], threshold=100)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile of every raw extract on its id column, one row per table."""
    d = Desk(spark, data_dir)
    return profile_tables([(name, getattr(d, name), [key]) for name, key in ID_COLUMNS.items()])


def write_and_profile_comments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the raw comments to a new Parquet folder, then profile the written files on ``comment_id``.

    Every run writes a folder of its own; writing into an existing folder is an error.
    """
    d = Desk(spark, data_dir)
    target = f"{workspace(spark, data_dir, warehouse)}/case_comments_copies/{uuid.uuid4().hex}"
    return write_and_profile(d.case_comments, ["comment_id"], path=target, mode="error", model="case_comments")


def join_growth_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each level of accounts -> cases -> comments, with growth over the level above."""
    d = Desk(spark, data_dir)
    counts = (
        total_rows(d.accounts, name="l1")
        .crossJoin(total_rows(models.account_cases_bag(d.accounts, d.cases), WEIGHT, name="l2"))
        .crossJoin(total_rows(models.account_case_comments_bag(d.accounts, d.cases, d.case_comments),
                              WEIGHT, name="l3"))
    )
    levels = counts.select(
        F.inline(F.array(
            F.struct(F.lit(1).alias("level"), F.lit("accounts").alias("model"), F.col("l1").alias("row_count"),
                     F.lit(None).cast("double").alias("growth_ratio")),
            F.struct(F.lit(2).alias("level"), F.lit("account_cases").alias("model"),
                     F.col("l2").alias("row_count"),
                     F.try_divide(F.col("l2").cast("double"), F.col("l1").cast("double")).alias("growth_ratio")),
            F.struct(F.lit(3).alias("level"), F.lit("account_case_comments").alias("model"),
                     F.col("l3").alias("row_count"),
                     F.try_divide(F.col("l3").cast("double"), F.col("l2").cast("double")).alias("growth_ratio")),
        ))
    )
    return levels


def daily_load_repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC load day: comment rows loaded, comments new that day, and repeats."""
    comments = Desk(spark, data_dir).case_comments
    loaded = comments.groupBy(utc_date(F.col("loaded_at")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("loaded_rows"))
    first_seen = (
        comments.where(F.col("comment_id").isNotNull())
        .groupBy("comment_id").agg(F.min("loaded_at").alias("first_loaded_at"))
        .groupBy(utc_date(F.col("first_loaded_at")).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("new_comments"))
    )
    return (
        loaded.join(first_seen, "load_date", "left")
        .select(
            "load_date",
            "loaded_rows",
            F.coalesce(F.col("new_comments"), F.lit(0)).cast("long").alias("new_comments"),
        )
        .withColumn("repeat_rows", F.col("loaded_rows") - F.col("new_comments"))
    )


def comment_orphan_rate_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC load date: comment rows, rows without a known case, and their share.

    A row is an orphan when its ``case_id`` is NULL or names no case in the
    cases extract. ``orphan_pct`` is rounded half up to two places. The case ids
    are de-duplicated before the anti join, so only one row per case moves.
    """
    d = Desk(spark, data_dir)
    comments = d.case_comments.select("case_id", utc_date(F.col("loaded_at")).alias("load_date"))
    known = d.cases.where(F.col("case_id").isNotNull()).select(F.col("case_id").alias("__known")).distinct()
    flagged = comments.join(known, comments["case_id"] == known["__known"], "left").select(
        "load_date", F.col("__known").isNull().alias("orphan"))
    per_day = flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count(F.when(F.col("orphan"), F.lit(1))).alias("orphan_rows"),
    )
    return per_day.select(
        "load_date", "loaded_rows", "orphan_rows",
        percent_half_up(F.col("orphan_rows"), F.col("loaded_rows")).alias("orphan_pct"),
    )


def latest_comment_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comment per case: the most recently written (ties: any one, whole row)."""
    comments = Desk(spark, data_dir).case_comments.where(F.col("case_id").isNotNull())
    latest = keep_first(comments, ["case_id"], [F.col("created_date").desc_nulls_last()])
    return latest.select("case_id", "comment_id", "comment_body", "created_date")


def _distinct_children(child: DataFrame, child_id: str, latest_col: str, count_name: str,
                       latest_name: str) -> DataFrame:
    # Per case: distinct child ids and the latest value. count_distinct shuffles
    # on (case, id) first, so a hot case is spread over its ids.
    return (
        child.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.count_distinct(child_id).alias(count_name), F.max(latest_col).alias(latest_name))
    )


def case_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case: distinct comments and field changes, latest of each, without cross-multiplying."""
    d = Desk(spark, data_dir)
    cases = d.cases.select("case_id").distinct()
    comments = _distinct_children(d.case_comments, "comment_id", "created_date", "comments", "latest_comment_date")
    changes = _distinct_children(d.case_history, "history_id", "changed_at", "changes", "latest_change_at")
    return (
        cases.join(comments, "case_id", "left")
        .join(changes, "case_id", "left")
        .select(
            "case_id",
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
            "latest_comment_date",
            "latest_change_at",
        )
    )


def chasm_trap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key profile on ``case_id`` of cases joined to comments and history at once.

    Joining two children of the same parent multiplies them (a chasm trap): a
    case with c comments and h changes yields c * h rows. The profile is taken
    from bags, so it is exact even where that relation is too large to store.
    """
    d = Desk(spark, data_dir)
    cases = to_bag(d.cases, ["case_id"])
    comments = to_bag(d.case_comments.where(F.col("case_id").isNotNull()), ["case_id"]).withColumnRenamed(
        "case_id", "__comment_case")
    history = to_bag(d.case_history.where(F.col("case_id").isNotNull()), ["case_id"]).withColumnRenamed(
        "case_id", "__history_case")
    joined = bag_left_join(bag_left_join(cases, comments, ("case_id", "__comment_case")),
                           history, ("case_id", "__history_case"))
    return key_profile(joined, ["case_id"], weight=WEIGHT)


def account_comment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct cases, distinct comments on them and the latest comment date."""
    d = Desk(spark, data_dir)
    accounts = d.accounts.select("account_id").distinct()
    pairs = d.cases.where(F.col("account_id").isNotNull() & F.col("case_id").isNotNull()).select(
        "account_id", "case_id").distinct()
    comment_pairs = d.case_comments.where(F.col("case_id").isNotNull()).groupBy("case_id", "comment_id").agg(
        F.max("created_date").alias("created_date"))
    per_account_comments = (
        pairs.join(comment_pairs, "case_id", "inner")
        .groupBy("account_id")
        .agg(F.count_distinct("comment_id").alias("comments"), F.max("created_date").alias("latest_comment_date"))
    )
    per_account_cases = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("cases"))
    return (
        accounts.join(per_account_cases, "account_id", "left")
        .join(per_account_comments, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            "latest_comment_date",
        )
    )


def duplicate_parent_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repeated account id: its rows, its case rows, and the rows it adds to ``account_cases``."""
    d = Desk(spark, data_dir)
    repeated = d.accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("account_rows")).where(
        F.col("account_rows") > 1)
    case_rows = d.cases.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("case_rows"))
    return (
        repeated.join(case_rows, "account_id", "left")
        .select(
            "account_id",
            "account_rows",
            F.coalesce("case_rows", F.lit(0)).cast("long").alias("case_rows"),
        )
        .withColumn("extra_rows",
                    (F.col("account_rows") - 1) * F.greatest(F.lit(1).cast("long"), F.col("case_rows")))
    )


def fanout_attribution_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the rows of ``account_case_comments`` step by step, one cause at a time.

    Starting from the intended grain (one row per distinct case of each distinct
    account, one padded row per account without a case), each step adds one
    cause and reports the rows it adds:

    0. intended grain; 1. case versions (several rows of one case that differ);
    2. exact repeated case rows; 3. repeated account rows; 4. several distinct
    comments per case; 5. comment redeliveries and repeated comment rows.

    The last step's ``row_count`` equals the rows of ``account_case_comments``.
    Every number comes from per-key counts, never from the joined rows.
    Columns: ``step``, ``cause``, ``row_count``, ``extra_rows``,
    ``percent_of_extra`` (share of all rows above the intended grain).
    """
    d = Desk(spark, data_dir)
    accounts = d.accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("a"))
    comments = d.case_comments.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("c_rows"), F.count_distinct("comment_id").alias("c_ids"))
    known_cases = d.cases.where(F.col("account_id").isNotNull()).join(
        accounts.select("account_id"), "account_id", "left_semi")
    per_row = known_cases.join(comments, "case_id", "left").select(
        "account_id", "case_id", "last_modified", "subject", "priority", "status", "origin", "contact_id",
        "created_date",
        F.greatest(F.lit(1).cast("long"), F.coalesce("c_rows", F.lit(0)).cast("long")).alias("s"),
        F.greatest(F.lit(1).cast("long"), F.coalesce("c_ids", F.lit(0)).cast("long")).alias("sd"),
    )
    version_cols = ["account_id", "case_id", "last_modified", "subject", "priority", "status", "origin",
                    "contact_id", "created_date"]
    versions = per_row.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("s").alias("s"), F.sum("sd").alias("sd"))
    per_case = versions.groupBy("account_id", "case_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("rows"), F.sum("s").alias("s"),
        F.sum("sd").alias("sd"))
    per_account = per_case.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("versions").alias("vd"), F.sum("rows").alias("v"),
        F.sum("s").alias("s"), F.sum("sd").alias("sd"))
    full = accounts.join(per_account, "account_id", "left")

    def at_least_one(c: str):
        return F.greatest(F.lit(1).cast("long"), F.coalesce(F.col(c), F.lit(0)).cast("long"))

    totals = full.agg(
        F.sum(at_least_one("k")).alias("r0"),
        F.sum(at_least_one("vd")).alias("r1"),
        F.sum(at_least_one("v")).alias("r2"),
        F.sum(F.col("a") * at_least_one("v")).alias("r3"),
        F.sum(F.col("a") * at_least_one("sd")).alias("r4"),
        F.sum(F.col("a") * at_least_one("s")).alias("r5"),
    )
    causes = [
        "intended grain: one row per case, padded accounts included",
        "case versions",
        "repeated case rows",
        "repeated account rows",
        "several comments per case",
        "comment redeliveries and repeated comment rows",
    ]
    steps = totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("step"),
            F.lit(cause).alias("cause"),
            F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("row_count"),
            (F.coalesce(F.col(f"r{i}"), F.lit(0)) - F.coalesce(F.col(f"r{i - 1}"), F.lit(0))).cast("long").alias(
                "extra_rows") if i else F.lit(0).cast("long").alias("extra_rows"),
            F.coalesce(F.col("r5"), F.lit(0)).cast("long").alias("__all"),
            F.coalesce(F.col("r0"), F.lit(0)).cast("long").alias("__base"),
        )
        for i, cause in enumerate(causes)
    ])))
    return steps.select(
        "step", "cause", "row_count", "extra_rows",
        (safe_ratio(F.col("extra_rows"), F.col("__all") - F.col("__base")) * 100).alias("percent_of_extra"),
    )


# Expected-result SQL, written from the plain definitions (join first, count after);
# the tests run it in DuckDB over the same extracts.


def _pct_sql(part: str, total: str) -> str:
    # part * 100 / total, rounded half up to two places, in integers.
    return f"(CASE WHEN {total} = 0 THEN NULL ELSE ((20000 * ({part}) + ({total})) // (2 * ({total})))::DOUBLE / 100 END)"


def _profile_sql(source: str, keys: str, label: str | None = None) -> str:
    model = f"'{label}' AS model, " if label else ""
    return f"""(
WITH t AS ({source}),
s AS (SELECT (SELECT count(*) FROM t)::BIGINT AS total_rows,
             (SELECT count(*) FROM (SELECT {keys} FROM t GROUP BY {keys}))::BIGINT AS distinct_groups),
r AS (SELECT *, CASE WHEN distinct_groups = 0 THEN 0.0
                     ELSE total_rows::DOUBLE / distinct_groups END AS fanout_ratio FROM s)
SELECT {model}total_rows, distinct_groups, fanout_ratio,
       CASE WHEN fanout_ratio > 1.001 THEN {_pct_sql('total_rows - distinct_groups', 'distinct_groups')} END
         AS fanout_pct,
       fanout_ratio > 1.001 AS fanout_detected
FROM r)"""


def _id_profile_sql(source: str, id_col: str) -> str:
    return f"""
WITH t AS ({source}),
s AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT {id_col})::BIGINT AS distinct_ids FROM t)
SELECT total_rows, distinct_ids,
       CASE WHEN distinct_ids = 0 THEN 0.0 ELSE total_rows::DOUBLE / distinct_ids END AS fanout_ratio,
       (CASE WHEN distinct_ids = 0 THEN 0.0 ELSE total_rows::DOUBLE / distinct_ids END) > 1 AS fanout_detected
FROM s
"""


def _top_sql(source: str, keys: list[str], count_name: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in keys)
    return f"""
SELECT {k}, count(*)::BIGINT AS {count_name}
FROM ({source}) GROUP BY {k} HAVING count(*) > 1
ORDER BY count(*) DESC, {order} LIMIT 5
"""


def _oversized_sql(source: str, keys: list[str], threshold: int) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in keys)
    return f"""
WITH t AS ({source}),
g AS (SELECT {k}, count(*)::BIGINT AS group_row_count FROM t GROUP BY {k}),
n AS (SELECT count(*)::BIGINT AS total FROM t)
SELECT {k}, group_row_count, {_pct_sql('group_row_count', 'n.total')} AS percent_of_total
FROM g CROSS JOIN n WHERE group_row_count > {threshold}
ORDER BY group_row_count DESC, {order}
"""


def _distribution_sql(child: str, child_id: str, count_name: str) -> str:
    return f"""
WITH per_case AS (
  SELECT c.case_id, c.subject, c.status, count(x.{child_id})::BIGINT AS {count_name}
  FROM cases c LEFT JOIN {child} x ON c.case_id = x.case_id
  GROUP BY c.case_id, c.subject, c.status
),
n AS (SELECT count(*)::BIGINT AS groups FROM per_case)
SELECT {count_name}, count(*)::BIGINT AS case_count,
       {_pct_sql('count(*)', 'any_value(n.groups)')} AS percent_of_total
FROM per_case CROSS JOIN n GROUP BY {count_name} ORDER BY {count_name}
"""


ANALYZE_FANOUT_ALL_MODELS_SQL = (
    _profile_sql(models.ACCOUNT_CASES_SQL, "case_id", "account_cases")
    + " UNION ALL "
    + _profile_sql(models.ACCOUNT_CASE_COMMENTS_SQL, "case_id", "account_case_comments")
    + " UNION ALL "
    + _profile_sql(models.ACCOUNT_CASES_WITH_FIX_SQL, "case_id", "account_cases_with_fix")
)

FANOUT_SUITE_SUMMARY_SQL = f"""
WITH e AS (
  SELECT 0 AS pos, 'account_cases' AS model, (SELECT count(*) FROM accounts)::BIGINT AS base_count,
         (SELECT count(*) FROM ({models.ACCOUNT_CASES_SQL}))::BIGINT AS model_count
  UNION ALL
  SELECT 1, 'account_case_comments', (SELECT count(*) FROM cases)::BIGINT,
         (SELECT count(*) FROM ({models.ACCOUNT_CASE_COMMENTS_SQL}))::BIGINT
)
SELECT model, base_count, model_count, model_count - base_count AS row_increase,
       CASE WHEN model_count > base_count THEN 'fanout' ELSE 'ok' END AS status
FROM e ORDER BY pos
"""

FANOUT_SUITE_DETAILS_SQL = f"""
WITH ac AS ({models.ACCOUNT_CASES_SQL}),
acc AS ({models.ACCOUNT_CASE_COMMENTS_SQL}),
grew AS (
  SELECT 'account_cases' AS model WHERE (SELECT count(*) FROM ac) > (SELECT count(*) FROM accounts)
  UNION ALL
  SELECT 'account_case_comments' WHERE (SELECT count(*) FROM acc) > (SELECT count(*) FROM cases)
),
d AS (
  SELECT 'account_cases' AS model, to_json(struct_pack(account_id := account_id))::VARCHAR AS group_key,
         count(*)::BIGINT AS group_row_count,
         {_pct_sql('count(*)', '(SELECT count(*) FROM ac)')} AS percent_of_total
  FROM ac GROUP BY account_id HAVING count(*) > 1
  UNION ALL
  SELECT 'account_case_comments', to_json(struct_pack(case_id := case_id))::VARCHAR,
         count(*)::BIGINT, {_pct_sql('count(*)', '(SELECT count(*) FROM acc)')}
  FROM acc GROUP BY case_id HAVING count(*) > 1
)
SELECT d.* FROM d WHERE d.model IN (SELECT model FROM grew)
"""

GROWTH_SUITE_JOIN_STEPS_SQL = f"""
WITH ac AS (SELECT count(*)::BIGINT AS n FROM ({models.ACCOUNT_CASES_SQL})),
e AS (
  SELECT 0 AS pos, 'account_contacts' AS model, (SELECT count(*) FROM accounts)::BIGINT AS base_count,
         (SELECT count(*) FROM ({models.ACCOUNT_CONTACTS_SQL}))::BIGINT AS model_count
  UNION ALL SELECT 1, 'account_cases', (SELECT count(*) FROM accounts), (SELECT n FROM ac)
  UNION ALL SELECT 2, 'account_case_comments', (SELECT n FROM ac),
         (SELECT count(*) FROM ({models.ACCOUNT_CASE_COMMENTS_SQL}))
  UNION ALL SELECT 3, 'account_case_history', (SELECT n FROM ac),
         (SELECT count(*) FROM ({models.ACCOUNT_CASE_HISTORY_SQL}))
  UNION ALL SELECT 4, 'users', (SELECT count(*) FROM ({models.NO_DUPLICATES_SQL})), (SELECT count(*) FROM users)
  UNION ALL SELECT 5, 'case_comments', NULL, NULL
)
SELECT model, base_count::BIGINT AS base_count,
       CASE WHEN base_count IS NULL THEN NULL ELSE model_count END::BIGINT AS model_count,
       (CASE WHEN base_count IS NULL THEN NULL ELSE model_count END - base_count)::BIGINT AS row_increase,
       CASE WHEN base_count IS NULL THEN 'skipped' WHEN model_count > base_count THEN 'fanout' ELSE 'ok' END
         AS status
FROM e ORDER BY pos
"""

CASE_COMMENT_DISTRIBUTION_SQL = _distribution_sql("case_comments", "comment_id", "comment_count")
HISTORY_PER_CASE_DISTRIBUTION_SQL = _distribution_sql("case_history", "history_id", "change_count")

SIMPLE_FANOUT_DETECTOR_ACCOUNT_CASES_SQL = _id_profile_sql(models.ACCOUNT_CASES_SQL, "case_id")
COMMENT_ID_PROFILE_SQL = _id_profile_sql("SELECT * FROM case_comments", "comment_id")

TOP_DUPLICATED_CASE_IDS_SQL = _top_sql(models.ACCOUNT_CASE_COMMENTS_SQL, ["case_id"], "occurrences")
TOP_DUPLICATE_ACCOUNT_CASE_GROUPS_SQL = _top_sql(models.ACCOUNT_CASE_COMMENTS_SQL, ["account_id", "case_id"],
                                                 "row_count")
TOP_DUPLICATE_COMMENT_IDS_SQL = _top_sql("SELECT * FROM case_comments", ["comment_id"], "occurrences")
TOP_DUPLICATE_CASE_KEYS_SQL = _top_sql("SELECT * FROM cases", ["case_id"], "row_count")

ANALYZE_CASE_FANOUT_COMMENTS_SQL = _oversized_sql(models.ACCOUNT_CASE_COMMENTS_SQL, ["case_id"], 1)
OVERSIZED_CASES_BY_COMMENTS_SQL = _oversized_sql("SELECT * FROM case_comments", ["case_id"], 100)

CASE_KEY_PROFILE_SQL = _profile_sql("SELECT * FROM cases", "case_id")

PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    _profile_sql(f"SELECT * FROM {name}", key, name) for name, key in ID_COLUMNS.items()
)

JOIN_GROWTH_BY_LEVEL_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM accounts)::BIGINT AS l1,
         (SELECT count(*) FROM ({models.ACCOUNT_CASES_SQL}))::BIGINT AS l2,
         (SELECT count(*) FROM ({models.ACCOUNT_CASE_COMMENTS_SQL}))::BIGINT AS l3
)
SELECT 1 AS level, 'accounts' AS model, l1 AS row_count, NULL::DOUBLE AS growth_ratio FROM c
UNION ALL SELECT 2, 'account_cases', l2, l2::DOUBLE / nullif(l1, 0) FROM c
UNION ALL SELECT 3, 'account_case_comments', l3, l3::DOUBLE / nullif(l2, 0) FROM c
"""

DAILY_LOAD_REPEAT_PROFILE_SQL = """
WITH loaded AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*)::BIGINT AS loaded_rows
  FROM case_comments GROUP BY 1
),
first_seen AS (
  SELECT CAST(timezone('UTC', min(loaded_at)) AS DATE) AS load_date
  FROM case_comments WHERE comment_id IS NOT NULL GROUP BY comment_id
),
fresh AS (SELECT load_date, count(*)::BIGINT AS new_comments FROM first_seen GROUP BY 1)
SELECT l.load_date, l.loaded_rows, coalesce(f.new_comments, 0)::BIGINT AS new_comments,
       (l.loaded_rows - coalesce(f.new_comments, 0))::BIGINT AS repeat_rows
FROM loaded l LEFT JOIN fresh f USING (load_date)
"""

CASE_ACTIVITY_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT case_id FROM cases),
cm AS (SELECT case_id, count(DISTINCT comment_id)::BIGINT AS comments, max(created_date) AS latest_comment_date
       FROM case_comments WHERE case_id IS NOT NULL GROUP BY case_id),
h AS (SELECT case_id, count(DISTINCT history_id)::BIGINT AS changes, max(changed_at) AS latest_change_at
      FROM case_history WHERE case_id IS NOT NULL GROUP BY case_id)
SELECT c.case_id, coalesce(cm.comments, 0)::BIGINT AS comments, coalesce(h.changes, 0)::BIGINT AS changes,
       cm.latest_comment_date, h.latest_change_at
FROM c LEFT JOIN cm ON c.case_id = cm.case_id LEFT JOIN h ON c.case_id = h.case_id
"""

CHASM_TRAP_PROFILE_SQL = _profile_sql(
    """SELECT c.case_id, cc.comment_id, h.history_id FROM cases c
       LEFT JOIN case_comments cc ON c.case_id = cc.case_id
       LEFT JOIN case_history h ON c.case_id = h.case_id""",
    "case_id",
)

ACCOUNT_COMMENT_ROLLUP_SQL = """
WITH a AS (SELECT DISTINCT account_id FROM accounts),
p AS (SELECT DISTINCT account_id, case_id FROM cases WHERE account_id IS NOT NULL AND case_id IS NOT NULL),
k AS (SELECT account_id, count(*)::BIGINT AS cases FROM p GROUP BY account_id),
m AS (SELECT p.account_id, count(DISTINCT cc.comment_id)::BIGINT AS comments,
             max(cc.created_date) AS latest_comment_date
      FROM p JOIN case_comments cc ON p.case_id = cc.case_id GROUP BY p.account_id)
SELECT a.account_id, coalesce(k.cases, 0)::BIGINT AS cases, coalesce(m.comments, 0)::BIGINT AS comments,
       m.latest_comment_date
FROM a LEFT JOIN k ON a.account_id = k.account_id LEFT JOIN m ON a.account_id = m.account_id
"""

DUPLICATE_PARENT_FANOUT_IMPACT_SQL = """
WITH r AS (SELECT account_id, count(*)::BIGINT AS account_rows FROM accounts GROUP BY account_id
           HAVING count(*) > 1),
c AS (SELECT account_id, count(*)::BIGINT AS case_rows FROM cases GROUP BY account_id)
SELECT r.account_id, r.account_rows, coalesce(c.case_rows, 0)::BIGINT AS case_rows,
       ((r.account_rows - 1) * greatest(1, coalesce(c.case_rows, 0)))::BIGINT AS extra_rows
FROM r LEFT JOIN c ON r.account_id = c.account_id
"""

WRITE_AND_PROFILE_COMMENTS_SQL = _profile_sql("SELECT * FROM case_comments", "comment_id", "case_comments")

HISTORY_FANOUT_PROFILE_SQL = _profile_sql(models.ACCOUNT_CASE_HISTORY_SQL, "case_id", "account_case_history")

JOIN_STEP_FANOUT_DETAILS_SQL = f"""
WITH ac AS ({models.ACCOUNT_CASES_SQL}),
acn AS ({models.ACCOUNT_CONTACTS_SQL}),
acc AS ({models.ACCOUNT_CASE_COMMENTS_SQL}),
ach AS ({models.ACCOUNT_CASE_HISTORY_SQL}),
nd AS ({models.NO_DUPLICATES_SQL}),
grew AS (
  SELECT 'account_contacts' AS model WHERE (SELECT count(*) FROM acn) > (SELECT count(*) FROM accounts)
  UNION ALL SELECT 'account_cases' WHERE (SELECT count(*) FROM ac) > (SELECT count(*) FROM accounts)
  UNION ALL SELECT 'account_case_comments' WHERE (SELECT count(*) FROM acc) > (SELECT count(*) FROM ac)
  UNION ALL SELECT 'account_case_history' WHERE (SELECT count(*) FROM ach) > (SELECT count(*) FROM ac)
  UNION ALL SELECT 'users' WHERE (SELECT count(*) FROM users) > (SELECT count(*) FROM nd)
),
d AS (
  SELECT 'account_contacts' AS model, to_json(struct_pack(account_id := account_id))::VARCHAR AS group_key,
         count(*)::BIGINT AS group_row_count, {_pct_sql('count(*)', '(SELECT count(*) FROM acn)')} AS percent_of_total
  FROM acn GROUP BY account_id HAVING count(*) > 1
  UNION ALL
  SELECT 'account_cases', to_json(struct_pack(account_id := account_id))::VARCHAR, count(*)::BIGINT,
         {_pct_sql('count(*)', '(SELECT count(*) FROM ac)')}
  FROM ac GROUP BY account_id HAVING count(*) > 1
  UNION ALL
  SELECT 'account_case_comments', to_json(struct_pack(case_id := case_id))::VARCHAR, count(*)::BIGINT,
         {_pct_sql('count(*)', '(SELECT count(*) FROM acc)')}
  FROM acc GROUP BY case_id HAVING count(*) > 1
  UNION ALL
  SELECT 'account_case_history', to_json(struct_pack(case_id := case_id))::VARCHAR, count(*)::BIGINT,
         {_pct_sql('count(*)', '(SELECT count(*) FROM ach)')}
  FROM ach GROUP BY case_id HAVING count(*) > 1
  UNION ALL
  SELECT 'users', to_json(struct_pack(customer_id := customer_id))::VARCHAR, count(*)::BIGINT,
         {_pct_sql('count(*)', '(SELECT count(*) FROM users)')}
  FROM users GROUP BY customer_id HAVING count(*) > 1
)
SELECT d.* FROM d WHERE d.model IN (SELECT model FROM grew)
"""

COMMENT_ORPHAN_RATE_BY_LOAD_DATE_SQL = f"""
WITH k AS (SELECT DISTINCT case_id FROM cases WHERE case_id IS NOT NULL),
f AS (
  SELECT CAST(timezone('UTC', cc.loaded_at) AS DATE) AS load_date, k.case_id IS NULL AS orphan
  FROM case_comments cc LEFT JOIN k ON cc.case_id = k.case_id
)
SELECT load_date, count(*)::BIGINT AS loaded_rows, count(*) FILTER (WHERE orphan)::BIGINT AS orphan_rows,
       {_pct_sql('count(*) FILTER (WHERE orphan)', 'count(*)')} AS orphan_pct
FROM f GROUP BY load_date
"""

ACCOUNT_CONTACTS_KEY_PROFILE_SQL = _profile_sql(models.ACCOUNT_CONTACTS_SQL, "account_id, contact_id",
                                                "account_contacts")

PADDING_ROWS_BY_LEVEL_SQL = f"""
WITH ac AS ({models.ACCOUNT_CASES_SQL}),
acc AS ({models.ACCOUNT_CASE_COMMENTS_SQL}),
l AS (
  SELECT 1 AS level, 'account_cases' AS model, count(*) FILTER (WHERE case_id IS NULL)::BIGINT AS padded_rows,
         count(*)::BIGINT AS model_rows FROM ac
  UNION ALL
  SELECT 2, 'account_case_comments', count(*) FILTER (WHERE comment_id IS NULL)::BIGINT, count(*)::BIGINT FROM acc
)
SELECT level, model, padded_rows, model_rows, {_pct_sql('padded_rows', 'model_rows')} AS padded_pct FROM l
"""
