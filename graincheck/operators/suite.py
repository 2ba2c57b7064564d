"""Running checks and diagnostics over many tables, and auditing a write.

* ``growth_suite`` compares each table with its own baseline and drills into
  the key groups of those that grew;
* ``run_checks`` applies declared checks and reports one row per check;
* ``publish_if_passing`` lets readers see a new build only if its checks pass;
* ``profile_tables`` profiles several tables' keys in one report;
* ``write_and_profile`` writes a table, then profiles the files as written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincheck.functions import key_json
from graincheck.operators._kernel import as_keys, total_rows
from graincheck.operators.checks import check_key_ratio, check_not_null
from graincheck.operators.profile import PROFILE_COLUMNS, key_profile, unsorted_groups
from graincheck.sources.store import stage

SUMMARY_COLUMNS = ["model", "base_count", "model_count", "row_increase", "status"]
DETAIL_COLUMNS = ["model", "group_key", "group_row_count", "percent_of_total"]
CHECK_COLUMNS = ["model", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class SuiteEntry:
    """A table to compare with its baseline; ``keys`` drive the drill-down.

    ``weight`` and ``base_weight`` name weight columns when the table or the
    baseline is given as a bag (``graincheck.operators.bags``).
    """

    model: str
    table: DataFrame
    base: DataFrame | None = None
    keys: Sequence[str] = field(default_factory=tuple)
    weight: str | None = None
    base_weight: str | None = None


def _summary_row(entry: SuiteEntry, position: int) -> DataFrame:
    if entry.base is None:
        one = entry.table.sparkSession.range(1).select(
            F.lit(None).cast("long").alias("base_count"), F.lit(None).cast("long").alias("model_count")
        )
    else:
        one = total_rows(entry.base, entry.base_weight, name="base_count").crossJoin(
            total_rows(entry.table, entry.weight, name="model_count"))
    return one.select(
        F.lit(entry.model).alias("model"),
        "base_count",
        "model_count",
        (F.col("model_count") - F.col("base_count")).alias("row_increase"),
        F.when(F.col("base_count").isNull(), F.lit("skipped"))
        .when(F.col("model_count") > F.col("base_count"), F.lit("fanout"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.lit(position).alias("__grain_pos"),
    )


def _summary_rows(entries: Sequence[SuiteEntry]) -> DataFrame:
    out = None
    for i, entry in enumerate(entries):
        one = _summary_row(entry, i)
        out = one if out is None else out.unionByName(one)
    return out


def growth_summary(entries: Sequence[SuiteEntry]) -> DataFrame:
    """One row per entry, in order: ``model``, ``base_count``, ``model_count``,
    ``row_increase`` (may be negative), ``status`` ('fanout' when the table has
    more rows than its baseline, 'ok', or 'skipped' without a baseline, whose
    counts are NULL)."""
    if not entries:
        raise ValueError("the suite has no entries")
    return _summary_rows(entries).orderBy("__grain_pos").drop("__grain_pos")


def growth_details(entries: Sequence[SuiteEntry]) -> DataFrame:
    """Key groups with more than one row for every entry that grew and has keys.

    ``group_key`` is the compact JSON object of the entry's key columns, so
    entries with different keys share one schema. The result is one lazy
    plan: the drill-down of every keyed entry, kept only for entries whose
    status is 'fanout' (a semi-join against at most one row per entry), so
    each input is read in the same job as its count and nothing passes
    through the driver. The rows come in no particular order.
    """
    if not entries:
        raise ValueError("the suite has no entries")
    parts = []
    for entry in entries:
        if not entry.keys or entry.base is None:
            continue
        keys = as_keys(entry.keys)
        groups = unsorted_groups(entry.table, keys, threshold=1, weight=entry.weight)
        parts.append(
            groups.select(
                F.lit(entry.model).alias("model"),
                key_json(keys).alias("group_key"),
                "group_row_count",
                "percent_of_total",
            )
        )
    if not parts:
        spark = entries[0].table.sparkSession
        return spark.createDataFrame(
            [], "model string, group_key string, group_row_count bigint, percent_of_total double"
        )
    details = parts[0]
    for part in parts[1:]:
        details = details.unionByName(part)
    grown = _summary_rows(entries).where(F.col("status") == "fanout").select("model")
    return details.join(F.broadcast(grown), "model", "left_semi")


def growth_suite(entries: Sequence[SuiteEntry]) -> tuple[DataFrame, DataFrame]:
    """``(summary, details)``; see ``growth_summary`` and ``growth_details``."""
    return growth_summary(entries), growth_details(entries)


@dataclass(frozen=True)
class Check:
    """A declared check: a name and a function from a table to its violations.

    ``failures`` is the number of violation rows; the check passes with none.
    """

    model: str
    table: DataFrame
    name: str
    violations: Callable[[DataFrame], DataFrame]


def key_ratio_check(model: str, table: DataFrame, keys: Sequence[str], max_ratio: float = 1.05,
                    name: str | None = None) -> Check:
    """A ``check_key_ratio`` check; named ``key_ratio:<keys>`` unless ``name`` is given."""
    keys = as_keys(keys)
    return Check(model, table, name or "key_ratio:" + ",".join(keys),
                 lambda df: check_key_ratio(df, keys, max_ratio))


def not_null_check(model: str, table: DataFrame, column: str, name: str | None = None) -> Check:
    """A ``check_not_null`` check; named ``not_null:<column>`` unless ``name`` is given."""
    return Check(model, table, name or f"not_null:{column}", lambda df: check_not_null(df, column))


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """One row per check, in order: ``model``, ``check_name``, ``failures``, ``passed``."""
    if not checks:
        raise ValueError("no checks to run")
    out = None
    for i, check in enumerate(checks):
        one = total_rows(check.violations(check.table), name="failures").select(
            F.lit(check.model).alias("model"),
            F.lit(check.name).alias("check_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
            F.lit(i).alias("__grain_pos"),
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("__grain_pos").drop("__grain_pos")


def publish_if_passing(
    df: DataFrame, location: str, checks: Callable[[DataFrame], Sequence[Check]], name: str | None = None
) -> DataFrame:
    """Write ``df`` aside, check it as written, and publish it only if every check passes.

    ``checks`` gives the checks of the written table. A build that fails one is never seen by readers
    of ``location`` (``graincheck.sources.store.read_published``) or of ``name``; they keep the version
    before it. Returns the results of ``run_checks``, one row per check, as they stood then.
    """
    build = stage(df, location)
    results = run_checks(checks(build.table))
    rows = results.collect()  # one per check
    if all(row["passed"] for row in rows):
        build.publish(name)
    return df.sparkSession.createDataFrame(rows, results.schema)


def profile_tables(specs: Sequence[tuple[str, DataFrame, Sequence[str]]], tolerance: float = 1.001) -> DataFrame:
    """Key profile of several tables in one report: ``model``, then ``key_profile``'s columns."""
    if not specs:
        raise ValueError("no tables to profile")
    out = None
    for i, (model, table, keys) in enumerate(specs):
        one = key_profile(table, keys, tolerance).select(
            F.lit(model).alias("model"), *PROFILE_COLUMNS, F.lit(i).alias("__grain_pos")
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("__grain_pos").drop("__grain_pos")


def write_and_profile(
    df: DataFrame,
    keys: Sequence[str],
    path: str | None = None,
    table: str | None = None,
    mode: str = "error",
    model: str | None = None,
    tolerance: float = 1.001,
) -> DataFrame:
    """Write ``df``, then profile what was written on ``keys``.

    Give ``path`` for Parquet files, ``table`` for a catalog table, or both for
    a table stored at ``path``. ``mode`` is the writer's save mode: ``error``
    (the default) refuses an existing location, ``append`` adds to it.
    Overwriting is refused, since it would delete what is there; use
    ``graincheck.sources.store.publish`` to replace a table with a new version
    instead. The profile reads the written data back, so the upstream query is
    not run again, and the written data stays whatever the profile shows.
    """
    if path is None and table is None:
        raise ValueError("give a path, a table name or both")
    if mode.lower() not in ("error", "errorifexists", "append"):
        raise ValueError(f"save mode {mode!r} is not allowed here; use 'error' or 'append'")
    writer = df.write.mode(mode).format("parquet")
    spark = df.sparkSession
    if table is not None:
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        written = spark.read.table(table)
    else:
        writer.save(path)
        written = spark.read.parquet(path)
    label = model or table or path
    return key_profile(written, keys, tolerance).select(F.lit(label).alias("model"), *PROFILE_COLUMNS)
