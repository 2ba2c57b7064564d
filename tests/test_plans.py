"""The physical plans the operators are meant to produce."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from graincheck.operators.checks import check_key_ratio, check_row_growth
from graincheck.operators.profile import key_profile, oversized_groups
from graincheck.operators.repair import attach_children, keep_first
from graincheck.operators.suite import SuiteEntry, growth_details
from graincheck.plans import assertions, builds, models, reports
from graincheck.sources.desk import Desk


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def desk(spark, data_root):
    return Desk(spark, f"{data_root}/sf0.01")


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", text))


def test_profiles_read_the_table_once(desk):
    assert scans(plan(key_profile(desk.case_comments, ["case_id"])), "case_comments") == 1
    assert scans(plan(check_key_ratio(desk.cases, ["case_id", "last_modified"])), "cases") == 1
    # The total is taken from the grouped rows' shuffle, reused at run time.
    groups = oversized_groups(desk.case_comments, ["case_id"], 100)
    groups.collect()
    out = io.StringIO()
    with redirect_stdout(out):
        groups.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_scans_read_only_needed_columns(desk):
    text = plan(key_profile(desk.case_comments, ["case_id"]))
    read_schema = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert read_schema == ["struct<case_id:string>"]


def test_filters_reach_the_scan(desk):
    text = plan(assertions.orphan_case_comments(desk.spark, desk.data_dir))
    assert "PushedFilters: [IsNotNull(case_id)]" in text


def test_orphans_leave_comment_bodies_in_place(desk, tmp_folder):
    text = plan(assertions.orphan_case_comments(desk.spark, desk.data_dir, tmp_folder))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "hashpartitioning" not in text


def test_suite_details_are_not_sorted(desk):
    entry = SuiteEntry("comments", desk.case_comments, desk.cases, keys=["case_id"])
    assert "rangepartitioning" not in plan(growth_details([entry]))


def test_no_python_in_any_query(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    jobs = [reports.analyze_fanout_all_models, reports.chasm_trap_profile, reports.case_activity_rollup,
            reports.fanout_attribution_by_join, reports.latest_comment_per_case, builds.account_case_history,
            assertions.run_declared_checks_raw, reports.daily_load_repeat_profile]
    for job in jobs:
        text = plan(job(spark, data_dir))
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text), job


def test_assertions_start_no_job(spark, desk):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy-check", "building assertions")
    try:
        check_key_ratio(desk.case_comments, ["comment_id"], 1.0)
        check_row_growth(models.account_cases(desk.accounts, desk.cases), desk.accounts)
        assert tracker.getJobIdsForGroup("lazy-check") == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_keep_first_limits_before_the_shuffle(desk):
    text = plan(keep_first(desk.case_comments, ["case_id"], [F.col("created_date").desc()]))
    # A partial per-partition limit runs before the exchange, a final one after.
    assert text.count("WindowGroupLimit") >= 2


def test_children_join_inner_plus_anti(desk):
    text = plan(attach_children(desk.cases.select("case_id"), desk.case_comments, "case_id"))
    assert "Inner" in text and "LeftAnti" in text
    assert "LeftOuter" not in text


def test_bag_reports_never_expand_comments(spark, data_root):
    # The comments side is aggregated per case before any join.
    text = plan(reports.chasm_trap_profile(spark, f"{data_root}/sf0.01"))
    physical = text.split("\n\n")[0]
    assert "HashAggregate" in physical
    assert "BroadcastNestedLoopJoin" not in physical or "CartesianProduct" not in physical
