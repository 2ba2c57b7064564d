"""Loads whose files arrive late, or in another order than they were written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from graincheck.functions import percent_half_up
from graincheck.plans import assertions, builds, incremental, ingest
from graincheck.sources.desk import Desk
from graincheck.streaming import jobs


def add_file(df, folder: str, name: str) -> None:
    """Put the rows of ``df`` into ``folder`` as one more Parquet file."""
    os.makedirs(folder, exist_ok=True)
    df.toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us", index=False)


@pytest.fixture()
def desk(spark, data_root, tmp_folder):
    """An empty arrival folder and the full extracts to deal out into it."""
    return f"{tmp_folder}/desk", Desk(spark, f"{data_root}/sf0.001")


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_volume_counts_older_files_that_arrive_last(spark, desk, tmp_folder):
    folder, full = desk
    late = F.col("created_date") > "2024-01-01"
    for name, part in (("1", full.case_comments.where(late)), ("2", full.case_comments.where(~late))):
        add_file(part, f"{folder}/case_comments.parquet", name)
        found = jobs.stream_daily_comment_volume(spark, folder, f"{tmp_folder}/wh")
    expected = full.case_comments.groupBy("created_date").agg(F.count_distinct("comment_id"))
    assert rows(found) == rows(expected)


def test_upsert_merges_files_that_arrive_later(spark, desk, tmp_folder):
    folder, full = desk
    newest = F.col("last_modified") > "2024-01-01"
    for name, part in (("1", full.cases.where(newest)), ("2", full.cases.where(~newest))):
        add_file(part, f"{folder}/cases.parquet", name)
        found = ingest.upsert_cases_current(spark, folder, f"{tmp_folder}/wh")
    expected = full.cases.groupBy("case_id").agg(F.max("last_modified"))
    assert rows(found.select("case_id", "last_modified")) == rows(expected)
    again = ingest.upsert_cases_current(spark, folder, f"{tmp_folder}/wh")
    assert rows(again) == rows(found)


def test_an_extract_exported_again_is_merged(spark, desk, tmp_folder):
    folder, full = desk
    os.makedirs(folder)
    first = full.cases.orderBy("last_modified").limit(100)
    for part in (first, full.cases, full.cases):
        part.toPandas().to_parquet(f"{folder}/cases.parquet", coerce_timestamps="us", index=False)
        current = ingest.upsert_cases_current(spark, folder, f"{tmp_folder}/wh")
        versions = ingest.snapshot_case_versions(spark, folder, f"{tmp_folder}/wh")
    expected = full.cases.groupBy("case_id").agg(F.max("last_modified"))
    assert rows(current.select("case_id", "last_modified")) == rows(expected)
    assert versions.count() == full.cases.select("case_id", "last_modified").distinct().count()
    assert rows(versions.where("is_current").select("case_id", "valid_from")) == rows(expected)


def test_a_stream_reports_a_file_that_changed(spark, desk, tmp_folder):
    folder, full = desk
    add_file(full.case_comments.limit(50), f"{folder}/case_comments.parquet", "1")
    jobs.stream_daily_comment_volume(spark, folder, f"{tmp_folder}/wh")
    add_file(full.case_comments, f"{folder}/case_comments.parquet", "1")
    with pytest.raises(ValueError, match="changed"):
        jobs.stream_daily_comment_volume(spark, folder, f"{tmp_folder}/wh")


def test_incremental_model_gains_comments_of_late_cases_and_accounts(spark, desk, data_root, tmp_folder):
    folder, full = desk
    add_file(full.case_comments, f"{folder}/case_comments.parquet", "1")
    for step, (cases, accounts) in enumerate([
        (full.cases.limit(100), full.accounts.limit(20)),
        (full.cases.exceptAll(full.cases.limit(100)), full.accounts.exceptAll(full.accounts.limit(20))),
    ]):
        add_file(cases, f"{folder}/cases.parquet", str(step))
        add_file(accounts, f"{folder}/accounts.parquet", str(step))
        found = incremental.incremental_account_case_comments(spark, folder, f"{tmp_folder}/wh")
    expected = builds.build_account_case_comments(spark, f"{data_root}/sf0.001", f"{tmp_folder}/full")
    assert rows(found) == rows(expected)


def test_signed_changes_equal_a_full_build(spark, desk, data_root, tmp_folder, monkeypatch):
    folder, full = desk
    expected = rows(builds.build_account_cases_with_fix(spark, f"{data_root}/sf0.001", f"{tmp_folder}/full"))

    def run():
        return rows(incremental.incremental_account_cases_with_fix(spark, folder, f"{tmp_folder}/wh"))

    # Every table in three parts; comments come before their cases, and cases before their accounts.
    for step in range(3):
        for name, offset in (("case_comments", 0), ("cases", 1), ("accounts", 2)):
            table = getattr(full, name)
            part = F.pmod(F.xxhash64(*table.columns), F.lit(3)) == (step + offset) % 3
            add_file(table.where(part), f"{folder}/{name}.parquet", str(step))
        if step == 1:  # a run that dies before its commit leaves no trace
            with monkeypatch.context() as broken, pytest.raises(RuntimeError):
                broken.setattr(incremental.TallyTable, "merge", lambda *_, **__: (_ for _ in ()).throw(RuntimeError()))
                run()
        found = run()
        assert run() == found
    assert found == expected

    model = incremental.TallyTable(spark, f"{tmp_folder}/wh/incremental_account_cases_with_fix/model", incremental.CHANGES,
                                   incremental.ACCOUNT_CASE_GRAIN, ["joined_rows", "comment_count"], ["latest_comment_date"])
    model.compact()
    assert run() == expected


def test_one_off_growth_test_against_counted_rows(spark, data_root):
    full = Desk(spark, f"{data_root}/sf0.001")
    accounts = [r["account_id"] for r in full.accounts.collect()]
    cases = [(r["account_id"], r["case_id"]) for r in full.cases.collect()]
    comments = [r["case_id"] for r in full.case_comments.collect()]
    joined = [case for account in accounts for case in ([c for a, c in cases if a == account] or [None])]
    expanded = sum(max(1, comments.count(case) if case is not None else 0) for case in joined)
    found = assertions.case_fanout_one_off_test(spark, f"{data_root}/sf0.001").collect()
    grown = [n for n in (len(joined), expanded) if n > len(cases)]
    assert sorted(r["model_count"] for r in found) == sorted(grown)
    assert {(r["account_count"], r["case_count"]) for r in found} == {(len(accounts), len(cases))}


def test_percentages_of_counts_beyond_64_bits(spark):
    (row,) = spark.range(1).select(
        percent_half_up(F.lit(5 * 10**14), F.lit(1000)).alias("a"), percent_half_up(F.lit(10**18), F.lit(3 * 10**18)).alias("b")
    ).collect()
    assert (row["a"], row["b"]) == (5e13, 33.33)
