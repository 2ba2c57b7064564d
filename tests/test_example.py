"""Every operator on a small worked example, with results derived by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graincheck.operators.checks import (
    check_against_base,
    check_base_count,
    check_join_growth,
    check_key_ratio,
    check_not_null,
    check_row_growth,
)
from graincheck.operators.profile import (
    child_count_distribution,
    id_profile,
    key_profile,
    oversized_groups,
    row_counts,
    top_duplicate_ids,
    top_duplicate_keys,
)
from graincheck.operators.suite import (
    Check,
    SuiteEntry,
    growth_suite,
    key_ratio_check,
    not_null_check,
    profile_tables,
    run_checks,
    write_and_profile,
)
from graincheck.plans import models

#: An invented desk. The toy shop never wrote in; the ferry line keeps it busy; one case has no comment yet.
ACCOUNTS = [("bakery", "Harbour Bakery", "Food", "SMB"), ("ferries", "Lumen Ferries", "Transport", "Enterprise"),
            ("press", "Quill Press", "Media", "SMB"), ("toys", "Pico Toys", "Retail", None)]
CASES = [("oven", "bakery", "2024-03-01"), ("delay", "ferries", "2024-03-02"), ("fares", "ferries", "2024-03-04"),
         ("radio", "ferries", "2024-03-09"), ("proofs", "press", "2024-04-11")]
COMMENTS = [("m1", "delay", "2024-03-03"), ("m2", "fares", "2024-03-05"), ("m3", "fares", "2024-03-08"),
            ("m4", "fares", "2024-03-06"), ("m5", "radio", "2024-03-10"), ("m6", "proofs", "2024-04-12"),
            ("m7", "proofs", "2024-05-01"), ("m8", "unheard-of", "2024-05-02")]


@pytest.fixture(scope="module")
def example(spark):
    accounts = spark.createDataFrame(ACCOUNTS, "account_id string, account_name string, industry string, segment string")
    cases = spark.createDataFrame(CASES, "case_id string, account_id string, created_date string").selectExpr(
        "*", "'about the ' || case_id AS subject", "'High' AS priority", "'Open' AS status")
    comments = spark.createDataFrame(COMMENTS, "comment_id string, case_id string, created_date string").selectExpr(
        "*", "'re: ' || case_id AS comment_body")
    return {
        "accounts": accounts,
        "cases": cases,
        "comments": comments,
        "account_cases": models.account_cases(accounts, cases),
        "account_case_comments": models.account_case_comments(accounts, cases, comments),
        "account_cases_with_fix": models.account_cases_with_fix(accounts, cases, comments),
    }


MODELS = ["account_cases", "account_case_comments", "account_cases_with_fix"]


def test_models_have_expected_shape(example):
    assert example["account_cases"].count() == 6
    assert example["account_case_comments"].count() == 9
    assert example["account_cases_with_fix"].count() == 6
    assert example["account_cases"].columns == [
        "account_id", "account_name", "industry", "segment", "case_id", "subject", "priority", "status",
        "created_date"]
    assert example["account_case_comments"].columns[-4:] == [
        "case_created_date", "comment_id", "comment_body", "comment_created_date"]


def test_key_ratio(example):
    assert check_key_ratio(example["account_cases"], ["case_id"], 1.0).count() == 0
    assert check_key_ratio(example["account_cases_with_fix"], ["case_id"], 1.0).count() == 0
    (row,) = check_key_ratio(example["account_case_comments"], ["case_id"]).collect()
    assert row["failure_reason"] == "Fanout detected"
    assert (row["row_count"], row["unique_combinations"]) == (9, 6)
    assert row["fanout_ratio"] == pytest.approx(1.5)
    assert row["max_allowed_ratio"] == 1.05
    assert row["excess_ratio"] == pytest.approx(0.45)


@pytest.mark.parametrize("model,count", [("account_cases", 6), ("account_case_comments", 9),
                                         ("account_cases_with_fix", 6)])
def test_baseline_checks_fail_against_cases(example, model, count):
    df, cases = example[model], example["cases"]
    assert check_row_growth(df, cases).collect()[0].asDict() == {
        "error_message": "Potential fanout detected", "model_rows": count, "compare_model_rows": 5,
        "difference": count - 5}
    assert check_base_count(df, cases).collect()[0].asDict() == {
        "issue": "Fanout detected", "base_count": 5, "model_count": count, "row_difference": count - 5}
    assert check_join_growth(df, cases, "case_id").collect()[0].asDict() == {
        "join_key": "case_id", "model_count": count, "base_model_count": 5, "issue": "Fanout detected"}


def test_not_null(example):
    for model in MODELS:
        nulls = check_not_null(example[model], "case_id").collect()
        assert [r["account_id"] for r in nulls] == ["toys"]
        assert check_not_null(example[model], "account_id").count() == 0


@pytest.mark.parametrize("model,rows,ratio", [("account_cases", 6, 1.2), ("account_case_comments", 9, 1.8),
                                              ("account_cases_with_fix", 6, 1.2)])
def test_id_profile(example, model, rows, ratio):
    (row,) = id_profile(example[model], "case_id").collect()
    assert (row["total_rows"], row["distinct_ids"], row["fanout_detected"]) == (rows, 5, True)
    assert row["fanout_ratio"] == pytest.approx(ratio)


def test_key_profile(example):
    clean = key_profile(example["account_cases"], ["case_id"]).collect()[0].asDict()
    assert clean == {"total_rows": 6, "distinct_groups": 6, "fanout_ratio": 1.0, "fanout_pct": None,
                     "fanout_detected": False}
    fanned = key_profile(example["account_case_comments"], ["case_id"]).collect()[0].asDict()
    assert fanned == {"total_rows": 9, "distinct_groups": 6, "fanout_ratio": pytest.approx(1.5),
                      "fanout_pct": 50.0, "fanout_detected": True}


def test_drill_downs(example):
    assert top_duplicate_ids(example["account_cases"], "case_id").count() == 0
    tops = top_duplicate_ids(example["account_case_comments"], "case_id").collect()
    assert [tuple(r) for r in tops] == [("fares", 3), ("proofs", 2)]
    keys = top_duplicate_keys(example["account_case_comments"], ["case_id"]).collect()
    assert [tuple(r) for r in keys] == [("fares", 3), ("proofs", 2)]
    groups = oversized_groups(example["account_case_comments"], ["case_id"]).collect()
    assert [tuple(r) for r in groups] == [("fares", 3, 33.33), ("proofs", 2, 22.22)]
    assert oversized_groups(example["account_cases_with_fix"], ["case_id"]).count() == 0


def test_row_counts(example):
    rows = row_counts({m: example[m] for m in MODELS}).collect()
    assert [tuple(r) for r in rows] == [("account_cases", 6), ("account_case_comments", 9),
                                        ("account_cases_with_fix", 6)]


def test_one_off_check(example):
    rows = check_against_base(
        {"account_cases has unexpected fanout": example["account_cases"],
         "account_case_comments has expected fanout": example["account_case_comments"]},
        example["cases"], example["accounts"]).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(4, 5, 6), (4, 5, 9)]


def test_comment_distribution(example):
    rows = child_count_distribution(example["cases"], example["comments"], "case_id",
                                    ["case_id", "subject", "status"], "comment_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 20.0), (1, 2, 40.0), (2, 1, 20.0), (3, 1, 20.0)]


def test_growth_suite(example):
    summary, details = growth_suite([
        SuiteEntry("account_cases", example["account_cases"], example["accounts"], ["account_id"]),
        SuiteEntry("account_case_comments", example["account_case_comments"], example["cases"], ["case_id"]),
    ])
    assert [tuple(r) for r in summary.collect()] == [
        ("account_cases", 4, 6, 2, "fanout"), ("account_case_comments", 5, 9, 4, "fanout")]
    assert sorted(tuple(r) for r in details.collect()) == [
        ("account_case_comments", '{"case_id":"fares"}', 3, 33.33),
        ("account_case_comments", '{"case_id":"proofs"}', 2, 22.22),
        ("account_cases", '{"account_id":"ferries"}', 3, 50.0),
    ]


def test_declared_checks(example):
    ac, acc, fix = (example[m] for m in MODELS)
    rows = run_checks([
        key_ratio_check("account_cases", ac, ["case_id"], 1.0),
        not_null_check("account_cases", ac, "case_id"),
        not_null_check("account_cases", ac, "account_id"),
        key_ratio_check("account_case_comments", acc, ["case_id"]),
        key_ratio_check("account_cases_with_fix", fix, ["case_id"], 1.0),
    ]).collect()
    assert [r["failures"] for r in rows] == [0, 1, 0, 1, 0]
    assert [r["passed"] for r in rows] == [True, False, True, False, True]
    baseline = run_checks([
        Check(m, example[m], "no_case_fanout", lambda df: check_base_count(df, example["cases"]))
        for m in ["account_cases", "account_case_comments"]
    ]).collect()
    assert [r["failures"] for r in baseline] == [1, 1]


def test_profile_tables_and_write(example, tmp_folder):
    rows = profile_tables([(m, example[m], ["case_id"]) for m in MODELS]).collect()
    assert [(r["model"], r["fanout_detected"]) for r in rows] == [
        ("account_cases", False), ("account_case_comments", True), ("account_cases_with_fix", False)]
    written = write_and_profile(example["account_case_comments"], ["case_id"], path=f"{tmp_folder}/acc",
                                model="account_case_comments").collect()[0]
    assert written["fanout_detected"] and written["total_rows"] == 9
    assert example["account_case_comments"].sparkSession.read.parquet(f"{tmp_folder}/acc").count() == 9


def test_rollup(example):
    rows = example["account_cases_with_fix"].select("case_id", "comment_count", "latest_comment_date").collect()
    assert sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0])) == [
        ("delay", 1, "2024-03-03"), ("fares", 3, "2024-03-08"), ("oven", 0, None), ("proofs", 2, "2024-05-01"),
        ("radio", 1, "2024-03-10"), (None, 0, None)]


def test_bags_match_materialized_models(example):
    accounts, cases, comments = example["accounts"], example["cases"], example["comments"]
    bag = models.account_case_comments_bag(accounts, cases, comments)
    assert bag.agg(F.sum("weight")).first()[0] == 9
    ac_bag = models.account_cases_bag(accounts, cases)
    assert ac_bag.agg(F.sum("weight")).first()[0] == 6
    assert key_profile(bag, ["case_id"], weight="weight").collect() == key_profile(
        example["account_case_comments"], ["case_id"]).collect()
