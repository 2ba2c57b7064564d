"""Semantics that are easy to get wrong: NULL keys, limits, rounding, ties and orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from graincheck.functions import percent_half_up, safe_ratio
from graincheck.operators.checks import check_base_count, check_join_growth, check_key_ratio, check_row_growth
from graincheck.operators.profile import (
    child_count_distribution,
    id_profile,
    key_profile,
    oversized_groups,
    top_duplicate_keys,
)
from graincheck.operators.repair import attach_children, keep_first, rollup_children
from graincheck.operators.suite import SuiteEntry, growth_suite, write_and_profile


def ints(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} long")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "k long")
    assert id_profile(empty, "k").collect()[0].asDict() == {
        "total_rows": 0, "distinct_ids": 0, "fanout_ratio": 0.0, "fanout_detected": False}
    assert key_profile(empty, ["k"]).collect()[0].asDict() == {
        "total_rows": 0, "distinct_groups": 0, "fanout_ratio": 0.0, "fanout_pct": None, "fanout_detected": False}
    assert check_key_ratio(empty, ["k"], 1.0).count() == 0
    assert top_duplicate_keys(empty, ["k"]).count() == 0
    assert oversized_groups(empty, ["k"]).count() == 0


def test_all_null_keys(spark):
    df = ints(spark, [None, None, None])
    idp = id_profile(df, "k").collect()[0]
    assert (idp["fanout_ratio"], idp["fanout_detected"]) == (0.0, False)
    kp = key_profile(df, ["k"]).collect()[0]
    assert (kp["fanout_ratio"], kp["fanout_detected"], kp["fanout_pct"]) == (3.0, True, 200.0)
    assert [tuple(r) for r in top_duplicate_keys(df, ["k"]).collect()] == [(None, 3)]


def test_null_is_a_group_in_composite_keys(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, None), (None, None)]
    df = spark.createDataFrame(rows, "x long, y string")
    kp = key_profile(df, ["x", "y"]).collect()[0]
    assert (kp["distinct_groups"], kp["fanout_ratio"]) == (4, 1.5)


def test_limits_are_strict(spark):
    df = ints(spark, list(range(20)) + [0])
    assert check_key_ratio(df, ["k"], 1.05).count() == 0
    assert check_key_ratio(df, ["k"], 1.0).count() == 1
    kp = key_profile(df, ["k"]).collect()[0]
    assert (kp["fanout_detected"], kp["fanout_pct"]) == (True, 5.0)


def test_tolerance_and_drill_down_disagree(spark):
    df = ints(spark, list(range(1000)) + [7])
    assert key_profile(df, ["k"]).collect()[0]["fanout_detected"] is False
    assert id_profile(df, "k").collect()[0]["fanout_detected"] is True
    assert [tuple(r) for r in top_duplicate_keys(df, ["k"]).collect()] == [(7, 2)]


def test_ratio_is_double_not_float(spark):
    value = spark.range(1).select(safe_ratio(F.lit(16_777_217), F.lit(16_777_216)).alias("r")).first()["r"]
    assert value > 1.0


def test_percent_rounds_half_up_exactly(spark):
    row = spark.range(1).select(
        percent_half_up(F.lit(201), F.lit(20000)).alias("a"),
        percent_half_up(F.lit(1), F.lit(8)).alias("b"),
        percent_half_up(F.lit(1), F.lit(0)).alias("c"),
        percent_half_up(F.lit(2_000_000_000_001), F.lit(4_000_000_000_000)).alias("d"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (1.01, 12.5, None, 50.0)
    big = [(1,)] * 201 + [(i + 2,) for i in range(19799)]
    groups = oversized_groups(spark.createDataFrame(big, "k long"), ["k"]).collect()
    assert [tuple(r) for r in groups] == [(1, 201, 1.01)]


def test_baseline_checks_ignore_keys(spark):
    table, base = ints(spark, [1, 1]), ints(spark, [1, 2])
    assert check_row_growth(table, base).count() == 0
    assert check_base_count(table, base).count() == 0
    assert check_join_growth(table, base, "k").count() == 0
    assert check_key_ratio(table, ["k"], 1.0).count() == 1
    assert check_join_growth(table, base, "k").columns == ["join_key", "model_count", "base_model_count", "issue"]


def test_ties_break_by_key_with_nulls_last(spark):
    df = ints(spark, [6, 6, 5, 5, 4, 4, 3, 3, 2, 2, None, None])
    assert [r["k"] for r in top_duplicate_keys(df, ["k"]).collect()] == [2, 3, 4, 5, 6]


def test_keep_first_orders(spark):
    t = dt.datetime
    users = spark.createDataFrame(
        [(1, "old", t(2023, 1, 1)), (1, "new", t(2024, 1, 1)), (1, "none", None), (2, "only", None)],
        "customer_id long, name string, created_at timestamp")
    kept = keep_first(users, ["customer_id"], [F.col("created_at").desc_nulls_last()])
    assert sorted(tuple(r)[:2] for r in kept.collect()) == [(1, "new"), (2, "only")]
    again = keep_first(kept, ["customer_id"], [F.col("created_at").desc_nulls_last()])
    assert sorted(again.collect()) == sorted(kept.collect())
    with pytest.raises(ValueError):
        keep_first(users, ["customer_id"], "created_at DESC")


def test_histogram_has_bucket_zero(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "id string")
    children = spark.createDataFrame([("c1", "p1")], "cid string, id string")
    rows = child_count_distribution(parents, children, "id", ["id"], "cid").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 50.0), (1, 1, 50.0)]


def test_rollup_regroups_repeated_parents(spark):
    parents = spark.createDataFrame([("p1", "x"), ("p1", "x")], "id string, name string")
    children = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p1")], "cid string, id string")
    rows = rollup_children(parents, children, "id", ["id", "name"], counts={"n": "cid"}).collect()
    assert [tuple(r) for r in rows] == [("p1", "x", 6)]


def test_null_join_keys_never_match(spark):
    parents = spark.createDataFrame([(None, "x")], "id string, name string")
    children = spark.createDataFrame([("c1", None)], "cid string, id string")
    rows = rollup_children(parents, children, "id", ["id", "name"], counts={"n": "cid"},
                           maxes={"last": "cid"}).collect()
    assert [tuple(r) for r in rows] == [(None, "x", 0, None)]
    joined = attach_children(parents, children, "id").collect()
    assert [tuple(r) for r in joined] == [(None, "x", None)]


def test_suite_skips_and_grows_without_keys(spark):
    grown, base = ints(spark, [1, 1, 2]), ints(spark, [1, 2])
    summary, details = growth_suite([
        SuiteEntry("no_base", grown),
        SuiteEntry("no_keys", grown, base),
    ])
    assert [tuple(r) for r in summary.collect()] == [
        ("no_base", None, None, None, "skipped"), ("no_keys", 2, 3, 1, "fanout")]
    assert details.count() == 0


def test_write_and_profile_keeps_flagged_output(spark, tmp_folder):
    df = ints(spark, [1, 1, 2])
    profile = write_and_profile(df, ["k"], path=f"{tmp_folder}/out", model="t").collect()[0]
    assert profile["fanout_detected"] is True
    assert spark.read.parquet(f"{tmp_folder}/out").count() == 3
    with pytest.raises(Exception):
        write_and_profile(df, ["k"], path=f"{tmp_folder}/out").collect()


def test_bad_keys_raise(spark):
    df = spark.createDataFrame([(1, 2)], "row_count long, b long")
    with pytest.raises(ValueError):
        key_profile(df, [])
    with pytest.raises(ValueError):
        top_duplicate_keys(df, ["row_count"])
    with pytest.raises(ValueError):
        key_profile(df, ["missing"])


def test_salted_join_spreads_a_hot_key(spark):
    from graincheck.operators.repair import join_children

    parents = spark.createDataFrame([("k", "p1"), ("k", "p2"), ("j", "p3")], "id string, name string")
    children = spark.createDataFrame([(f"c{i}", "k") for i in range(300)] + [("x", "j")], "cid string, id string")
    salted = join_children(parents, children, "id", split_hot_keys=True, rows_per_task=50)
    assert salted.count() == 601
    assert sorted(salted.where(F.col("id") == "j").collect()) == [("j", "p3", "x")]


def test_sampling_arguments_are_checked(spark):
    from graincheck.operators.approx import approx_quantiles, heavy_hitters, sampled_key_ratio

    df = ints(spark, [1, 2, 3])
    with pytest.raises(ValueError):
        heavy_hitters(df, ["k"], min_share=0.0)
    with pytest.raises(ValueError):
        sampled_key_ratio(df, "k", 1.5)
    with pytest.raises(ValueError):
        approx_quantiles(df, "k", [0.5, 0.9], ["p50"])


def test_auto_salting_follows_adaptive_execution(spark):
    from graincheck.operators.repair import _adaptive_splits_skew

    assert _adaptive_splits_skew(spark) is True
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        assert _adaptive_splits_skew(spark) is False
        from graincheck.operators.repair import join_children

        parents = spark.createDataFrame([("k", "p1")], "id string, name string")
        children = spark.createDataFrame([(f"c{i}", "k") for i in range(40)], "cid string, id string")
        assert join_children(parents, children, "id", split_hot_keys="auto", rows_per_task=5).count() == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def test_write_and_profile_never_overwrites(spark, tmp_folder):
    with pytest.raises(ValueError):
        write_and_profile(ints(spark, [1]), ["k"], path=f"{tmp_folder}/x", mode="overwrite")


def test_write_and_profile_to_a_catalog_table(spark, tmp_folder):
    df = ints(spark, [1, 1, 2, 3])
    name = f"profiled_{abs(hash(tmp_folder)) % 10**8}"
    row = write_and_profile(df, ["k"], table=name, path=f"{tmp_folder}/tbl", model="t").collect()[0]
    assert (row["model"], row["total_rows"], row["distinct_groups"]) == ("t", 4, 3)
    assert spark.read.table(name).count() == 4
    with pytest.raises(Exception):
        write_and_profile(df, ["k"], table=name, path=f"{tmp_folder}/tbl").collect()
