"""Jobs without a single right answer, checked against brute force or their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graincheck.operators.approx import heavy_hitters, sampled_key_ratio
from graincheck.operators.grain import minimal_grains
from graincheck.operators.repair import keep_first
from graincheck.plans import builds, estimates, models, reports
from graincheck.sources.desk import Desk
from graincheck.streaming import jobs as streaming_jobs
from tests.oracle import duckdb_query


@pytest.fixture(scope="module")
def desk_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def comments(spark, desk_dir):
    return Desk(spark, desk_dir).case_comments.collect()


def test_latest_comment_per_case(spark, desk_dir, comments):
    kept = reports.latest_comment_per_case(spark, desk_dir).collect()
    latest = defaultdict(str)
    inputs = set()
    for r in comments:
        if r["case_id"] is not None:
            latest[r["case_id"]] = max(latest[r["case_id"]], r["created_date"] or "")
            inputs.add((r["case_id"], r["comment_id"], r["comment_body"], r["created_date"]))
    assert len(kept) == len(latest) == len({r["case_id"] for r in kept})
    for r in kept:
        assert r["created_date"] == latest[r["case_id"]]
        assert tuple(r) in inputs


def test_no_duplicates_users_laws(spark, desk_dir):
    d = Desk(spark, desk_dir)
    users = d.users.collect()
    out = builds.build_no_duplicates_users(spark, desk_dir).collect()
    assert len(out) == len({u["customer_id"] for u in users})
    newest = {}
    for u in users:
        key = (u["created_at"] is not None, u["created_at"])
        if u["customer_id"] not in newest or key > newest[u["customer_id"]]:
            newest[u["customer_id"]] = key
    winners = {(u["customer_id"], u["name"], u["email"]) for u in users
               if (u["created_at"] is not None, u["created_at"]) == newest[u["customer_id"]]}
    assert all(tuple(r) in winners for r in out)
    # Running the model on its own output (with created_at kept) changes nothing.
    with_time = keep_first(d.users, ["customer_id"], [F.col("created_at").desc_nulls_last()])
    again = models.no_duplicates(with_time)
    assert sorted(again.collect()) == sorted(with_time.select("customer_id", "name", "email").collect())


def test_stream_users_latest_matches_brute_force(spark, desk_dir):
    users = Desk(spark, desk_dir).users.collect()
    out = streaming_jobs.stream_users_latest(spark, desk_dir).collect()
    best = {}
    for u in users:
        key = (u["created_at"] is not None, u["created_at"])
        if u["customer_id"] not in best or key > best[u["customer_id"]]:
            best[u["customer_id"]] = key
    assert len(out) == len(best)
    rows = {(u["customer_id"], u["name"], u["email"], u["created_at"]) for u in users}
    for r in out:
        assert r["created_at"] == best[r["customer_id"]][1]
        assert (r["customer_id"], r["name"], r["email"], r["created_at"]) in rows


def test_stream_dedup_one_row_per_comment(spark, desk_dir, comments):
    out = streaming_jobs.stream_case_comments_dedup(spark, desk_dir).collect()
    assert len(out) == len({r["comment_id"] for r in comments})
    deliveries = defaultdict(set)
    for r in comments:
        deliveries[r["comment_id"]].add(tuple(r))
    for r in out:
        assert tuple(r) in deliveries[r["comment_id"]]


def test_batch_checks_cover_every_row(spark, desk_dir, comments):
    out = streaming_jobs.stream_comments_batch_checks(spark, desk_dir).collect()
    assert sum(r["row_count"] for r in out) == len(comments)
    assert all(r["passed"] == (r["fanout_ratio"] <= r["max_allowed_ratio"]) for r in out)


def test_approx_distinct_within_bounds(spark, desk_dir, comments):
    (row,) = estimates.approx_distinct_comment_keys(spark, desk_dir).collect()
    ids = len({r["comment_id"] for r in comments if r["comment_id"] is not None})
    cases = len({r["case_id"] for r in comments if r["case_id"] is not None})
    assert row["total_rows"] == len(comments)
    assert row["approx_distinct_comment_ids"] == pytest.approx(ids, rel=0.05)
    assert row["approx_distinct_case_ids"] == pytest.approx(cases, rel=0.05)
    assert row["approx_ratio"] == pytest.approx(len(comments) / ids, rel=0.05)


def test_heavy_hitters(spark, desk_dir, comments):
    counts = Counter(r["case_id"] for r in comments)
    total = len(comments)
    out = {r["case_id"]: r["est_rows"] for r in estimates.approx_top_cases_by_comments(spark, desk_dir).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert out[key] == pytest.approx(n, rel=0.01)
        if n < 0.005 * total:
            assert key not in out


def test_heavy_hitters_with_a_hot_key(spark):
    # One key holds a third of the rows.
    rows = [(0,)] * 5000 + [(i,) for i in range(1, 10001)]
    df = spark.createDataFrame(rows, "k long")
    out = heavy_hitters(df, ["k"], min_share=0.01).collect()
    assert [(r["k"], r["est_rows"]) for r in out] == [(0, 5000.0)]


def test_quantiles_within_rank_error(spark, desk_dir, comments):
    (row,) = estimates.approx_comments_per_case_quantiles(spark, desk_dir).collect()
    d = Desk(spark, desk_dir)
    case_ids = {r["case_id"] for r in d.cases.select("case_id").collect()}
    per_case = Counter(r["case_id"] for r in comments if r["case_id"] is not None)
    values = sorted(per_case.get(c, 0) for c in case_ids)
    n = len(values)
    assert row["max_rows"] == values[-1]
    for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        lo = values[max(0, int(p * n - 0.01 * n) - 1)]
        hi = values[min(n - 1, int(p * n + 0.01 * n))]
        assert lo <= row[name] <= hi


def test_sampled_ratio_is_exact_at_full_fraction(spark, desk_dir):
    d = Desk(spark, desk_dir)
    full = estimates.sampled_fanout_estimate(spark, desk_dir, fraction=1.0).collect()[0]
    exact = reports.analyze_fanout_all_models(spark, desk_dir).where(
        F.col("model") == "account_case_comments").collect()[0]
    assert (full["sampled_rows"], full["sampled_keys"]) == (exact["total_rows"], exact["distinct_groups"])
    est = estimates.sampled_fanout_estimate(spark, desk_dir).collect()[0]
    assert 0 < est["sampled_keys"] < exact["distinct_groups"]


def test_sampled_ratio_holds_for_any_seed(spark, data_root):
    desk = f"{data_root}/sf0.1"
    exact = reports.analyze_fanout_all_models(spark, desk).where(
        F.col("model") == "account_case_comments").collect()[0]["fanout_ratio"]
    for seed in range(20):
        (est,) = estimates.sampled_fanout_estimate(spark, desk, seed=seed).collect()
        assert abs(est["estimated_ratio"] / exact - 1) < 0.1, seed


def test_key_sample_keeps_whole_keys(spark):
    df = spark.createDataFrame([(k % 50, k) for k in range(1000)], "key long, v long")
    (row,) = sampled_key_ratio(df, "key", 0.5).collect()
    assert row["sampled_rows"] == row["sampled_keys"] * 20


def test_grain_discovery_matches_brute_force(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("b", 1, "y"), ("b", 2, None), ("a", 1, "x")]
    df = spark.createDataFrame(rows, "p string, q long, r string")
    assert minimal_grains(df, max_width=3) == [("p", "q"), ("q", "r")]


def test_fanout_attribution_adds_up(spark, desk_dir):
    steps = reports.fanout_attribution_by_join(spark, desk_dir).collect()
    (total,) = duckdb_query(desk_dir, f"SELECT count(*) FROM ({models.ACCOUNT_CASE_COMMENTS_SQL})")[1][0]
    assert steps[-1]["row_count"] == total
    assert [s["step"] for s in steps] == list(range(6))
    assert all(s["extra_rows"] >= 0 for s in steps)
    assert sum(s["extra_rows"] for s in steps) == total - steps[0]["row_count"]
    assert sum(s["percent_of_extra"] for s in steps) == pytest.approx(100.0)


def test_salting_the_hot_case_keeps_every_row(spark, desk_dir):
    from graincheck.operators.repair import join_children

    d = Desk(spark, desk_dir)
    parents = models.account_cases_for_comments(d.accounts, d.cases)
    plain = join_children(parents, d.case_comments, "case_id", models.COMMENT_COLUMNS)
    salted = join_children(parents, d.case_comments, "case_id", models.COMMENT_COLUMNS,
                           split_hot_keys=True, rows_per_task=100)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
