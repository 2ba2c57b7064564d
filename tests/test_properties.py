"""Properties over random small tables with NULL keys and repeated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graincheck.operators.bags import bag_left_join, to_bag
from graincheck.operators.profile import id_profile, key_profile, oversized_groups
from graincheck.operators.repair import attach_children, keep_first, rollup_children
from graincheck.operators.checks import check_key_ratio

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
parents = st.lists(st.tuples(keys, st.sampled_from(["x", "y"])), max_size=8)
children = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", None]), keys), max_size=10)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def left_join(parent_rows, child_rows):
    """A left join in plain Python: NULL keys never match."""
    out = []
    for pk, name in parent_rows:
        matches = [c for c in child_rows if pk is not None and c[1] == pk]
        if matches:
            out.extend((pk, name, cid) for cid, _ in matches)
        else:
            out.append((pk, name, None))
    return out


@SETTINGS
@given(parents, children)
def test_attach_children_is_a_left_join(spark, parent_rows, child_rows):
    p = spark.createDataFrame(parent_rows, "id string, name string")
    c = spark.createDataFrame(child_rows, "cid string, id string")
    got = Counter(map(tuple, attach_children(p, c, "id").collect()))
    assert got == Counter(left_join(parent_rows, child_rows))


@SETTINGS
@given(parents, children)
def test_rollup_equals_join_then_group(spark, parent_rows, child_rows):
    p = spark.createDataFrame(parent_rows, "id string, name string")
    c = spark.createDataFrame(child_rows, "cid string, id string")
    rolled = rollup_children(p, c, "id", ["id", "name"], counts={"n": "cid"}, maxes={"m": "cid"})
    # The rollup restores the parent grain: its group columns identify a row.
    assert check_key_ratio(rolled, ["id", "name"], 1.0).count() == 0
    got = {(r[0], r[1]): (r[2], r[3]) for r in rolled.collect()}
    want: dict = {}
    for pk, name, cid in left_join(parent_rows, child_rows):
        n, m = want.get((pk, name), (0, None))
        want[(pk, name)] = (n + (cid is not None), max(m, cid) if m is not None and cid is not None else m or cid)
    assert got == want


@SETTINGS
@given(parents, children)
def test_bag_join_counts_the_expanded_join(spark, parent_rows, child_rows):
    p = spark.createDataFrame(parent_rows, "id string, name string")
    c = spark.createDataFrame(child_rows, "cid string, id string")
    bag = bag_left_join(to_bag(p, ["id"]), to_bag(c, ["id"]).withColumnRenamed("id", "cid_key"), ("id", "cid_key"))
    got = {r["id"]: r["weight"] for r in bag.collect()}
    want = Counter(pk for pk, _, _ in left_join(parent_rows, child_rows))
    assert got == dict(want)
    assert key_profile(bag, ["id"], weight="weight").collect() == key_profile(
        attach_children(p, c, "id"), ["id"]).collect()


@SETTINGS
@given(st.lists(keys, max_size=15))
def test_profiles_agree_and_sum(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    groups = oversized_groups(df, ["k"], threshold=0).collect()
    assert sum(r["group_row_count"] for r in groups) == len(values)
    if None not in values:
        assert key_profile(df, ["k"]).first()["fanout_ratio"] == id_profile(df, "k").first()["fanout_ratio"]
    shuffled = df.repartition(3)
    assert key_profile(shuffled, ["k"]).collect() == key_profile(df, ["k"]).collect()


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 5)), max_size=15))
def test_keep_first_restores_the_grain(spark, rows):
    df = spark.createDataFrame(rows, "k string, v long")
    kept = keep_first(df, ["k"], [F.col("v").desc(), F.col("k")])
    assert check_key_ratio(kept, ["k"], 1.0).count() == 0
    assert Counter(map(tuple, keep_first(kept, ["k"], [F.col("v").desc()]).collect())) == Counter(
        map(tuple, kept.collect()))
    best = {}
    for k, v in rows:
        best[k] = max(best.get(k, v), v)
    assert {(r["k"], r["v"]) for r in kept.collect()} == set(best.items())


@SETTINGS
@given(parents, st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", None]), keys), max_size=30))
def test_salted_join_equals_plain_join(spark, parent_rows, child_rows):
    from graincheck.operators.repair import join_children

    # Hot keys: every key with more than two children is split into buckets.
    p = spark.createDataFrame(parent_rows, "id string, name string")
    c = spark.createDataFrame(child_rows + [("hot", "a")] * 12, "cid string, id string")
    plain = Counter(map(tuple, join_children(p, c, "id").collect()))
    salted = join_children(p, c, "id", split_hot_keys=True, rows_per_task=2)
    assert Counter(map(tuple, salted.collect())) == plain


def brute_force_grains(rows, columns, max_width):
    """Minimal unique column sets over the distinct rows, in plain Python."""
    from itertools import combinations

    distinct = set(rows)
    grains = []
    for width in range(1, max_width + 1):
        for combo in combinations(range(len(columns)), width):
            if any(set(g) <= set(combo) for g in grains):
                continue
            if len({tuple(r[i] for i in combo) for r in distinct}) == len(distinct):
                grains.append(combo)
    return [tuple(columns[i] for i in g) for g in grains]


small = st.one_of(st.none(), st.integers(0, 2))


@SETTINGS
@given(st.lists(st.tuples(small, small, small, small), min_size=1, max_size=12))
def test_minimal_grains_match_brute_force(spark, rows):
    from unittest import mock

    from graincheck.operators import grain

    columns = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")
    # Looking at few rows first leaves more to count, and the same answer.
    with mock.patch.object(grain, "SAMPLE_ROWS", 1 + len(rows) // 2):
        assert grain.minimal_grains(df, max_width=3) == brute_force_grains(rows, columns, 3)
