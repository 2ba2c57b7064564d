"""Vector codes against a search of all entries."""

from __future__ import annotations

import numpy as np
import pytest

from graincheck.llm import vector_codes


def brute_force(rows: np.ndarray, parts: int, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = rows.reshape(len(rows), parts, -1)
    books = rows[:size].transpose(1, 0, 2).copy()

    def assign():
        far = [((rows[:, p, None] - books[p][None]) ** 2).sum(-1) for p in range(parts)]
        return np.stack([d.argmin(1) for d in far], 1), sum(d.min(1) for d in far)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for entry in set(codes[:, p]):
                mine = rows[codes[:, p] == entry, p]
                books[p, entry] = mine.sum(0) // len(mine)
    return *assign(), books


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    # Coarse values give many equal distances; the last rows repeat the first.
    values = rng.integers(-3, 4, size=(300, 8)) / 4
    values = np.vstack([values, values[:40]])
    table = spark.createDataFrame(
        [(n, row.tolist(), "a", "b") for n, row in enumerate(values)], "id long, v array<float>, code string, n string"
    ).repartition(5)
    books = vector_codes.fit_codebooks(table, "id", "v", parts=2, size=64, rounds=3)
    codes, errors, entries = brute_force(np.floor(values * 1024).astype(np.int64), 2, 64, 3)
    assert (books.entries == entries).all()
    found = vector_codes.encode_vectors(table.select("id", "v"), "v", books).orderBy("id").collect()
    assert [r["code"] for r in found] == codes.tolist() and [r["error"] for r in found] == errors.tolist()


@pytest.mark.parametrize("spread", [1, 30, 100_000])
def test_tree_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, queries = rng.integers(-spread, spread, (256, 6)), rng.integers(-spread, spread, (2000, 6))
    far = vector_codes.squared_distances(queries, entries)
    index, distance = vector_codes.EntryTree(entries).nearest(queries)
    assert (index == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_odd_vectors_are_left_out_and_empty_tables_give_no_codebooks(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>").where(vector_codes.usable("v"))
    assert {r["id"] for r in table.collect()} == {1, None}
    assert vector_codes.fit_codebooks(table, "id", "v", parts=2).entries.tolist() == [[[1024], [0]], [[2048], [0]]]
    assert vector_codes.fit_codebooks(table.where("false"), "id", "v") is None


def test_group_totals_count_small_large_and_missing_groups(spark):
    groups = [None] * 5 + ["hot"] * 3000 + [f"g{n}" for n in range(1500)] + ["g7"]
    table = spark.createDataFrame([(g, n) for n, g in enumerate(groups)], "label string, error long")
    want: dict = {}
    for n, g in enumerate(groups):
        want[g] = want.get(g, 0) + n
    found = vector_codes.with_group_total(table, "label", "error", "total").collect()
    assert sorted(r["error"] for r in found) == list(range(len(groups)))
    assert all(r["total"] == want[r["label"]] for r in found)
