"""Spelling variants against all edits of every word. The words are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graincheck.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        while form[word] is not None:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def table(spark, counts: dict[str, int]):
    return spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")


def test_variants_equal_brute_force(spark):
    pick = random.Random(2)
    counts = {"".join(pick.choice("aabcé") for _ in range(pick.randrange(3, 7))): 2 ** pick.randrange(9) for _ in range(700)}
    # A chain of forms, words longer than any filter of their own, and ties.
    counts |= {"zzzzz" + "y" * n: 3**n for n in range(9)} | {"w" * n: 5 for n in (31, 32, 33, 34)} | {"x" * 400: 9, "x" * 399 + "v": 2}
    found = spelling.variants(table(spark, counts)).collect()
    assert len(found) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in found} == brute_force(counts)


def test_missing_and_empty_words(spark):
    rows = spark.createDataFrame([(None, 4), ("", 9), ("a", 2), ("b", 2)], "word string, n long")
    found = {r["word"]: (r["form"], r["root"], r["n_near"]) for r in spelling.variants(rows).collect()}
    assert found == {"": (None, "", 2), "a": ("", "", 2), "b": ("", "", 2)}
    assert spelling.variants(rows.where("false")).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(rows, least_ratio=1)


def test_small_filters_lose_no_word(spark):
    counts = {f"word{n}": n for n in range(3000)}
    filters = spelling.length_filters(table(spark, counts), most_bytes=64)
    letters = spelling.np.array(sorted(map(ord, set("".join(counts)))), dtype="uint32")
    pairs = set(spelling.likely_neighbours(["word12", "word2"], filters, letters))
    assert {("word12", "word13"), ("word12", "word92"), ("word12", "word1"), ("word12", "word2"), ("word2", "word3")} <= pairs


def test_words_keep_accented_capitals(spark):
    row = spark.range(1).select(spelling.words_of(F.lit("Été ÀB-cD3 naïve")).alias("words")).first()
    assert row["words"] == ["Été", "Àb", "cd", "naïve"]
