"""Spelling variants: words one edit apart, each traced to the common form it derives from.

To find the neighbours of a word, its possible edits are looked up in Bloom filters of the
vocabulary, one for each word length. Edits are hashed without being spelled out: the hash of
a word is a polynomial, so that of an edited word follows from sums over its start and end.
Only edits that a filter lets through are spelled and joined with the vocabulary, which
removes those that are no words. Each pair is looked up once, from its longer word or, at equal
length, from the one whose differing letter is lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

#: Longer words share one filter.
LONGEST_SHARD = 32
#: Cells of a filter that one task puts together.
_SEGMENT = 1 << 16
_HASHES_AT_ONCE = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, _BASE)]))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to the hash of its word."""
    return _mixed(letters.astype(np.uint64) + _BASE) * _powers(letters.shape[1])[: letters.shape[1]]


def cell_and_mask(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Which 64-bit cell of a filter a word belongs to, and the four bits it sets there."""
    mixed = _mixed(hashes)
    cell = ((mixed >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    one, six = np.uint64(1), np.uint64(63)
    mask = one << (mixed & six)
    for shift in (6, 12, 18):
        mask |= one << ((mixed >> np.uint64(shift)) & six)
    return cell.astype(np.int64), mask


def _by_length(words: list[str]) -> Iterator[list[str]]:
    """Words of one length at a time, in portions of a bounded number of letters."""
    found: dict[int, list[str]] = {}
    for word in words:
        found.setdefault(len(word), []).append(word)
    for length, same in found.items():
        step = max(1, _HASHES_AT_ONCE // (64 * max(length, 1)))
        yield from (same[at : at + step] for at in range(0, len(same), step))


def length_filters(words: DataFrame, bits_per_word: int = 16, most_bytes: int = 64 << 20) -> dict[int, np.ndarray]:
    """Bloom filters of a vocabulary, an array of 64-bit cells per word length.

    ``words`` has each word once, in column ``word``. All filters together take ``most_bytes`` at
    most: with more words than that allows, each gets fewer bits and more edits pass by mistake.
    """
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    counts = {r[0]: r[1] for r in words.groupBy(shard).count().collect()}
    bits = min(bits_per_word, 8 * most_bytes / max(1, sum(counts.values())))
    cells = {length: max(1, int(count * bits / 64)) for length, count in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in _by_length(batch.column(0).to_pylist()):
                length = min(len(same[0]), LONGEST_SHARD)
                cell, mask = cell_and_mask(terms(letters_of(same)).sum(axis=1, dtype=np.uint64), cells[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(same), length, dtype=np.int32)), pa.array(cell // _SEGMENT),
                     pa.array(cell % _SEGMENT), pa.array(mask.view(np.int64))],
                    names=["length", "segment", "cell", "mask"],
                )

    def assemble(key: tuple, rows: pa.Table) -> pa.Table:
        length, segment = (k.as_py() for k in key)
        part = np.zeros(min(_SEGMENT, cells[length] - segment * _SEGMENT), dtype=np.int64)
        part[rows["cell"].to_numpy()] = rows["mask"].to_numpy()
        return pa.table({"length": pa.array([length], pa.int32()), "segment": [segment], "part": [part.tobytes()]})

    placed = words.select("word").mapInArrow(place, "length int, segment long, cell long, mask long")
    masks = placed.groupBy("length", "segment", "cell").agg(F.bit_or("mask").alias("mask"))
    parts = masks.groupBy("length", "segment").applyInArrow(assemble, "length int, segment long, part binary")
    found: dict[int, list[tuple[int, bytes]]] = {}
    for row in parts.collect():  # at most most_bytes in all
        found.setdefault(row["length"], []).append((row["segment"], row["part"]))
    filters = {length: np.zeros(cells[length], dtype=np.uint64) for length in cells}
    for length, segments in found.items():
        for segment, part in segments:
            at = segment * _SEGMENT
            filters[length][at : at + len(part) // 8] = np.frombuffer(part, dtype=np.uint64)
    return filters


def likely_neighbours(words: list[str], filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[str, str]]:
    """Pairs of a word and one of its edits that the filters know.

    Edits are deletions and replacements by a higher letter of the ascending ``alphabet``.
    """
    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        cells = filters.get(min(length, LONGEST_SHARD))
        if cells is None:
            return np.zeros(hashes.shape, dtype=bool)
        cell, mask = cell_and_mask(hashes, len(cells))
        return (cells[cell] & mask) == mask

    values = _mixed(alphabet.astype(np.uint64) + _BASE)
    for same in _by_length(words):
        letters = letters_of(same)
        length = letters.shape[1]
        added = terms(letters)
        before = np.cumsum(added, axis=1, dtype=np.uint64)
        total = before[:, -1:]
        # Without letter i, all later letters move one place to the front.
        shorter = before - added + (total - before) * _INVERSE
        hit = known(shorter, length - 1)
        hit[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # of a run of equal letters, any one gives the same word
        for n, i in zip(*(at.tolist() for at in np.nonzero(hit))):
            yield same[n], same[n][:i] + same[n][i + 1 :]
        powers = _powers(length)
        for i in range(length):
            others = (total - added[:, i : i + 1]) + values[None, :] * powers[i]
            hit = known(others, length) & (alphabet[None, :] > letters[:, i : i + 1])
            for n, a in zip(*(at.tolist() for at in np.nonzero(hit))):
                yield same[n], same[n][:i] + chr(alphabet[a]) + same[n][i + 1 :]


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, in both directions: ``word``, ``near`` and ``near_n``.

    ``vocabulary`` has one row per ``word`` with its number of occurrences ``n``. An edit inserts,
    deletes or replaces one code point.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters if r[0]), dtype=np.uint32)  # no more than there are characters
    filters = spark.sparkContext.broadcast(length_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                some = batch.slice(at, 20_000)
                counts = dict(zip(*(column.to_pylist() for column in some.columns)))
                pairs = list(likely_neighbours(list(counts), filters.value, alphabet))
                yield pa.RecordBatch.from_pydict(
                    {"a": [a for a, _ in pairs], "a_n": [counts[a] for a, _ in pairs], "b": [b for _, b in pairs]},
                    schema=pa.schema([("a", "string"), ("a_n", "int64"), ("b", "string")]),
                )

    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    likely = vocabulary.select("word", "n").repartition(tasks, "word").mapInArrow(probe, "a string, a_n long, b string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last: ``word`` and ``root``.

    ``forms`` has one row per word that has a form. Every round doubles how far each word has
    come. Forms must not lead back to a word they came from.
    """
    found = pinned(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = pinned(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        found = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            return found


def variants(vocabulary: DataFrame, least_ratio: int = 2) -> DataFrame:
    """The common form of every word of a vocabulary.

    ``vocabulary`` has one row per ``word`` and its occurrences ``n``. A word's ``form`` is its
    most frequent neighbour (ties: the first in code-point order) if that occurs ``least_ratio`` times as
    often or more, else NULL. Also returns ``n``, ``n_near`` (its neighbours), ``form_n`` and
    ``root``: the end of the chain of forms, the word itself if it has none.
    """
    if least_ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or chains could turn in a circle")
    vocabulary = pinned(vocabulary.where("word IS NOT NULL").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    found = neighbours(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.order") >= least_ratio * F.col("n")
    words = pinned(vocabulary.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.order")).alias("form_n"),
    ))
    return words.join(roots(words.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


#: Upper-case letters that words are lower-cased by; accented ones stay.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """All words of a text: runs of Latin letters, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(r"[A-Za-zÀ-ÿ]+"), 0)
