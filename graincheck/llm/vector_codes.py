"""Compressed vectors: product codes with codebooks fitted on all vectors.

Each vector becomes integers and is cut into equal parts; a part's code is the index of the
nearest entry in that part's codebook. Nearest entries are found with a geometric
near-neighbour access tree (GNAT) over the codebook: split points know how near and how far
the entries below every other split point lie, so one distance rules out whole subtrees.
Squared distances are integers; only the ruling out uses rounded roots, and always rounds so
that an entry as near as the best is still looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Larger components than this could overflow the integer distances.
LARGEST = 2**26
#: Relative error that covers all roundings of a root or a difference.
_ROUNDING = 2.0**-48
_FAN_OUT, _LEAF = 12, 12
_QUERIES_AT_ONCE = 8192


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between two lists of integer vectors."""
    found = np.zeros((len(queries), len(points)), dtype=np.int64)
    for a, b in zip(queries.T, points.T):
        step = a[:, None] - b[None, :]
        found += step * step
    return found


class EntryTree:
    """A GNAT over the entries of one codebook."""

    def __init__(self, entries: np.ndarray, indexes: np.ndarray | None = None):
        indexes = np.arange(len(entries)) if indexes is None else indexes
        self.entries = entries
        self.children: list[tuple[EntryTree, np.ndarray, np.ndarray]] = []
        if len(indexes) <= _LEAF:
            self.points = indexes
            return
        # Split points far from each other: each next one is farthest from those chosen.
        chosen = [0]
        nearest = squared_distances(entries[indexes], entries[indexes[:1]])
        while len(chosen) < _FAN_OUT:
            chosen.append(int(nearest.min(axis=1).argmax()))
            nearest = np.hstack([nearest, squared_distances(entries[indexes], entries[indexes[chosen[-1:]]])])
        self.points = indexes[chosen]
        rest = np.setdiff1d(np.arange(len(indexes)), chosen)
        roots = np.sqrt(nearest[rest].astype(np.float64))
        owner = nearest[rest].argmin(axis=1)
        for split in range(len(chosen)):
            below = owner == split
            if below.any():
                low, high = roots[below].min(axis=0), roots[below].max(axis=0)
                child = EntryTree(entries, indexes[rest[below]])
                self.children.append((child, low * (1 - _ROUNDING), high * (1 + _ROUNDING)))

    def search(self, queries: np.ndarray, best: np.ndarray, index: np.ndarray, some: np.ndarray) -> None:
        """Improve ``best`` (squared distance) and ``index`` of the queries numbered ``some``."""
        near = squared_distances(queries[some], self.entries[self.points])
        least = near.min(axis=1)
        # Equal distances go to the lower index.
        first = np.where(near == least[:, None], self.points, len(self.entries)).min(axis=1)
        better = (least < best[some]) | (least == best[some]) & (first < index[some])
        best[some[better]], index[some[better]] = least[better], first[better]
        if not self.children:
            return
        roots = np.sqrt(near.astype(np.float64))
        lower, upper = roots * (1 - _ROUNDING), roots * (1 + _ROUNDING)
        for child, low, high in self.children:
            # No entry below is nearer than this, by the triangle inequality at each split point.
            bound = np.maximum(lower - high, low - upper).max(axis=1) * (1 - _ROUNDING)
            open_ = bound <= np.sqrt(best[some].astype(np.float64)) * (1 + _ROUNDING)
            if open_.any():
                child.search(queries, best, index, some[open_])

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each query's nearest entry, ties to the lower index."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        index = np.full(len(queries), len(self.entries))
        self.search(queries, best, index, np.arange(len(queries)))
        return index, best


class Codebooks:
    """One codebook per part; an array of (part, entry, position)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [EntryTree(part) for part in entries]

    def encode(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and summed squared distances of vectors given as (vector, part, position)."""
        found = [tree.nearest(parts[:, n]) for n, tree in enumerate(self.trees)]
        return np.stack([index for index, _ in found], axis=1), sum(distance for _, distance in found)


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    size = F.lit(float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < size) & ~F.isnan(x))


def whole_parts(column: pa.Array, parts: int, width: int | None) -> np.ndarray:
    """Scaled integer components of vectors as an array of (vector, part, position)."""
    lengths = np.unique(np.diff(column.offsets.to_numpy()))
    if len(lengths) > 1 or lengths[0] % parts or width not in (None, lengths[0]):
        raise ValueError(f"vectors need one length that {parts} divides, not {lengths.tolist()} beside {width}")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} are not supported")
    return values.astype(np.int64).reshape(len(column), parts, -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, some thousands at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _QUERIES_AT_ONCE):
            yield batch.slice(at, _QUERIES_AT_ONCE)


def fit_codebooks(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 4, size: int = 256, rounds: int = 4
) -> Codebooks | None:
    """Codebooks of ``size`` entries per part, moved to the mean of their vectors ``rounds`` times.

    They start as the vectors of the smallest ids (NULL last, then by content), so fewer vectors
    give fewer entries. Means are rounded down; an entry that no vector chose stays. Every round reads
    all vectors; per task, only the sums of each entry leave it. None if there are no vectors.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(size).select(vector_col).toArrow()
    if not first.num_rows:
        return None
    start = whole_parts(first.column(0).combine_chunks(), parts, None)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    shape = books.entries.shape

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(shape, dtype=np.int64), np.zeros(shape[:2], dtype=np.int64)
            for batch in blocks(batches):
                rows = whole_parts(batch.column(0), parts, shape[0] * shape[2])
                codes, _ = books.encode(rows)
                for part in range(parts):
                    np.add.at(total[part], codes[:, part], rows[:, part])
                    count[part] += np.bincount(codes[:, part], minlength=shape[1])
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, shape[2])), pa.array(np.tile(np.arange(shape[2]), len(used))),
                 pa.array(total.reshape(-1, shape[2])[used].ravel()), pa.array(np.repeat(count.ravel()[used], shape[2]))],
                names=["entry", "position", "total", "n"],
            )

        moved = (
            vectors.select(vector_col).mapInArrow(sums, "entry long, position long, total long, n long")
            .groupBy("entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        )
        entry, position, total, n = (moved.column(k).to_numpy() for k in range(4))
        entries = books.entries.copy()
        entries.reshape(-1, shape[2])[entry, position] = total // n
        books = Codebooks(entries)
    return books


def encode_vectors(vectors: DataFrame, vector_col: str, books: Codebooks) -> DataFrame:
    """``vectors`` without ``vector_col``, with ``code`` (an index per part) and ``error`` (squared distance)."""
    kept = [c for c in vectors.columns if c != vector_col]
    parts, _, width = books.entries.shape
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in vectors.dtypes if c in kept), "code array<int>", "error long"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            codes, error = books.encode(whole_parts(batch.column(vector_col), parts, parts * width))
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            code = pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), code, pa.array(error)], names=[*kept, "code", "error"])

    return vectors.mapInArrow(encode, schema)


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``, NULL a group of its own.

    Groups with a thousandth of all rows or more number a thousand at most: their totals are broadcast,
    so that none of them meets in one task. All others are joined by a shuffle.
    """
    totals = pinned(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count("*").alias("_rows")))
    count = totals.agg(F.sum("_rows")).first()[0] or 0
    large = F.col("_rows") * 1000 >= count
    same = F.col(group).eqNullSafe(F.col("_group"))
    hot = F.broadcast(totals.where(large))
    parts = [
        rows.join(hot, same),
        rows.join(hot, same, "left_anti").join(totals.where(~large), same),
    ]
    return parts[0].unionByName(parts[1]).drop("_group", "_rows")
