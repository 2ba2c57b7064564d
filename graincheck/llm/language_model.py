"""Scores texts by how well a model of the corpus predicts them.

The model is prediction by partial matching over bytes. Its trie holds, for contexts of none to
five preceding bytes, how often each byte followed in the training texts. A byte unseen in the
longest known context costs an escape to the next shorter one, where the bytes already ruled out
are excluded, and at last to equal shares. The trie is fixed after training and holds every
context of every training text. It grows with the corpus, so it is kept in parts: contexts that
end in the same two bytes are fitted together, and texts look up the cells they consist of.

Beside it stands a word model with add-one smoothing. Both are joined with the texts in Spark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

#: Marks the ends of a text; this byte never occurs in UTF-8.
_EDGE = b"\xff"
#: The longest context, in bytes.
ORDER = 5
#: A block of documents shares one list of words and of cells; it is closed at this many bytes.
BLOCK_BYTES = 32_000_000
#: About how many cells of all blocks are looked up together.
SLICE_CELLS = 2_000_000
#: Stands for the end of a text among the words; no word holds a space.
_END = b" "


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict after its context, packed into one number, and where each text starts.

    The predicted byte is the lowest. A text's end is predicted too, so each text has a cell.
    """
    edges = _EDGE * ORDER
    data = np.frombuffer(edges + edges.join([t + _EDGE for t in texts]), dtype=np.uint8)
    packed = np.zeros(len(data) - ORDER, dtype=np.int64)
    for k in range(ORDER + 1):
        packed = packed << 8 | data[k : k + len(packed)]
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(lengths) - lengths
    given = np.ones(len(packed), dtype=bool)  # the edges between two texts are not predicted
    for k in range(ORDER):
        given[starts[1:] + np.arange(len(texts) - 1) * ORDER + k] = False
    return packed[given], starts


def _runs(values: Iterable[bytes], most: int = 1_500_000) -> Iterator[list[bytes]]:
    run, held = [], 0
    for value in values:
        run.append(value)
        held += len(value)
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run


def _summed(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells in order, each with the sum of its counts."""
    distinct, place = np.unique(cells, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)


def _distinct_cells(texts: list[bytes], trains: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of all texts, and how often the training texts among them hold each."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for kind in (True, False):
        for run in _runs(t for t, trained in zip(texts, trains) if trained == kind):
            cells, counts = np.unique(_cells(run)[0], return_counts=True)
            parts.append((cells, counts * kind))
            if len(parts) == 8:
                parts = [_summed(*map(np.concatenate, zip(*parts)))]
    return _summed(*map(np.concatenate, zip(*parts)))


def context_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each byte follows each longest context in all texts: ``cell`` (packed) and ``n``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(v.as_py() or b"" for v in batch.column(0)):
                yield pa.RecordBatch.from_arrays([*map(pa.array, _distinct_cells(run, [True] * len(run)))], names=["cell", "n"])

    cells = docs.select(F.col(text_col).cast("binary")).mapInArrow(tally, "cell long, n long")
    return cells.groupBy("cell").agg(F.sum("n").alias("n"))


def _shorter(cells: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells and counts that contexts of ``order`` bytes have."""
    return _summed(cells & ((1 << 8 * (order + 1)) - 1), counts)


class PartialMatching:
    """Log10 probabilities of bytes after their contexts, from the counts of each order."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]]):
        """``orders`` holds packed cells and their counts for contexts of 0, 1, 2, ... bytes."""
        self.levels: list[tuple[np.ndarray, ...]] = []
        for cells, counts in orders:
            order = np.argsort(cells)
            cells, counts = cells[order], counts[order]
            contexts, place = np.unique(cells >> 8, return_inverse=True)
            total, distinct = np.bincount(place, weights=counts), np.bincount(place)
            excluded = np.bincount(place, weights=self._probability(cells)) if len(cells) else total
            escape = distinct / (total + distinct) / np.maximum(1 - excluded, 1e-6)
            seen = counts / (total + distinct)[place]
            self.levels.append((cells, seen.astype(np.float32), contexts, escape.astype(np.float32)))

    def _probability(self, cells: np.ndarray) -> np.ndarray:
        """Probability of each packed cell by the orders known so far."""
        found, share, left = np.empty(len(cells)), np.ones(len(cells)), np.arange(len(cells))
        for order in reversed(range(len(self.levels))):
            known, seen, contexts, escape = self.levels[order]
            if not len(known):
                continue
            wanted = cells[left] & ((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            found[left[hit]] = share[left[hit]] * seen[at[hit]]
            left, wanted = left[~hit], wanted[~hit] >> 8
            at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
            share[left] *= np.where(contexts[at] == wanted, escape[at], 1)
        found[left] = share[left] / 256
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        cells, starts = _cells(texts)
        distinct, place = np.unique(cells, return_inverse=True)
        return np.add.reduceat(np.log10(self._probability(distinct))[place], starts)


def train(docs: DataFrame, text_col: str = "text") -> PartialMatching:
    """Fit the byte model on all texts of ``docs``; a NULL text counts as empty.

    The whole model is held in memory, for scoring other texts. ``score_corpus`` needs no such room.
    """
    counted = context_counts(docs, text_col).toArrow()
    cells, counts = counted["cell"].to_numpy(), counted["n"].to_numpy()
    return PartialMatching([_shorter(cells, counts, order) for order in range(ORDER + 1)])


def log10_probability(text: Column | str, model: PartialMatching) -> Column:
    """The byte model's log10 probability of each whole text; NULL is scored as the empty text."""
    session_model = _broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [session_model.value.score(run) for run in _runs(v.as_py() or b"" for v in column.cast(pa.binary()))]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def _broadcast(model: PartialMatching):
    from pyspark import SparkContext

    return SparkContext.getOrCreate().broadcast(model)


def score_corpus(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by the byte model and by the word model, both fitted where ``trains`` holds.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; each text's
    end counts as one more token. One row per document row: the id, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (word model) and ``score`` (byte
    model), both log10 probabilities. NULL and empty texts consist of their end. A NULL in
    ``trains`` counts as true. Words are told apart by 64-bit hashes.

    Documents are handled in blocks: a block's distinct words and cells, not all their
    occurrences, are joined with those of the corpus.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text, F.coalesce(trains, F.lit(True)).alias("trains"))
    blocks = pinned(_text_blocks(rows))

    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("at", "w")).select(
        F.col("block").alias("owner"), "at", F.col("w.words").alias("word"), F.col("w.trained").alias("trained")
    )
    words = words.repartition("word")  # one shuffle serves both the counts and their way back
    corpus = F.sum("trained").over(Window.partitionBy("word"))
    known = words.withColumn("n", corpus).where("n != trained").select("owner", "at", "n", F.lit(None).cast("binary").alias("scores"))
    known = known.union(_cell_scores(blocks).select("owner", "slice", "slices", "scores"))
    sums = blocks.drop("words", "cell_counts").groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(
        _block_sums, "id long, n_tokens long, n_known long, log_counts double, score double"
    )
    counts = words.where("trained > 0").groupBy("word").agg(F.sum("trained").alias("n"))
    # Every token's probability has the same denominator, so one row of totals settles them all.
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("train_tokens"), F.count("*").alias("distinct"))
    denominator = F.log10(F.col("train_tokens") + F.col("distinct") + 1)
    return sums.crossJoin(F.broadcast(totals)).select(
        F.col("id").alias(id_col), "n_tokens", "n_known", "train_tokens",
        (F.col("log_counts") - F.col("n_tokens") * denominator).alias("base_score"), "score",
    )


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, laid out byte by byte: the high bytes hardly vary."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _coded(texts: Iterable[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words in order of appearance, the number of every token's word, and tokens per text."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    coded = [np.array([number[w] for w in (*text.lower().split(), _END)], dtype=np.int32) for text in texts]
    return list(number), np.concatenate(coded), np.array([len(tokens) for tokens in coded])


def _text_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of documents: their texts, and the distinct words and cells with their counts in training texts."""
    schema = ("block long, ids array<long>, sizes array<int>, texts binary, words array<long>, trained array<int>, "
              "n_cells long, cells binary, cell_counts binary")

    def block(number: int, ids: list, trains: list, texts: list[bytes]) -> pa.RecordBatch:
        words, tokens, lengths = _coded(texts)
        trained = np.bincount(tokens, weights=np.repeat(trains, lengths), minlength=len(words))
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)
        cells, counts = _distinct_cells(texts, trains)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number]), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary()),
                pa.array([hashes], pa.list_(pa.int64())), pa.array([trained.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([len(cells)]), pa.array([_packed(cells)], pa.binary()), pa.array([_packed(counts)], pa.binary()),
            ],
            names=["block", "ids", "sizes", "texts", "words", "trained", "n_cells", "cells", "cell_counts"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for doc_id, trains, text in zip(*(batch.column(c) for c in ("id", "trains", "text"))):
                for part, value in zip(held, (doc_id.as_py(), trains.as_py(), text.as_py().encode("utf-8"))):
                    part.append(value)
                size += len(held[2][-1])
                if size >= BLOCK_BYTES:
                    yield block(next(numbers), *held)
                    held, size = ([], [], []), 0
        if held[0]:
            yield block(next(numbers), *held)

    return rows.mapInArrow(build, schema)


def _slices(cells: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings the cells of each slice together, the slices that have any, and where all but the first start."""
    mixed = cells.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    part = (mixed % np.uint64(slices)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    present, starts = np.unique(part[order], return_index=True)
    return order, present, starts[1:]


class _Places:
    """Finds where cells stand among distinct ones, by hash: far faster than searching for each."""

    def __init__(self, cells: np.ndarray):
        self.shift = np.uint64(62 - len(cells).bit_length())
        mixed = self._mixed(cells)
        self.order = np.argsort(mixed)
        self.cells = cells[self.order]
        self.first = np.searchsorted(mixed[self.order], np.arange(1 << 64 - int(self.shift)))

    def _mixed(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def of(self, cells: np.ndarray) -> np.ndarray:
        """The place of each cell; all must be among the distinct ones."""
        at = self.first[self._mixed(cells)]
        left = np.flatnonzero(self.cells[at] != cells)
        while len(left):
            at[left] += 1
            left = left[self.cells[at[left]] != cells[left]]
        return self.order[at]


def _cell_scores(blocks: DataFrame) -> DataFrame:
    """log10 of the probability of every block's cells: ``owner`` (the block), ``slice``, how many ``slices`` there are, packed ``scores``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(batch.column("cells"), batch.column("cell_counts")):
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked(p.as_py(), np.int64)) for p in packed], names=["cell", "n"])

    cells = blocks.select("cells", "cell_counts").mapInArrow(counted, "cell long, n long")
    cells = pinned(cells.groupBy("cell").agg(F.sum("n").alias("n")))
    # Contexts of up to one byte have at most 256 * 256 cells, whatever the corpus.
    pairs = cells.where("n > 0").groupBy(F.col("cell").bitwiseAND(F.lit(0xFFFF)).alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    short = [_shorter(pairs["cell"].to_numpy(), pairs["n"].to_numpy(), order) for order in (0, 1)]
    slices = 1 + (blocks.agg(F.sum("n_cells")).first()[0] or 0) // SLICE_CELLS
    schema = "slice long, owner long, cells binary, scores binary"

    def sliced(owner: int | None, cells: np.ndarray, scores: np.ndarray | None) -> pa.RecordBatch:
        # A row per slice that has cells: with many slices never more rows than cells.
        order, present, starts = _slices(cells, slices)
        values = [None] * len(present) if scores is None else [_packed(part) for part in np.split(scores[order], starts)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(present, pa.int64()), pa.array([owner] * len(present), pa.int64()),
                pa.array([_packed(part) for part in np.split(cells[order], starts)], pa.binary()), pa.array(values, pa.binary()),
            ],
            names=["slice", "owner", "cells", "scores"],
        )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("cell").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if held:
            cells, counts = map(np.concatenate, zip(*held))
            seen = counts > 0
            longer = [_shorter(cells[seen], counts[seen], order) for order in range(2, ORDER + 1)]
            yield sliced(None, cells, np.log10(PartialMatching([*short, *longer])._probability(cells)).astype(np.float32))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, packed in zip(batch.column("block"), batch.column("cells")):
                yield sliced(owner.as_py(), _unpacked(packed.as_py(), np.int64), None)

    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        fitted = [(_unpacked(r["cells"], np.int64), _unpacked(r["scores"], np.float32)) for r in rows if r["owner"] is None]
        known, scores = map(np.concatenate, zip(*fitted))
        order = np.argsort(known)
        known, scores = known[order], scores[order]
        asked = [r for r in rows if r["owner"] is not None]
        found = [_packed(scores[np.searchsorted(known, _unpacked(r["cells"], np.int64))]) for r in asked]
        return pa.table({
            "owner": pa.array([r["owner"] for r in asked], pa.int64()),
            "slice": pa.array([r["slice"] for r in asked], pa.int64()),
            "slices": pa.array([slices] * len(asked), pa.int64()), "scores": pa.array(found, pa.binary()),
        })

    # All contexts that end in the same two bytes meet in one task, and with them all they fall back on.
    ending = F.shiftright("cell", 8).bitwiseAND(F.lit(0xFFFF))
    model = cells.repartition(ending).mapInArrow(fit, schema)
    asked = blocks.select("block", "cells").mapInArrow(ask, schema)
    return model.union(asked).groupBy("slice").applyInArrow(answer, "owner long, slice long, slices long, scores binary")


def _block_sums(block: pa.Table, known: pa.Table) -> pa.Table:
    """Each document's sums over its tokens and cells.

    ``known`` has the corpus counts of words that differ from the block's own, and the scores of its cells by
    slice (``at``, of ``n``).
    """
    row = {name: block.column(name)[0] for name in block.column_names}
    sizes = row["sizes"].values.to_numpy()
    data, ends = zstandard.decompress(row["texts"].as_py()), np.cumsum(sizes)
    texts = [data[end - size : end] for size, end in zip(sizes.tolist(), ends.tolist())]

    is_word = known["scores"].is_null().to_numpy()
    counts = row["trained"].values.to_numpy().astype(np.int64)
    counts[known["at"].to_numpy()[is_word]] = known["n"].to_numpy()[is_word].astype(np.int64)
    _, tokens, lengths = _coded(texts)
    starts = np.cumsum(lengths) - lengths

    parts = sorted((at, scores) for at, scores in zip(known["at"].to_numpy()[~is_word].tolist(), known["scores"].drop_null().to_pylist()))
    cells = _unpacked(row["cells"].as_py(), np.int64)
    cell_scores = np.empty(len(cells))
    slices = int(known["n"].to_numpy()[~is_word][0])
    cell_scores[_slices(cells, slices)[0]] = np.concatenate([_unpacked(scores, np.float32) for _, scores in parts])
    places, sums = _Places(cells), []
    for run in _runs(texts):
        own, first = _cells(run)
        sums.append(np.add.reduceat(cell_scores[places.of(own)], first))
    return pa.table({
        "id": row["ids"].values,
        "n_tokens": pa.array(lengths, pa.int64()),
        "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
        "log_counts": np.add.reduceat(np.log10(counts + 1)[tokens], starts),
        "score": np.concatenate(sums),
    })
