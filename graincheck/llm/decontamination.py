"""Finds benchmark passages in training documents with a positional inverted index.

The index is split by document: each row is a segment that holds, for a few thousand
documents, every term and the sorted places where it occurs. A segment has a bounded
number of words, so no term's list outgrows a task, however frequent the term is.

A phrase is looked up from its rarest term: the term's places, less its offset in the
phrase, are the possible starts. They are intersected with the next rarest term's places in
the same way, and so on. Places that miss by a few words give proximity matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

#: Letters (A-Z lower-cased), digits and all that is not ASCII make words; other bytes part them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: A segment is closed at this many words; one longer document makes a segment alone.
SEGMENT_WORDS = 600_000
#: Phrase starts examined at once, and benchmark words sent to the tasks at once.
_STARTS_AT_ONCE = 2_000_000
QUERY_BLOCK_WORDS = 200_000

INDEX_SCHEMA = (
    "segment string, doc_ids array<long>, doc_words array<int>, "
    "terms array<binary>, term_ends array<int>, places array<int>"
)
MATCH_SCHEMA = "segment string, place int, item_id long, first int, end int, exact boolean"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional inverted index of whole texts, one row per segment.

    ``term_ends`` holds where each term's part of ``places`` ends. Places count the
    segment's words from 0, through all its documents. A NULL text has no words.
    """

    def segment(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        coded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
        terms = coded.indices.to_numpy()
        row = {
            "segment": [uuid.uuid4().hex],
            "doc_ids": [ids],
            "doc_words": [[len(words) for words in texts]],
            "terms": [coded.dictionary],
            "term_ends": [np.cumsum(np.bincount(terms, minlength=len(coded.dictionary)))],
            "places": [np.argsort(terms, kind="stable")],
        }
        kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()),
                 pa.list_(pa.int32()), pa.list_(pa.int32())]
        values = [
            pa.ListArray.from_arrays([0, len(v[0])], pa.array(v[0], kind.value_type)) if pa.types.is_list(kind)
            else pa.array(v, kind)
            for v, kind in zip(row.values(), kinds)
        ]
        return pa.RecordBatch.from_arrays(values, names=list(row))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[list[bytes]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(words_of(text.as_py() or b""))
                held += len(texts[-1])
                if held >= SEGMENT_WORDS:
                    yield segment(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield segment(ids, texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(build, INDEX_SCHEMA)


class Phrases:
    """A block of benchmark windows: term numbers by place, -1 beyond a short item's end."""

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        terms: dict[bytes, int] = {}
        owners, rows = [], []
        for item_id, words in items:
            coded = [terms.setdefault(w, len(terms)) for w in words]
            for at in range(max(1, len(coded) - width + 1)):
                window = coded[at : at + width]
                owners.append(item_id)
                rows.append(window + [-1] * (width - len(window)))
        self.terms = list(terms)
        self.items = np.array(owners, dtype=np.int64)
        self.windows = np.array(rows, dtype=np.int32).reshape(-1, width)
        self.lengths = (self.windows >= 0).sum(axis=1)


def query_blocks(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> Iterator[Phrases]:
    """The benchmark's windows in blocks of bounded size, read one partition at a time."""
    items: list[tuple[int, list[bytes]]] = []
    held = 0
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    for item_id, text in rows.where(F.col(id_col).isNotNull()).toLocalIterator():
        if words := words_of(bytes(text or b"")):
            items.append((item_id, words))
            held += len(words)
        if held >= QUERY_BLOCK_WORDS:
            yield Phrases(items, width)
            items, held = [], 0
    if items:
        yield Phrases(items, width)


def _holds(postings: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether some posting lies between ``low`` and ``high``, both included."""
    next_up = postings[np.minimum(np.searchsorted(postings, low), len(postings) - 1)]
    return (next_up >= low) & (next_up <= high)


def match_segment(row: dict[str, pa.Scalar], phrases: Phrases, slop: int) -> dict[str, np.ndarray]:
    """Matches of all windows in one segment, neighbouring windows of an item merged.

    The result has one entry per stretch: the document's ``place`` in the segment, the
    item, the stretch's first word and end within the document, and whether it is exact.
    """
    places = row["places"].values.to_numpy().astype(np.int64)
    term_ends = row["term_ends"].values.to_numpy().astype(np.int64)
    doc_ends = np.cumsum(row["doc_words"].values.to_numpy().astype(np.int64))
    term_starts, size = np.append(0, term_ends)[:-1], max(1, len(places))
    counts = np.diff(np.append(0, term_ends))
    # Sorted by term, then place: a place of a term is found by binary search.
    postings = np.repeat(np.arange(len(counts)), counts) * size + places

    number = pc.index_in(pa.array(phrases.terms, pa.binary()), value_set=row["terms"].values)
    number = np.append(number.fill_null(-1).to_numpy(), -2)  # the last one stands for padding
    terms = number[phrases.windows]
    alive = np.flatnonzero((terms != -1).all(axis=1))
    terms = terms[alive]
    frequency = np.where(terms >= 0, np.append(counts, 0)[terms], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    rarest_count = np.take_along_axis(frequency, order[:, :1], axis=1)[:, 0]

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    groups = np.cumsum(rarest_count) // _STARTS_AT_ONCE
    for group in np.unique(groups):
        window = np.flatnonzero(groups == group)
        rarest, many = order[window, 0], rarest_count[window]
        own = np.repeat(window, many)
        within = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
        start = places[np.repeat(term_starts[terms[window, rarest]], many) + within] - np.repeat(rarest, many)
        exact = np.ones(len(own), dtype=bool)
        for k in range(1, terms.shape[1]):
            offset = order[own, k]
            term = terms[own, offset]
            at, padding = start + offset, term < 0
            hit = padding | ((at >= 0) & (at < size) & _holds(postings, term * size + at, term * size + at))
            low, high = np.clip(at - slop, 0, size - 1), np.clip(at + slop, 0, size - 1)
            keep = hit | _holds(postings, term * size + low, term * size + high) if slop else hit
            own, start, exact = own[keep], start[keep], (exact & hit)[keep]
        found.append((own, start, exact))

    own, start, exact = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3
    length = phrases.lengths[alive][own]
    inside = (start >= 0) & (start + length <= len(places))
    own, start, exact, length = own[inside], start[inside], exact[inside].astype(bool), length[inside]
    doc = np.searchsorted(doc_ends, start, side="right")
    whole = start + length <= doc_ends[doc] if len(doc) else np.zeros(0, dtype=bool)
    own, start, exact, length, doc = (x[whole] for x in (own, start, exact, length, doc))
    item = phrases.items[alive][own]
    sort = np.lexsort((start, exact, item, doc))
    item, start, exact, length, doc = (x[sort] for x in (item, start, exact, length, doc))
    end = start + length
    same = (doc[1:] == doc[:-1]) & (item[1:] == item[:-1]) & (exact[1:] == exact[:-1]) & (start[1:] <= end[:-1])
    first = np.flatnonzero(np.append(True, ~same)[: len(doc)])
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    base = np.append(0, doc_ends)[doc[first]]
    return {"place": doc[first], "item_id": item[first], "first": start[first] - base, "end": end[last] - base,
            "exact": exact[first]}


def search(
    index: DataFrame, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
    width: int = 13, slop: int = 0,
) -> DataFrame:
    """Where the benchmark's windows of ``width`` words occur in the indexed documents.

    An item of fewer words is one window; an item without words or id is left out. A match
    is ``exact`` if every word stands in its place, else each word is at most ``slop``
    places off. Columns: ``segment`` and ``place`` of the document, ``item_id``, ``first``
    and ``end`` (words, end exclusive). The benchmark is the query set: it goes to the
    tasks in blocks of bounded size, and each block reads the index once.
    """
    schema = pa.schema([("segment", pa.string()), ("place", pa.int32()), ("item_id", pa.int64()),
                        ("first", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
    matches = None
    for phrases in query_blocks(benchmark, id_col, text_col, width):

        def match(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n in range(batch.num_rows):
                    row = {name: batch.column(name)[n] for name in batch.schema.names}
                    got = match_segment(row, phrases, slop)
                    segment = pa.array([row["segment"].as_py()] * len(got["place"]), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [segment, *(pa.array(got[f.name]).cast(f.type) for f in list(schema)[1:])], schema=schema
                    )

        block = index.mapInArrow(match, MATCH_SCHEMA)
        matches = block if matches is None else matches.union(block)
    return index.sparkSession.createDataFrame([], MATCH_SCHEMA) if matches is None else matches


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 13, slop: int = 0,
    min_share: float = 0.05,
) -> DataFrame:
    """How much of every document consists of benchmark passages.

    One row per document row: its id, ``n_words``, ``n_hit`` (words inside an exact
    match), ``items`` (sorted texts of the ids matched exactly), ``near_items`` (ids with
    only a proximity match) and ``contaminated``: some word is hit, and at least
    ``min_share`` of all words are. Documents without words are clean.
    """
    index = pinned(build_index(docs, id_col, text_col))
    found = search(index, benchmark, item_col, item_text_col, width, slop)
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("place", "doc"))
    # Every document brings a row without a match, so one grouping serves as the outer join.
    rows = listed.select("segment", "place", F.col("doc.doc_ids").alias("id"), F.col("doc.doc_words").alias("n_words"))
    rows = rows.unionByName(found, allowMissingColumns=True)
    stretch = F.when(F.col("exact"), F.struct("first", "end"))
    by_doc = rows.groupBy("segment", "place").agg(
        F.max("id").alias(id_col),
        F.max("n_words").cast("long").alias("n_words"),
        covered(F.array_sort(F.collect_list(stretch))).alias("n_hit"),
        F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string"))).alias("exact_items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item_id").cast("string"))).alias("other_items"),
    )
    return by_doc.select(
        id_col, "n_words", "n_hit",
        F.array_sort("exact_items").alias("items"),
        F.array_sort(F.array_except("other_items", "exact_items")).alias("near_items"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= min_share * F.col("n_words"))).alias("contaminated"),
    )


def covered(stretches: Column) -> Column:
    """Number of words inside sorted stretches ``(first, end)`` that may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(so_far: Column, stretch: Column) -> Column:
        return F.struct(
            (so_far["n"] + F.greatest(stretch["end"] - F.greatest(stretch["first"], so_far["reach"]), F.lit(0))).alias("n"),
            F.greatest(stretch["end"], so_far["reach"]).alias("reach"),
        )

    return F.aggregate(stretches, start, add, lambda done: done["n"].cast("long"))
