"""Near-duplicate detection with SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. To find fingerprints that differ
in at most ``k`` bits, the 64 bits are split into ``k + 4`` blocks: whichever bits differ,
a close pair still agrees on four whole blocks. Fingerprints are joined on every choice of
four blocks (over 40 equal bits, so that unrelated texts hardly ever meet), and each pair
is verified by its Hamming distance. Copies share one fingerprint and take part once.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

HASH_SEED = 42
SHARED_BLOCKS = 4
_HASHES_AT_ONCE = 100_000


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of one text: a bit is 1 if set in over half of its shingles' hashes.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. Shingles
    are ``width`` consecutive words joined by a space, repeats included; a shorter text
    is one shingle. A text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    starts, lasts = [0, *ends[:-1]], ends[min(width, len(words)) - 1 :]
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(lasts), _HASHES_AT_ONCE):
        some = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array(
            [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[some], lasts[some])], dtype="<u8"
        )
        total += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(lasts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """SimHash fingerprint (``long``) of a text column; a NULL text has no words."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([simhash(v.as_py() or b"", width) for v in column.cast(pa.binary())], pa.int64())

    return fingerprints(text)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of four of the ``max_bits + 4`` blocks, as signed 64-bit integers."""
    count = max_bits + SHARED_BLOCKS
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint in column ``fingerprint``.
    """
    keys = F.array(
        *(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
          for n, m in enumerate(block_masks(max_bits)))
    )
    blocks = prints.select("fingerprint", F.inline(keys))
    a, b = blocks.withColumnRenamed("fingerprint", "a"), blocks.withColumnRenamed("fingerprint", "b")
    return (
        a.join(b, ["choice", "bits"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def connected(pairs: DataFrame) -> DataFrame:
    """Group linked nodes: ``node`` and ``label``, the smallest node it can reach.

    Every round a node takes the smallest label among its neighbours and then that
    label's own label, so that long chains shorten quickly. Labels only fall; the
    work is done once their sum stands still. All rounds run as joins.
    """
    links = pinned(pairs.union(pairs.select("b", "a")).toDF("node", "near"))
    labels = pinned(links.groupBy("node").agg(F.least("node", F.min("near")).alias("label")))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        offers = links.join(labels.withColumnRenamed("node", "near"), "near").select("node", "label")
        lowest = offers.union(labels).groupBy("node").agg(F.min("label").alias("label"))
        heads = labels.select(F.col("node").alias("label"), F.col("label").alias("head"))
        labels = pinned(lowest.join(heads, "label").select("node", F.col("head").alias("label")))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (``long``) and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest id reachable over links, the document's own included. Texts without words
    (NULL, empty, white space) share fingerprint zero and link like any other. Rows with a
    NULL id are returned and link others, but never name a group unless it has no other id.
    """
    docs = pinned(docs.select(F.col(id_col), fingerprint(F.col(text_col), width).alias("fingerprint")))
    prints = pinned(docs.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    labels = connected(close_pairs(prints, max_bits))
    linked = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("label", "fingerprint").alias("label"), "least"
    )
    groups = linked.groupBy("label").agg(F.min("least").alias("component_id"))
    named = linked.join(groups, "label").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
