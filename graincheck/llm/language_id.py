"""Identifies the language of texts by weighing several kinds of evidence.

By Bayes' rule the evidence adds up in logarithms: how likely the text's letter triples are
in each language, the language its markup declares, its address suffix, and how often its host
publishes in that language. A host's shares are smoothed towards those of its domain, these towards the
domain above, and at last towards the whole corpus, so a host with few documents says little. All
tables are learnt from the corpus by grouped counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned
from graincheck.operators.repair import join_children

#: The answer for texts that fit no language of the corpus.
UNKNOWN = "und"
#: Letter triples are counted in this many cells, by hash.
_CELLS = 1 << 16
#: A text speaks with the weight of at most this many triples: neighbouring triples repeat each other.
TEXT_WEIGHT = 60
#: How often a declaration or an address suffix is right, and documents a host needs to outweigh the corpus.
TRUST_MARKUP, TRUST_SUFFIX, HOST_PRIOR = 0.9, 0.6, 20
#: Address suffixes that point to a language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en"}


def _cells(text: bytes) -> np.ndarray:
    """Hash cells of a text's byte triples, A-Z lower-cased; none for texts of under three bytes."""
    b = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    return ((b[:-2] * 40503 + b[1:-1] * 2729 + b[2:] * 157) & (_CELLS - 1)).astype(np.int64)


def language_profiles(docs: DataFrame, declared_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Log shares of each triple cell by declared language, from all texts that declare one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = _cells(text.as_py() or b"")
                np.add.at(totals.setdefault(language, np.zeros(_CELLS, dtype=np.int64)), cells, 1)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                names=["language", "cell", "n"],
            )

    rows = docs.where(F.col(declared_col).isNotNull()).select(declared_col, F.col(text_col).cast("binary"))
    cells = rows.mapInArrow(count, "language string, cell int, n long").groupBy("language", "cell").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for language, part in cells.toArrow().to_pandas().groupby("language"):  # 2^16 rows a language at most
        counts = np.full(_CELLS, 0.5)
        counts[part["cell"]] += part["n"]
        profiles[str(language)] = np.log(counts / counts.sum())
    return dict(sorted(profiles.items()))


def text_evidence(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """Log likelihood of each whole text per language, then of no known language (all triples alike)."""
    table = np.column_stack([*profiles.values(), np.full(_CELLS, -np.log(_CELLS))]).astype(np.float32)

    @F.arrow_udf("array<double>")
    def weigh(column: pa.Array) -> pa.Array:
        found = []
        for value in column.cast(pa.binary()):
            cells = _cells(value.as_py() or b"")
            log = table[cells].sum(axis=0, dtype=np.float64)
            found.append(log * min(1.0, TEXT_WEIGHT / max(1, len(cells))))
        return pa.array(found, pa.list_(pa.float64()))

    return weigh(text)


def host_priors(shares: DataFrame, names: list[str], base: list[float]) -> DataFrame:
    """Log prior of each language per ``host``, smoothed level by level.

    ``shares`` counts documents (``n``) by ``host`` and ``text_language``. The whole corpus (``base``) is the
    prior of a host's last label, that of ``org`` the prior of ``example.org``, and so on down to
    the host itself: each level counts as much as its documents allow against ``HOST_PRIOR``.
    """
    hosts = shares.groupBy("host").agg(*(F.sum(F.when(F.col("text_language") == name, F.col("n")).otherwise(0)).alias(f"n{k}")
                                         for k, name in enumerate(names)))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    levels = hosts.select("*", F.posexplode(domains).alias("depth", "domain"))
    counts = levels.groupBy("domain").agg(F.array(*(F.sum(f"n{k}").cast("double") for k in range(len(names)))).alias("counts"))
    # Very many hosts can share a domain such as "com".
    chains = join_children(counts, levels, "domain", ["host", "depth"], split_hot_keys="auto").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("depth", "counts"))).alias("levels"))

    def smoothed(prior: Column, level: Column) -> Column:
        total = F.aggregate(level["counts"], F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(prior, level["counts"], lambda share, n: (n + HOST_PRIOR * share) / (total + HOST_PRIOR))

    start = F.array(*(F.lit(float(b)) for b in base))
    return chains.select("host", F.transform(F.aggregate("levels", start, smoothed), lambda p: F.log(p)).alias("prior"))


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
    declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
) -> DataFrame:
    """The most probable language of every text, one row per document row.

    ``declared``, ``suffix`` and ``host`` are further evidence where the table has it; NULL
    says nothing. Returns the id, ``language`` (``und`` if the text fits none),
    ``probability`` and ``text_language`` (by the text alone). NULL texts and texts without
    three bytes are decided by the other evidence, and are ``und`` if there is none.
    """
    names = [*profiles, UNKNOWN]
    missing = F.lit(None).cast("string")
    rows = pinned(docs.select(
        F.col(id_col), text_evidence(text_col, profiles).alias("evidence"),
        (missing if declared is None else F.lower(declared)).alias("declared"),
        (missing if suffix is None else F.lower(suffix)).alias("suffix"),
        (missing if host is None else host).alias("host"),
    ))
    by_text = rows.withColumn("text_language", _best(F.col("evidence"), names))
    told = by_text.where(F.array_min("evidence") < F.array_max("evidence"))  # texts that say something at all
    shares = told.groupBy("host", "text_language").agg(F.count("*").alias("n"))
    everywhere = {r["text_language"]: r["n"] for r in shares.groupBy("text_language").agg(F.sum("n").alias("n")).collect()}
    total = sum(everywhere.values()) + len(names)
    base = [(everywhere.get(name, 0) + 1) / total for name in names]
    of_host = host_priors(shares.where(F.col("host").isNotNull()), names, base)

    def says(column: str, name: str, trust: float) -> Column:
        """Evidence of a declared language; one outside the corpus's languages says nothing."""
        wrong = (1 - trust) / max(1, len(profiles) - 1)
        known = F.coalesce(F.col(column).isin([*profiles]), F.lit(False))
        return F.when(known, F.log(F.when(F.col(column) == name, F.lit(trust)).otherwise(F.lit(wrong)))).otherwise(0.0)

    prior = F.coalesce("prior", F.array(*(F.lit(float(np.log(b))) for b in base)))
    fused = by_text.join(of_host, "host", "left").withColumn("fused", F.array(*(
        F.col("evidence")[k] + prior[k] + says("declared", name, TRUST_MARKUP) + says("suffix", name, TRUST_SUFFIX)
        for k, name in enumerate(names)
    )))
    most = F.array_max("fused")
    mass = F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - most))
    return fused.select(id_col, _best(F.col("fused"), names).alias("language"), (1 / mass).alias("probability"), "text_language")


def _best(evidence: Column, names: list[str]) -> Column:
    """The name with the most evidence; ``und`` if nothing tells the languages apart."""
    place = F.array_position(evidence, F.array_max(evidence)).cast("int")
    return F.when(F.array_min(evidence) == F.array_max(evidence), F.lit(UNKNOWN)).otherwise(
        F.element_at(F.array(*map(F.lit, names)), place)
    )
