"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds one measure of a text. ``measures`` computes them all with built-in
functions; ``verdict`` turns a table of rules into a single boolean expression. Nothing is
shuffled, joined or handed to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was as with be by are this from an at or "
    "de la le les et des en un une du que est pour dans qui par au pas sur "
    "der die und das ist von zu den mit sich des auf für im dem nicht ein eine "
    "el los las y se del por con no una su para es al lo como más"
).split()
SYMBOLS = "[#*$%&|<>]"
#: Words that count as repeated lie in a window of this many words found twice or more.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` lies outside ``low`` to ``high``; texts under ``min_words`` are exempt."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: Figures of running prose in the four languages leave these bounds ample room.
RULES = (
    Rule("n_words", low=20),
    Rule("repeat_ratio", high=0.30),
    Rule("mean_word_length", low=2, high=15),
    Rule("symbol_ratio", high=0.10),
    Rule("dup_line_ratio", high=0.50),
    Rule("upper_ratio", high=0.60),
    Rule("stop_word_ratio", low=0.02, min_words=50),
)


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``quality`` with the counts and ratios of each whole text.

    Words are runs of characters other than ASCII white space. Counts: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in 8-word windows that occur
    twice or more, told apart by 64-bit hashes). Ratios are per word, but for ``dup_line_ratio``
    (per line) and ``upper_ratio`` (per character). A NULL or empty text has zero of everything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
    # Each step is a column of its own, so that later steps read it instead of computing it again.
    staged = docs.withColumns({"_words": words, "_lines": lines}).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    size = F.size("_words")
    windows = F.when(
        size >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), size - WINDOW),
            lambda at: F.xxhash64(*(F.get("_hashes", at + k) for k in range(WINDOW))),
        ),
    )
    staged = staged.withColumn("_windows", windows)
    some_repeat = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ranked = F.when(some_repeat, F.sort_array(F.transform("_windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at")))))
    staged = staged.withColumn("_ranked", ranked)

    def found_again(window: Column, at: Column) -> Column:
        beside = F.coalesce(F.get("_ranked", at - 1)["hash"] == window["hash"], F.lit(False))
        return beside | F.coalesce(F.get("_ranked", at + 1)["hash"] == window["hash"], F.lit(False))

    repeated = F.sort_array(F.transform(F.filter("_ranked", found_again), lambda w: w["at"]))
    staged = staged.withColumn("_repeated", repeated)
    # A window adds its words up to the next repeated window's start.
    added = F.transform("_repeated", lambda at, k: F.least(F.coalesce(F.get("_repeated", k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    n_repeat = F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0))

    joined = F.array_join("_words", "")
    counts = {
        "n_words": size,
        "word_chars": F.length(joined),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": n_repeat,
        "n_lines": F.size("_lines"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
    }
    staged = staged.withColumn("_counts", F.struct(*(c.cast("long").alias(n) for n, c in counts.items())))
    of = {n: F.col(f"_counts.{n}") for n in counts}
    ratios = {
        "mean_word_length": of["word_chars"] / F.greatest(of["n_words"], F.lit(1)),
        "symbol_ratio": of["n_symbols"] / F.greatest(of["word_chars"], F.lit(1)),
        "dup_line_ratio": of["n_dup_lines"] / F.greatest(of["n_lines"], F.lit(1)),
        "upper_ratio": of["n_upper"] / F.greatest(of["word_chars"], F.lit(1)),
        "stop_word_ratio": of["n_stop_words"] / F.greatest(of["n_words"], F.lit(1)),
        "repeat_ratio": of["n_repeat_words"] / F.greatest(of["n_words"], F.lit(1)),
    }
    quality = F.struct(*(c.alias(n) for n, c in {**of, **ratios}.items()))
    return staged.select(*(F.col(f"`{name}`") for name in docs.columns if name != "quality"), quality.alias("quality"))


def verdict(rules: tuple[Rule, ...] = RULES, quality: str = "quality") -> Column:
    """Whether a text passes every rule of the table, as one expression over its measures."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(f"{quality}.{rule.measure}")
        within = F.lit(True)
        if rule.low is not None:
            within &= value >= rule.low
        if rule.high is not None:
            within &= value <= rule.high
        passed &= within | (F.col(f"{quality}.n_words") < rule.min_words)
    return passed
