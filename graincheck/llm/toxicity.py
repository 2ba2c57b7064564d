"""Toxicity categories predicted one after another by a chain of linear models.

Each category has a logistic model over the words and word stems that tell toxic texts apart. Later models
also see the earlier categories' probabilities, so that, say, an insult raises the odds of the
overall verdict. While training, those probabilities come from models that did not see the text
(out-of-fold), as they will for new texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned

_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 3, 8
_FOLDS = 3
#: Strength of the pull of weights towards zero.
_RIDGE = 0.1
#: Newton steps of a fit, and passes over the labelled texts for each.
_NEWTON_STEPS, _GRADIENT_STEPS = 12, 12


def features_of(text: str) -> set[str]:
    """A text's distinct words, and as ``stem-`` the beginnings that they continue.

    Stems let a model recognise an inflected or compound word it has never seen.
    """
    words = set(_WORD.findall(text.lower()))
    return words | {word[:n] + "-" for word in words for n in range(_SHORTEST, min(len(word), _LONGEST + 1))}


@dataclass
class ToxicityChain:
    """Categories in order; ``weights[k]`` has a bias, one weight per word and one per earlier category."""

    categories: list[str]
    words: list[str]
    weights: list[np.ndarray]

    def __post_init__(self):
        self.number = {w: 1 + n for n, w in enumerate(self.words)}

    def probabilities(self, text: str) -> list[float]:
        """Probability of each category for one text."""
        present = [0, *(self.number[w] for w in features_of(text) & self.number.keys())]
        found: list[float] = []
        for weights in self.weights:
            earlier = weights[1 + len(self.words) :]
            found.append(float(_sigmoid(weights[present].sum() + earlier @ np.array(found)[: len(earlier)])))
        return found


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class Features:
    """A sparse table of texts: a bias, the numbers (from 1) of the words in each text, and dense columns after them."""

    words: np.ndarray
    texts: np.ndarray
    n_words: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each text's sum of weights."""
        sums = np.bincount(self.texts, weights=weights[self.words], minlength=len(self.dense))
        return weights[0] + sums + self.dense @ weights[1 + self.n_words :]

    def sums(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """Each feature's sum of the texts' values, times the feature to a power."""
        found = np.bincount(self.words, weights=values[self.texts], minlength=1 + self.n_words)
        found[0] = values.sum()
        return np.concatenate([found, values @ self.dense**power])


def fit_logistic(features: Features, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, in a bounded number of passes over the texts.

    Newton's method from zero, with conjugate gradients for each step. A step is halved until it
    lowers the loss, so the weights cannot run off.
    """
    ridge = np.full(1 + features.n_words + features.dense.shape[1], _RIDGE)
    ridge[0] = 1e-6
    weights = np.zeros(len(ridge))

    def loss(scores: np.ndarray, weights: np.ndarray) -> float:
        return (np.logaddexp(0, scores) - labels * scores).sum() + (ridge * weights**2).sum() / 2

    scores = features.times(weights)
    now = loss(scores, weights)
    for _ in range(_NEWTON_STEPS):
        p = _sigmoid(scores)
        bend = p * (1 - p)
        left = -(features.sums(p - labels) + ridge * weights)
        scale = features.sums(bend, 2) + ridge
        step, way = np.zeros(len(ridge)), left / scale
        size = first = left @ way
        for _ in range(_GRADIENT_STEPS):
            if size <= 1e-3 * first:
                break
            bent = features.sums(bend * features.times(way)) + ridge * way
            length = size / (way @ bent)
            step += length * way
            left = left - length * bent
            size, before = left @ (left / scale), size
            way = left / scale + size / before * way
        change, part = features.times(step), 1.0
        while part > 1e-4 and loss(scores + part * change, weights + part * step) >= now:
            part /= 2
        if part <= 1e-4:
            break
        weights, scores = weights + part * step, scores + part * change
        before, now = now, loss(scores, weights)
        if before - now < 1e-6 * before:
            break
    return weights


def _fit(rows: DataFrame, label: str, earlier: list[str], masks: np.ndarray) -> list[np.ndarray]:
    """Weights of one model of ``label`` per row of ``masks``: a bias, one per word, one per earlier column.

    The first model learns from all rows, the others from all but one fold each. A mask tells which words
    a model may use; the weights of others are 0. The models are fitted side by side, each in a task.
    """
    n_words = masks.shape[1]

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        model, table = key[0].as_py(), table.sort_by("id")
        words = table["words"].combine_chunks()
        numbers = words.flatten().to_numpy()
        texts = np.repeat(np.arange(len(table)), words.value_lengths().to_numpy())
        used = masks[model][numbers]
        dense = np.column_stack([np.zeros((len(table), 0)), *(table[c].to_numpy() for c in earlier)])
        features = Features(1 + numbers[used].astype(np.int64), texts[used], n_words, dense)
        weights = fit_logistic(features, table[label].to_numpy().astype(float))
        return pa.table({"model": pa.array([model], pa.int32()), "weights": [weights]})

    models = F.array(F.lit(0), *(F.when(F.col("fold") != n - 1, n) for n in range(1, len(masks))))
    shared = rows.withColumn("model", F.explode(F.array_compact(models)))
    weights = [np.zeros(1 + n_words + len(earlier)) for _ in masks]
    for row in shared.groupBy("model").applyInArrow(fit, "model int, weights array<double>").collect():
        weights[row["model"]] = np.array(row["weights"])
    return weights


def _predicted(weights: np.ndarray, earlier: list[str]) -> Column:
    """Probabilities of labelled rows, which carry their words' numbers and the earlier columns."""
    n_words = len(weights) - 1 - len(earlier)

    @F.arrow_udf("double")
    def predict(words: pa.Array, *given: pa.Array) -> pa.Array:
        sums = [weights[1:][v.values.to_numpy()].sum() for v in words]
        sums = weights[0] + np.array(sums) + sum(w * g.to_numpy() for w, g in zip(weights[1 + n_words :], given))
        return pa.array(_sigmoid(sums), pa.float64())

    return predict("words", *earlier)


def telling_words(rows: DataFrame, marks: list[str], min_evidence: float) -> tuple[list[str], np.ndarray]:
    """Words found in five texts or more that are clearly more frequent where a mark is set.

    Returns them with a mask per model: the first is of all rows, the others are judged
    without one ``fold`` each, so that a model never owes a word to labels that it is tested on.
    """
    folds = range(_FOLDS)
    columns = ["n", *marks]
    whole = rows.withColumn("n", F.lit(1))
    sums = [F.coalesce(F.sum(F.when(F.col("fold") == f, F.col(c))), F.lit(0)).alias(f"{c}_{f}") for f in folds for c in columns]
    totals = whole.agg(*sums).first()
    counted = whole.select(F.explode("words").alias("word"), "fold", *columns).groupBy("word").agg(*sums)

    def stands_out(used: list[int]) -> Column:
        n = sum(F.col(f"n_{f}") for f in used)
        size = sum(totals[f"n_{f}"] for f in used)
        found = F.lit(False)
        for mark in marks:
            rate = sum(totals[f"{mark}_{f}"] for f in used) / max(size, 1)
            if 0 < rate < 1:
                hits = sum(F.col(f"{mark}_{f}") for f in used)
                found |= hits - n * rate >= min_evidence * F.sqrt(n * rate * (1 - rate))
        return found & (n >= 5)

    tests = F.array(stands_out([*folds]), *(stands_out([f for f in folds if f != left_out]) for left_out in folds))
    chosen = counted.select("word", tests.alias("models")).where(F.exists("models", lambda m: m)).orderBy("word").toArrow()
    masks = np.array(chosen["models"].to_pylist(), dtype=bool).reshape(-1, 1 + _FOLDS).T
    return chosen["word"].to_pylist(), masks


def train(
    docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = 20_000, min_evidence: float = 4.0,
) -> ToxicityChain:
    """Fit a chain on labelled texts.

    ``labels`` has one row per labelled document; ``categories`` maps names, in chain order, to
    boolean columns over ``labels`` and the text of ``docs``. At most ``max_rows`` labelled documents are used, picked by a
    hash of their id. The models read all words found in at least five texts whose rate in a
    category's texts exceeds the rate elsewhere by ``min_evidence`` standard errors. Rows with a
    NULL label count as not toxic; without labelled rows every probability is one half.
    """
    names = list(categories)
    marks = [f"label{k}" for k in range(len(names))]
    picked = labels.drop(text_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)

    @F.arrow_udf("array<string>")
    def split(column: pa.Array) -> pa.Array:
        return pa.array([sorted(features_of(v.as_py() or "")) for v in column], pa.list_(pa.string()))

    # At most max_rows slim rows, so every task can hold them.
    texts = docs.select(id_col, text_col).join(F.broadcast(picked), id_col).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        *(F.coalesce(c, F.lit(False)).cast("int").alias(m) for m, c in zip(marks, categories.values())),
    )
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(_FOLDS)).cast("int")
    rows = texts.select("id", fold.alias("fold"), split("text").alias("words"), *marks).cache()
    words, masks = telling_words(rows, marks, min_evidence)
    number = {w: n for n, w in enumerate(words)}

    @F.arrow_udf("array<int>")
    def numbered(column: pa.Array) -> pa.Array:
        return pa.array([sorted(number[w] for w in v.as_py() if w in number) for v in column], pa.list_(pa.int32()))

    sample = pinned(rows.select("id", "fold", numbered("words").alias("words"), *marks))
    rows.unpersist()

    weights: list[np.ndarray] = []
    earlier: list[str] = []
    for k, mark in enumerate(marks):
        last = k + 1 == len(marks)
        whole, *unseen = _fit(sample, mark, earlier, masks[:1] if last else masks)
        weights.append(whole)
        if not last:
            # Later models learn from predictions for texts that the predicting model has not seen.
            held_out = F.lit(0.5)
            for fold, model in enumerate(unseen):
                held_out = F.when(F.col("fold") == fold, _predicted(model, earlier)).otherwise(held_out)
            earlier.append(f"earlier{k}")
            sample = pinned(sample.withColumn(earlier[-1], held_out))
    return ToxicityChain(names, words, weights)


def category_probabilities(text: Column | str, chain: ToxicityChain) -> Column:
    """A struct with each category's probability for whole texts; a NULL text has no words."""
    kind = ",".join(f"`{name}`:double" for name in chain.categories)

    @F.arrow_udf(f"struct<{kind}>")
    def predict(column: pa.Array) -> pa.Array:
        found = np.array([chain.probabilities(v.as_py() or "") for v in column]).reshape(-1, len(chain.categories))
        return pa.StructArray.from_arrays([pa.array(part) for part in found.T], names=chain.categories)

    return predict(text)
