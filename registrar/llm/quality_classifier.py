"""A learned quality score: naive Bayes features under a linear support-vector model.

A text is the set of its n-grams. Each n-gram's indicator is scaled by the log
of how much likelier it is in good texts than in poor ones, and a linear model
with hinge loss is fitted on the scaled indicators by dual coordinate descent.
A logistic curve, fitted on texts the model has not seen, turns its margins
into probabilities.

N-grams are taken over words, and over the outlines of up to three adjacent
words: letter case, the marks around the letters, and whether a word repeats
the one before it. Outlines carry over to words never seen in training.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.inputs import id_remainder, read

BITS = 18
ALWAYS = 0
MEMO_WORDS = 150_000
_ECHO = np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def outline(word: str) -> str:
    """Letter case and surrounding marks, for example ``Aa,`` or ``AA!!``."""
    letters = "".join(filter(str.isalnum, word))
    case = (
        "0" if letters.isdigit()
        else "AA" if letters.isupper() and len(letters) > 1
        else "Aa" if letters.istitle()
        else "a" if letters.islower()
        else "aA" if letters
        else ""
    )
    marks = "".join(c for c in word if not c.isalnum())
    return case + marks[:4]


class WordCodes(dict):
    """A word's hash in the upper and its outline's hash in the lower 32 bits."""

    def __missing__(self, word: str) -> int:
        own = xxhash.xxh32_intdigest(word.lower())
        code = own << 32 | xxhash.xxh32_intdigest(outline(word), seed=1)
        if len(self) < MEMO_WORDS:
            self[word] = code
        return code


@functools.lru_cache(maxsize=1)
def _codes() -> WordCodes:
    return WordCodes()


def features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text, in order; a null text is empty."""
    words = text.split() if text else []
    codes = np.fromiter(map(_codes().__getitem__, words), np.uint64, len(words))
    own, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    shape[1:][own[1:] == own[:-1]] = _ECHO
    grams = [own * _MIX, (shape + np.uint64(1 << 33)) * _MIX]
    for step in (1, 2):
        grams.append(((grams[-1][:-1] >> np.uint64(7)) ^ shape[step:]) * _MIX)
    numbers = np.concatenate([g >> np.uint64(64 - BITS) for g in grams]).astype(np.int32)
    return np.union1d(numbers, [ALWAYS]).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """A weight per feature, and the curve from margins to probabilities."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        margin = float(self.weights[features(text)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def class_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good texts over its share among poor ones."""
    counts = np.ones((2, 1 << BITS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def descend(
    rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, passes: int
) -> np.ndarray:
    """Weights of the hinge-loss model on scaled indicators, by dual coordinate descent."""
    weights, signs = np.zeros(len(scale)), np.where(good, 1.0, -1.0)
    duals = np.zeros(len(rows))
    norms = np.array([np.square(scale[row]).sum() for row in rows]) + 1e-12
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row, scaled = rows[i], scale[rows[i]]
            slope = signs[i] * (weights[row] @ scaled) - 1
            new = min(max(duals[i] - slope / norms[i], 0.0), cost)
            if new != duals[i]:
                weights[row] += (new - duals[i]) * signs[i] * scaled
                duals[i] = new
    return weights * scale


def logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest curve from margins to the share of good texts."""
    # Smoothed targets keep the curve finite when the classes separate.
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    spread = margins.std() + 1e-9
    x = np.stack([margins / spread, np.ones(len(margins))])
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        found += np.clip(step, -2, 2)
    return float(found[0] / spread), float(found[1])


def fit(
    rows: list[np.ndarray], good: np.ndarray, cost: float = 0.1, passes: int = 8, folds: int = 4
) -> Model:
    """A model of ``good``, its curve fitted on margins from models that left the text out.

    With fewer texts of one of the classes than ``folds`` the score is the
    share of good texts.
    """
    good = np.asarray(good, dtype=bool)
    if min(good.sum(), (~good).sum()) < folds:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BITS, np.float32), 0.0, float(np.log(share / (1 - share))))

    def weigh(chosen: np.ndarray) -> np.ndarray:
        own = [rows[i] for i in chosen]
        return descend(own, good[chosen], class_ratios(own, good[chosen]), cost, passes)

    # Folds in turns within each class, so every fold holds texts of both.
    fold = np.empty(len(rows), dtype=int)
    for label in (True, False):
        fold[good == label] = np.arange((good == label).sum()) % folds
    margins = np.empty(len(rows))
    for left_out in range(folds):
        weights = weigh(np.flatnonzero(fold != left_out))
        for i in np.flatnonzero(fold == left_out):
            margins[i] = weights[rows[i]].sum()
    return Model(weigh(np.arange(len(rows))).astype(np.float32), *logistic(margins, good))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Model:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for poor; rows
    without a label or without a document have no effect. The bound on the
    sample also bounds what is sent to the executors and to the driver.
    """
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.record_batch([batch["doc_id"], batch["quality"], found], schema=ROWS)

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("quality").cast("long"), "text")
        .mapInArrow(extract, "doc_id long, quality long, features array<int>")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    found = [np.asarray(row.values) for row in rows["features"]]
    order = np.random.default_rng(1).permutation(len(found))
    good = rows["quality"].to_numpy() == 1
    return fit([found[i] for i in order], good[order])


ROWS = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int64()), ("features", pa.list_(pa.int32()))]
)


def quality_score(spark: SparkSession, text: Column, model: Model) -> Column:
    """The probability that ``text`` is good, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score(text)


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels a model may learn from: four of five ids, by their crc32."""
    return labels.where(id_remainder("doc_id", 5) != 0)


def keep_predicted(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` scored at least ``threshold``, with all their columns.

    Null and empty texts are scored too, and repeated rows share a score.
    """
    model = train(docs, learning_labels(labels))
    return docs.where(quality_score(docs.sparkSession, docs["text"], model) >= threshold)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether the score accepts it.

    Labels of documents marked ``held_out`` are never learned from, so they
    tell how well the score does.
    """
    docs = read(spark, data_dir, "documents")
    model = train(docs, learning_labels(read(spark, data_dir, "labels")))
    scored = docs.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        quality_score(spark, docs["text"], model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
