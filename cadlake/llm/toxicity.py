"""Severity of toxic texts by cumulative-link ordinal regression.

A text is the set of its word features: each word and the pieces of it four
and five letters long, so compounds and inflections of an offensive word count
too.  One weight per feature serves every severity threshold: the chance that
a text is at least as severe as grade k is sigmoid(weights - threshold k), and
the expected severity is the sum of these chances.

The model is fitted on a bounded sample of labelled documents; scoring reads
every document whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.session import staged

EDGES = ".,;:!?\"'()[]{}<>*#%&$-–—…«»¡¿|/\\"
PIECES = (4, 5)
CACHED_WORDS = 200_000
CACHED_LENGTH = 200  # longer words, such as paragraphs without spaces, are not remembered
TOXIC_FROM = 0.3  # chance of being at all severe from which a text counts as toxic


@dataclass(frozen=True)
class SeverityModel:
    """Features with their weights, and the rising thresholds between grades."""

    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade from 1 on, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def word_features(word: str) -> set[str]:
    """The word (marked by "=") and its pieces; none for punctuation."""
    word = word.lower().strip(EDGES)
    if not word:
        return set()
    marked = f"^{word}$"
    found = {marked[k : k + n] for n in PIECES for k in range(len(marked) - n + 1)}
    found.add("=" + word)
    return found


class TextFeatures:
    """Positions of the known features that a text holds; remembers words."""

    def __init__(self, known: dict[str, int]):
        self.known = known
        self.names = known.keys()
        self.words: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        found: set[int] = set()
        words = self.words
        for word in set((text or "").split()):
            own = words.get(word)
            if own is None:
                own = tuple(self.known[f] for f in word_features(word) & self.names)
                if len(word) <= CACHED_LENGTH:
                    words[word] = own
            if own:
                found.update(own)
        return sorted(found)


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` toxic and three times as many other labelled documents, chosen by hash of the id."""
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).filter("_id is not null")
    order = F.xxhash64("_id")
    chosen = labels.filter("toxic = 1").orderBy(order, "_id").limit(most).union(labels.filter("toxic = 0").orderBy(order, "_id").limit(3 * most))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return staged(rows.select("doc_id", "text", "toxic").repartition(F.col("doc_id")), "labelled")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    words: dict[str, set[str]] = {}
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            found: set[str] = set()
            for word in set((text.as_py() or "").split()):
                own = words.get(word)
                if own is None:
                    own = word_features(word)
                    if len(word) <= CACHED_LENGTH:
                        words[word] = own
                found |= own
            counts[toxic].update(found)
            if len(words) > CACHED_WORDS // 4:
                words.clear()
    names = list(counts[1])  # what no toxic text holds cannot point to one
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([counts[1][f] for f in names], pa.int64()), pa.array([counts[0][f] for f in names], pa.int64())],
        names=["feature", "toxic", "other"],
    )


def fit_thresholds(rows: list[list[int]], grade: np.ndarray, size: int, levels: int, l2: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the ordinal likelihood (full-batch Adam)."""
    where = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    which = np.fromiter((f for r in rows for f in r), np.int64, len(where))
    weights, first, gaps = np.zeros(size), np.zeros(1), np.zeros(levels - 2)
    parameters = [weights, first, gaps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        thresholds = first[0] + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        score = np.bincount(where, weights[which], len(rows))
        up = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        full = np.hstack([np.ones((len(rows), 1)), up, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        chance = np.maximum(full[at, grade] - full[at, grade + 1], 1e-12)
        slope = np.hstack([np.zeros((len(rows), 1)), up * (1 - up), np.zeros((len(rows), 1))])
        by_threshold = np.zeros((len(rows), levels + 1))
        by_threshold[at, grade] += slope[at, grade] / chance
        by_threshold[at, grade + 1] -= slope[at, grade + 1] / chance
        by_threshold = by_threshold[:, 1:levels] / len(rows)  # gradient of the loss
        by_score = -by_threshold.sum(axis=1)
        per = by_threshold.sum(axis=0)
        tail = np.cumsum(per[::-1])[::-1]
        gradients = [np.bincount(which, by_score[where], size) + l2 * weights, np.array([per.sum()]), tail[1:] * np.exp(gaps)]
        for p, g, (m, v) in zip(parameters, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return weights, first[0] + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 4000, features: int = 4000, levels: int = 3) -> SeverityModel:
    """Fit grades 0 (harmless) to ``levels`` - 1 on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  At most ``sample``
    toxic and 3 x ``sample`` other documents are used.  Toxic texts are graded
    by how many telling features they hold, in groups of equal number.  Without
    labels of both kinds every document scores as harmless.
    """
    rows = _sample(docs, labels, sample)
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return SeverityModel({}, np.zeros(0), 50.0 + np.arange(levels - 1))
    counted = rows.mapInArrow(_count_features, "feature string, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = (F.col("toxic") + 0.5) / (bad + 1) / ((F.col("other") + 0.5) / (good + 1))
    telling = counted.filter(F.col("toxic") >= max(3, math.ceil(bad / 500))).withColumn("worth", F.col("toxic") * F.log(odds))
    best = telling.filter(odds > 3).orderBy(F.desc("worth"), "feature").limit(features).collect()
    known = {r["feature"]: k for k, r in enumerate(best)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of = TextFeatures(known)
        for batch in batches:
            own = [features_of(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.int32()))], names=["toxic", "own"])

    held = rows.sort("doc_id").mapInArrow(found, "toxic int, own array<int>").collect()
    toxic = np.array([r["toxic"] for r in held])
    number = np.array([len(r["own"]) for r in held])
    cuts = np.quantile(number[toxic == 1], np.arange(1, levels - 1) / (levels - 1))
    grade = np.where(toxic == 1, 1 + (number[:, None] > cuts[None, :]).sum(axis=1), 0)
    weights, thresholds = fit_thresholds([r["own"] for r in held], grade, len(known), levels)
    return SeverityModel(known, weights, thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``toxic_chance``, ``grade`` (likeliest) and ``toxic`` per row.

    Null and empty texts hold no features and score as harmless.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of = TextFeatures(model.features)
        for batch in batches:
            score = np.array([model.weights[features_of(t.as_py())].sum() for t in batch.column(1)])
            reach = model.at_least(score)
            steps = np.hstack([np.ones((len(score), 1)), reach, np.zeros((len(score), 1))])
            grade = np.argmax(steps[:, :-1] - steps[:, 1:], axis=1).astype(np.int32)
            columns = reach.sum(axis=1), reach[:, 0], grade, reach[:, 0] > TOXIC_FROM
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["doc_id", "severity", "toxic_chance", "grade", "toxic"]
            )

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, severity double, toxic_chance double, grade int, toxic boolean")


def harmless(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with their own columns.

    The verdict travels beside each row, so no shuffle joins it back.
    """
    names = docs.columns
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of = TextFeatures(model.features)
        for batch in batches:
            score = np.array([model.weights[features_of(t.as_py())].sum() for t in batch.column(text_at)])
            yield batch.filter(pa.array(model.at_least(score)[:, 0] <= TOXIC_FROM))

    return docs.mapInArrow(run, docs.schema)
