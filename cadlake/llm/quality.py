"""Text quality learnt from labelled documents with supervised subword embeddings.

A document is the average of learnt vectors: one for each of its words, for
every three letters of a word, and for each gap between words: the letters on
both sides of it, or that the same word follows.  All of them share a table of hashed rows.  A softmax over this
average gives the chance of each quality class.  Vectors and softmax are
trained together by stochastic gradient descent, one document at a time.

Training reads a bounded sample of labelled documents; scoring reads every
text whole.  Since the softmax sees only the average, a row of the table enters
a score by one number, so tasks carry a number per row instead of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.session import staged

ROW_BITS = 16  # of the hashed table
BATCH_WORDS = 200_000  # words scored together; a longer text is scored alone
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, which spreads numbers well
A_GAP = np.uint64(1 << 63)


@dataclass(frozen=True)
class QualityModel:
    """What each hashed row adds to the log odds of the good class, and the odds without any text."""

    weights: np.ndarray
    bias: float

    def chance(self, total: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Chance of the good class from the sum of weights and the number of features."""
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -50, 50)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * ODD
    return (x ^ (x >> np.uint64(31))) * ODD


def features(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """``(text, row)`` of every feature of texts given as lists of words, repeats included.

    A word is written as ``<word>``.  Each three letters of that are a feature,
    and so are all of them together and the gap to the next word.
    """
    words = [w for own in texts for w in own]
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes  # of each word among the pieces, of which it has one per letter
    word = np.repeat(np.arange(len(words)), sizes)
    piece = np.arange(len(word))
    at = piece + 2 * word
    pieces = _mixed(letters[at] | letters[at + 1] << np.uint64(21) | letters[at + 2] << np.uint64(42))
    whole = _mixed(np.add.reduceat(_mixed(pieces + (piece - starts[word]).astype(np.uint64)), starts))
    text = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    before = np.flatnonzero(text[1:] == text[:-1])
    ends = starts + 2 * np.arange(len(words)) + sizes
    gap = letters[ends[before]] << np.uint64(21) | letters[ends[before] + 3]
    gaps = _mixed(A_GAP | np.where(whole[before] == whole[before + 1], np.uint64(0), gap))
    rows = np.concatenate((pieces, whole, gaps)) >> np.uint64(64 - ROW_BITS)
    return np.concatenate((text[word], text, text[before])), rows.astype(np.int64)


def train(rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax to documents given as distinct table rows and their shares of all features."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / size, 1 / size, (1 << ROW_BITS, size))
    output, bias = rng.uniform(-1 / size, 1 / size, (size, 2)), np.zeros(2)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            step = rate * (1 - done / steps)
            own, share = table[rows[k]], shares[k]
            average = share @ own
            logits = average @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            table[rows[k]] = own - step * np.outer(share, output @ error)
            output -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            done += 1
    return QualityModel(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, or null).  Without
    labels of both kinds every text scores 0.5.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = staged(texts.join(F.broadcast(chosen), "doc_id").repartition(F.col("doc_id")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features([text.as_py().split()])[1], return_counts=True) for text in batch.column("text")]
            columns = (pa.array([f[part] for f in found], pa.list_(pa.int32())) for part in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *columns], names=["doc_id", "quality", "rows", "times"])

    held = rows.mapInArrow(count, "doc_id long, quality int, rows array<int>, times array<int>").toArrow().sort_by("doc_id")
    labelled = held.column("quality").to_numpy()
    if len(np.unique(labelled)) < 2:
        return QualityModel(np.zeros(1 << ROW_BITS), 0.0)
    times = [t.values.to_numpy() for t in held.column("times")]
    return train([r.values.to_numpy() for r in held.column("rows")], [t / max(t.sum(), 1) for t in times], labelled)


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a text is good, per row of ``docs``.

    Null and empty texts have no features and get the score of the bias alone;
    repeated rows are each answered; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(texts: list[list[str]]) -> np.ndarray:
            text, row = features(texts)
            return model.chance(np.bincount(text, model.weights[row], len(texts)), np.bincount(text, minlength=len(texts)))

        for batch in batches:
            scores, waiting, held = [], [], 0
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                if waiting and held + len(words) > BATCH_WORDS:
                    scores.append(scored(waiting))
                    waiting, held = [], 0
                waiting.append(words)
                held += len(words)
            scores.append(scored(waiting))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
