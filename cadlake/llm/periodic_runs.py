"""Stretches of words that repeat with a fixed period, found by minimizers at several scales.

A run is a stretch whose words recur every ``period`` words at least ``REPEATS``
times, that no neighbouring word prolongs, and that has no smaller period.

At scale k every k-word shingle has a hash, and a shingle is a minimizer when
it has the smallest hash of some window of k / 2 shingles.  Inside a run of
period q, with k / 2 < q <= k, windows one period apart hold the same
shingles, so their minimizers lie q apart, and no equal shingle lies between:
one of k >= q words recurs only after whole periods.  Neighbouring minimizers
with equal hashes are therefore the seeds, which are compared word by word and
extended to both sides.  Periods up to 8 are too short for that and are found
by comparing the text with itself at each lag.

Texts of one batch are searched together, held apart by words of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6  # words of the shortest run
SHORT_PERIODS = range(1, 9)
FIRST_SCALE = 16
BATCH_WORDS = 200_000  # words searched together; a longer text is searched alone
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, which spreads numbers well


def least_length(period: int) -> int:
    return max(SHORTEST, REPEATS * period)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * ODD
    return (x ^ (x >> np.uint64(29))) * ODD


def _window(reduce, x: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over every window of ``width`` (a power of two) neighbours."""
    step = 1
    while step < width:
        x = reduce(x[:-step], x[step:])
        step *= 2
    return x


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``width``; ties all count."""
    least = _window(np.minimum, hashes, width)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(_window(np.maximum, np.concatenate((edge, least, edge)), width) == hashes)


def _agreeing(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word ``lag`` later."""
    size, seen = 64, 0
    room = len(words) - lag - at if step > 0 else at + 1
    while seen < room:
        size = min(2 * size, room - seen)
        a = at + seen if step > 0 else at - seen - size + 1
        differ = words[a : a + size] != words[a + lag : a + lag + size]
        differ = differ if step > 0 else differ[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return seen + first
        seen += size
    return seen


def _has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of at least two periods also repeats after a part of ``period``."""
    root = words[start : start + period]
    return any(period % part == 0 and np.array_equal(root, words[start + part : start + part + period]) for part in range(1, period // 2 + 1))


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a sequence of word numbers, by start, then period."""
    found = []
    for lag in SHORT_PERIODS:
        same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
        same[1:-1] = words[lag:] == words[: len(words) - lag] if len(words) > lag else 0
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
        found += [(int(s), int(n), lag) for s, n in zip(starts, lengths) if n >= least_length(lag)]
    hashes, scale = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * max(scale, FIRST_SCALE // 2) < len(words):  # every run of the next scale has more words
        hashes = _mixed(hashes[:-scale] + _mixed(hashes[scale:]))
        scale *= 2
        if scale < FIRST_SCALE:
            continue
        if len(hashes) < scale // 2:
            break
        places = minimizers(hashes, scale // 2)
        order = places[np.argsort(hashes[places], kind="stable")]
        gap = np.diff(order)
        seeds = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (gap > scale // 2) & (gap <= scale))
        done: dict[int, int] = {}  # by period, where its last run ends
        for at, lag in sorted(zip(order[seeds].tolist(), gap[seeds].tolist())):
            if at < done.get(lag, 0):
                continue
            start = at - _agreeing(words, at - 1, lag, -1)
            end = at + _agreeing(words, at, lag, 1) + lag
            done[lag] = max(end - lag, at + 1)
            if end - start >= least_length(lag):
                found.append((start, end - start, lag))
    return sorted(run for run in found if not _has_smaller_period(words, run[0], run[2]))


def _batch_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text."""
    words = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    ends = np.cumsum([len(words) for words in texts])
    numbers = np.insert(words.astype(np.int64), ends, -1 - np.arange(len(texts)))  # after each text a word of its own
    starts = np.concatenate(([0], ends[:-1] + np.arange(1, len(texts))))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs(numbers):
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[text].append((start - int(starts[text]), length, period))
    return out


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by a space, without those that repeat an earlier period of a run."""
    if not found:
        return b" ".join(words)
    gone = np.zeros(len(words), bool)
    for start, length, period in found:
        gone[start + period : start + length] = True
    return b" ".join(w for w, drop in zip(words, gone.tolist()) if not drop)


def _rows(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    found = _batch_runs(texts)
    kept = [collapsed(words, own).decode() for words, own in zip(texts, found)]
    listed = [hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in own).encode()).hexdigest() for own in found]
    longest = [min(own, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None)) for own in found]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "n_runs": pa.array([len(own) for own in found], pa.int64()),
        "start": pa.array([r[0] for r in longest], pa.int64()),
        "length": pa.array([r[1] for r in longest], pa.int64()),
        "period": pa.array([r[2] for r in longest], pa.int64()),
        "runs_sha256": pa.array(listed, pa.string()),
        "collapsed": pa.array(kept, pa.string()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_runs``, the longest run's
    ``start`` (word number from 0), ``length`` and ``period`` (of equally long
    ones the first, then the one of the shorter period), ``runs_sha256`` over
    the lines ``start,length,period`` of all runs, and ``collapsed``, the text
    with only the first period of each run.  Words are what ASCII white space
    separates.  Null and empty texts have no runs and collapse to the empty
    text; repeated rows are each answered; an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if texts and held + len(words) > BATCH_WORDS:
                    yield _rows(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
            if texts:
                yield _rows(ids, texts)

    schema = "doc_id long, n_runs long, start long, length long, period long, runs_sha256 string, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
