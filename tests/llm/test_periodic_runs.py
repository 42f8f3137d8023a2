"""Runs of repeated words against their definition, on small texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from cadlake.llm import periodic_runs


def _runs_by_definition(words):
    """Every maximal stretch of each lag, unless a smaller lag explains it too."""
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            length = end - at + lag
            stretch = words[at : end + lag]
            if end > at and length >= max(6, 4 * lag) and not any(stretch[p:] == stretch[:-p] for p in range(1, lag)):
                found.append((at, length, lag))
            at = end + 1
    return sorted(found)


def _with_runs(rng, size, letters):
    """Words in which stretches of random periods, some nested, were repeated."""
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randrange(5)):
        start, period = rng.randrange(size), rng.randrange(1, size // 4 + 2)
        for at in range(start + period, min(size, start + int(period * rng.uniform(3, 7)))):
            words[at] = words[at - period]
    return words


@pytest.mark.parametrize("letters", [2, 5, 10_000])
def test_all_runs_are_found(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = _with_runs(rng, rng.randrange(1, 400), letters)
        assert periodic_runs.runs(np.array(words, np.int64)) == _runs_by_definition(words)


def test_minimizers_of_every_window():
    rng = np.random.default_rng(3)
    hashes = rng.integers(1, 40, 300).astype(np.uint64)
    want = {a + k for a in range(300 - 7) for k in range(8) if hashes[a + k] == hashes[a : a + 8].min()}
    assert set(periodic_runs.minimizers(hashes, 8).tolist()) == want


def test_texts_are_answered_row_by_row(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{w}" for w in _with_runs(rng, rng.randrange(1, 300), 50)) for _ in range(60)]
    texts += [None, "", " \n ", "one", "so " * 6, "so " * 5, "a\tb\n" * 4000, texts[0]]
    rows = [(k // 2 if k < 4 else k, t, k) for k, t in enumerate(texts)] + [(None, "x y " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = sorted(periodic_runs.periodic_runs(docs).collect(), key=str)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = _runs_by_definition(words) if len(words) < 5000 else [(0, len(words), 2)]
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        listed = hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        want.append((doc_id, len(runs), *longest, listed, " ".join(w for at, w in enumerate(words) if at not in gone)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
