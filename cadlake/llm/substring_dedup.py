"""Remove repeated passages with super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the smallest
of its word groups by hash, so equal windows have equal minimisers, and windows
that follow each other mostly share one.  Such a run travels as one packed
string, the super-k-mer, to the bucket of its minimiser.  There the strings are
sorted by position and every window is compared word by word with those before.

A string can only matter if its minimiser occurs elsewhere.  So the minimisers
travel first, without text, and only strings whose minimiser repeats follow.
Word groups that are frequent in the corpus rank last as minimisers, so a line
that a third of all documents share does not gather them in one bucket.  Each
task sends a string that it meets again only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 20
GROUP = 6  # words in a minimiser
FREQUENT = 1000  # word groups that rank last
LOCAL_BYTES = 48 << 20  # strings a task remembers to send each once
LAST = np.uint64(1 << 63)
NO_ID = (1 << 63) - 1
CELLS = 1 << 20
# place: first word, number of words and the minimiser's place in 48, 8 and 8 bits.  deal: what rows are dealt by.
PLACES = "deal long, key long, doc_id long, place long, is_shared boolean"
PIECES = "key long, doc_id long, start int, words int, at int, packed binary"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 300_000:
            self[word] = value
        return value


def _group_hashes(words: list[bytes], known: _WordHashes) -> np.ndarray:
    """Hash of every ``GROUP`` consecutive words, below 2**63."""
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - GROUP + 1, np.uint64)
    for k in range(GROUP):
        total = (total ^ one[k : len(one) - GROUP + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total & (LAST - np.uint64(1))


def frequent_groups(docs: DataFrame) -> np.ndarray:
    """Hashes of the word groups that most often occur; only those common in some task count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            words = (t.as_py().encode().split() for t in batch.column("text") if t.is_valid)
            found = [_group_hashes(w, known) for w in words if len(w) >= WINDOW]
            if found:
                value = np.concatenate(found)
                least = max(10, len(value) // 20_000)
                cell = (value & np.uint64(CELLS - 1)).astype(np.int64)
                value, number = np.unique(value[np.bincount(cell, minlength=CELLS)[cell] >= least], return_counts=True)
                often = number >= least
                yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(number[often])], names=["value", "number"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "value long, number long")
    top = counted.groupBy("value").agg(F.sum("number").alias("number")).orderBy(F.desc("number"), "value").limit(FREQUENT)
    return np.array(sorted(r["value"] for r in top.collect()), dtype=np.int64).view(np.uint64)


def _super_kmers(words: list[bytes], known: _WordHashes, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser and place of each run of windows that share one; ``frequent`` is in rising order."""
    value = _group_hashes(words, known)
    rank = value
    if len(frequent):
        nearest = frequent[np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)]
        rank = np.where(nearest == value, value | LAST, value)
    inside = WINDOW - GROUP + 1
    least = np.lib.stride_tricks.sliding_window_view(rank, inside).argmin(axis=1) + np.arange(len(words) - WINDOW + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    number = np.append(first[1:], len(least)) - first + WINDOW - 1
    return value[least[first]].view(np.int64), first << 16 | number << 8 | least[first] - first


def _place(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            ids, keys, places = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = text.as_py().encode().split() if text.is_valid else []
                if len(words) >= WINDOW:
                    key, place = _super_kmers(words, known, frequent)
                    ids.append(np.full(len(key), doc_id))
                    keys.append(key)
                    places.append(place)
            if ids:
                key, doc_id, place = (np.concatenate(c) for c in (keys, ids, places))
                _, first, own, number = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                # What repeats here is shared for certain; one row tells the other tasks, the rest go anywhere.
                deal = place * 0x9E3779B1 ^ doc_id
                deal[first] = key[first]
                columns = deal, key, doc_id, place, number[own] > 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["deal", "key", "doc_id", "place", "is_shared"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``deal``, those that a neighbour equals in it or that are known to be shared."""
    last, is_sent = None, False
    for batch in batches:
        rows = pa.Table.from_batches([batch] if last is None else [last, batch])
        deal = rows["deal"].to_numpy()
        same = deal[1:] == deal[:-1]
        keep = np.concatenate(([False], same)) | np.concatenate((same, [False])) | rows["is_shared"].to_numpy()
        if is_sent:
            keep[0] = False  # the row before this batch went out with the one before it
        yield from rows.filter(pa.array(keep)).to_batches()
        is_sent = bool(keep[-1]) or (is_sent and len(keep) == 1)
        last = batch.slice(batch.num_rows - 1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings at the given places; a string met again is sent once, its later places without text."""
    types = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()
    seen: dict[bytes, tuple[int, int, int, int, int]] = {}
    held = 0

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "doc_id", "start", "words", "at", "packed"])

    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("own")):
            words = text.as_py().encode().split() if text.is_valid else []
            for key, place in zip(*(own.values.field(k).to_pylist() for k in (0, 1))):
                start, number, at = place >> 16, place >> 8 & 255, place & 255
                packed = b" ".join(words[start : start + number])
                new, old = (key, doc_id, start, number, at), seen.get(packed)
                if old is None:
                    seen[packed] = new
                    held += len(packed) + 150
                elif old[1:3] != new[1:3]:
                    seen[packed], later = (new, old) if new[1:3] < old[1:3] else (old, new)
                    rows.append((later[1] * 31 + later[2] & NO_ID, *later[1:], None))
        if held > LOCAL_BYTES:
            rows += [(*where, packed) for packed, where in seen.items()]
            seen.clear()
            held = 0
        yield out(rows)
    yield out([(*where, packed) for packed, where in seen.items()])


def _compare(rows: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Rows of one minimiser by position: the stretches (id, from, to) whose windows began earlier."""
    whole: dict[bytes, tuple[int, int]] = {}
    distinct = []
    for row in rows:
        doc_id, start, number, _, packed = row
        first = whole.setdefault(packed, (doc_id, start))
        if first == (doc_id, start):
            distinct.append(row)
        else:
            yield doc_id, start, start + number
    if len(distinct) < 2:
        return
    split = [packed.split(b" ") for *_, packed in distinct]
    for place in range(WINDOW - GROUP + 1):  # equal windows have their minimiser at the same place
        seen: dict[bytes, tuple[int, int]] = {}
        for (doc_id, start, number, at, _), words in zip(distinct, split):
            low = at - place
            if 0 <= low <= number - WINDOW:
                here = (doc_id, start + low)
                if seen.setdefault(b" ".join(words[low : low + WINDOW]), here) != here:
                    yield doc_id, start + low, start + low + WINDOW


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "low", "high"])

    current, group = None, []
    for batch in batches:
        found = []
        for key, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "words", "at", "packed"))):
            if row[4] is None:
                found.append((row[0], row[1], row[1] + row[2]))
                continue
            if key != current:
                if len(group) > 1:
                    found += _compare(group)
                current, group = key, []
            group.append(tuple(row))
        yield out(found)
    yield out(list(_compare(group)) if len(group) > 1 else [])


def _by_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, low, high``: word ranges of ``docs`` covered by windows that also start earlier."""
    rows = _by_id(docs)
    places = rows.mapInArrow(_place(frequent_groups(docs)), PLACES).repartition("deal").sortWithinPartitions("deal").mapInArrow(_shared, PLACES)
    own = places.groupBy("doc_id").agg(F.collect_set(F.struct("key", "place")).alias("own"))
    packed = rows.join(own, "doc_id").mapInArrow(_pack, PIECES)
    return packed.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(_repeats, "doc_id long, low int, high int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text of every row of ``docs``.

    Of equal windows of 20 words the one in the smallest ``doc_id``, then the
    earliest, stays; every word of the others goes.  Kept words are joined by
    one space.  Null and empty texts have no words.  Rows that repeat an id
    count as one document, rows with a null id as the largest id.
    """
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone")):
                words = text.as_py().encode().split() if text.is_valid else []
                total.append(len(words))
                if gone.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    low, high = (gone.values.field(k).to_numpy() for k in (0, 1))
                    fits = high <= len(words)
                    np.add.at(edge, low[fits], 1)
                    np.add.at(edge, high[fits], -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            ids = [None if i == NO_ID else i for i in batch.column("doc_id").to_pylist()]
            columns = [pa.array(ids, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return _by_id(docs).join(stretches, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
