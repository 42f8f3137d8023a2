"""SimHash near-duplicates by anchor-point covering.

Two 64-bit fingerprints that differ in at most d bits differ in at most one bit
of some block when the bits are cut into d // 2 + 1 blocks, or of some r blocks
together when they are cut into r + d - 1.  More blocks together make more
anchors, so r rises with the corpus and the fingerprints of one anchor stay few.
Within such a part the anchors are the words of a perfect Hamming code, joined
with the bits beside it, so every fingerprint lies within one bit of its own anchor.  It is also
copied to each anchor that a fingerprint one bit away could have as its own.
Fingerprints closer than the limit therefore meet at an anchor, where their
whole distance is taken.  An anchor reports a spanning forest of its links,
not all pairs, and the links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.operators.components import connected_components
from cadlake.session import staged

SEED = 42
NO_ID = (1 << 63) - 1
PART_BITS = 48  # an anchor's key holds its value below this bit and the number of its part above
AT_HOME = 1000  # fingerprints that may have one anchor as their own, on average
MOST_JOINED = 3


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats counted; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        total += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * total > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and its ``bits`` (the fingerprint as a signed 64-bit number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _parts(max_distance: int, joined: int) -> list[list[tuple[int, int]]]:
    """The parts of a fingerprint that anchors cover: (lowest bit, width) of the ``joined`` blocks of each."""
    number = max_distance // 2 + 1 if joined == 1 else joined + max_distance - 1
    edges = [64 * k // number for k in range(number + 1)]
    return list(combinations([(a, b - a) for a, b in zip(edges, edges[1:])], joined))


def blocks_to_join(fingerprints: int, max_distance: int) -> int:
    """How many blocks a part needs so that about ``AT_HOME`` of so many fingerprints share an anchor."""
    for joined in range(1, MOST_JOINED if max_distance > 1 else 1):
        width = min(sum(w for _, w in part) for part in _parts(max_distance, joined))
        if fingerprints <= AT_HOME << (width - 4):  # the code's words are a sixteenth of all values
            return joined
    return MOST_JOINED if max_distance > 1 else 1


def anchors(bits: np.ndarray, max_distance: int, joined: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For unsigned fingerprints: (row, anchor, is it the row's own anchor) of every copy."""
    rows, keys, own = [], [], []
    every = np.arange(len(bits))

    def add(which: np.ndarray, key: np.ndarray, number: int, is_own: bool) -> None:
        rows.append(which)
        keys.append(key | np.uint64(number << PART_BITS))
        own.append(np.full(len(which), is_own))

    for number, blocks in enumerate(_parts(max_distance, joined)):
        part, width = np.zeros(len(bits), np.uint64), 0
        for low, size in blocks:
            part |= ((bits >> np.uint64(low)) & np.uint64((1 << size) - 1)) << np.uint64(width)
            width += size
        length = 15 if width >= 15 else 7
        syndrome = np.zeros(len(bits), np.int64)
        for place in range(1, length + 1):
            syndrome ^= np.where((part >> np.uint64(place - 1)) & np.uint64(1), place, 0)
        flip = np.concatenate(([0], 1 << np.arange(length))).astype(np.uint64)  # by place; place 0 flips nothing
        nearest = part ^ flip[syndrome]
        add(every, nearest, number, True)
        for other in range(length, width):
            add(every, nearest ^ np.uint64(1 << other), number, False)
        for place in range(1, length + 1):
            pair = syndrome ^ place
            which = np.flatnonzero((syndrome > 0) & (place < pair))
            add(which, part[which] ^ flip[place] ^ flip[pair[which]], number, False)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


def _forest(bits: np.ndarray, own: np.ndarray, limit: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (position, positions) that connect what is connected at one anchor.

    Only pairs with a fingerprint at home here are compared, and nothing is
    compared again once it is linked, so large groups of copies cost little.
    """
    home, guest = np.flatnonzero(own), np.flatnonzero(~own)
    while len(home):
        todo, home = [(int(home[0]), True)], home[1:]
        while todo:
            at, lives_here = todo.pop()
            near = np.bitwise_count(bits[home] ^ bits[at]) <= limit
            if near.any():
                yield at, home[near]
                todo += [(int(k), True) for k in home[near]]
                home = home[~near]
            if lives_here and len(guest):
                near = np.bitwise_count(bits[guest] ^ bits[at]) <= limit
                if near.any():
                    yield at, guest[near]
                    todo += [(int(k), False) for k in guest[near]]
                    guest = guest[~near]


def links(distinct: DataFrame, max_distance: int, joined: int = 1) -> DataFrame:
    """Edges ``u, v`` between the ids of distinct fingerprints (``id``, ``bits``) within ``max_distance`` bits.

    They connect what is connected, whatever ``joined`` is; it sets how finely anchors divide the fingerprints.
    """

    def copy_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "bits"))
            row, key, own = anchors(bits.view(np.uint64), max_distance, joined)
            for at in range(0, len(row), 1 << 16):
                part = slice(at, at + (1 << 16))
                columns = key[part].view(np.int64), ids[row[part]], bits[row[part]], own[part]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "id", "bits", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "id", "bits", "own")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            last = int(np.searchsorted(held[0], held[0][-1]))
            if last:
                yield _edges([c[:last] for c in held], max_distance)
                held = [c[last:] for c in held]
        if held is not None:
            yield _edges(held, max_distance)

    placed = distinct.mapInArrow(copy_to_anchors, "anchor long, id long, bits long, own boolean")
    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "u long, v long")


def _edges(columns: list[np.ndarray], limit: int) -> pa.RecordBatch:
    anchor, ids, bits, own = columns
    bits = bits.view(np.uint64)  # of a signed number numpy would count the bits of its magnitude
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    ends = np.append(starts[1:], len(anchor))
    lives = np.add.reduceat(own.astype(np.int64), starts)
    u, v = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in np.flatnonzero((lives > 0) & (ends - starts > 1)):
        part = slice(starts[k], ends[k])
        here = ids[part]
        for at, near in _forest(bits[part], own[part], limit):
            u.append(np.full(len(near), here[at]))
            v.append(here[near])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], names=["u", "v"])


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and link like any other; rows with a null id
    count as the largest id; an empty table gives no rows.
    """
    known = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(known.groupBy("bits").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("id")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_distance, blocks_to_join(distinct.count(), max_distance)))
    labelled = distinct.join(roots, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return known.join(labelled, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.nullif("component_id", F.lit(NO_ID)).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with their own columns."""
    groups = near_duplicates(docs, **options)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id")).distinct()
    whole = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"))
    return whole.join(kept, "_id", "left_semi").select("row.*")
