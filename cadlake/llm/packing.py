"""Pack tokenised documents into sequences of a fixed capacity, best fit first.

Lengths are whole numbers up to the capacity, so the packing problem is a
histogram with at most ``capacity`` entries however large the corpus is.  The
histogram is packed on the driver with a linear grouping scheme: large lengths
are rounded up within groups of equal cardinality, a linear program finds how
often each combination of those few sizes is used, the actual lengths take the
rounded places, and everything left is placed best fit, longest first.  Few and
many groups are tried, and best fit alone; the plan with fewest sequences stays.
It is a list of runs ("pieces 400 to 900 of length 731 go to sequences 120
to 620 at offset 1290"), which the tasks look up by length and rank.
"""

from __future__ import annotations

import bisect
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.session import staged

END_OF_DOCUMENT = 0
CACHED_WORDS = 400_000
CACHED_CHARS = 64
# In a byte-level vocabulary printable bytes stand for themselves, the others for the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(256, 324)))
PIECE_FIELDS = [
    ("doc_id", pa.int64()),
    ("piece", pa.int32()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("part", pa.int32()),
    ("nth", pa.int64()),
]
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class WordEncoder:
    """Token ids of whole texts by a lower-casing, word-wise byte-pair tokenizer.

    Its tokens never span a space, so words are encoded one by one and
    remembered.  Words of common Latin characters are split into letter runs,
    digits and signs here and go straight to the byte-pair model; all others,
    and those that may hold a special token, take the tokenizer's full path.
    Once the memory is full, words that come later are encoded each time.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    PLAIN = re.compile("[!-~\u00a1-\u017f]+")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SIGNS))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            if len(self.parts) < CACHED_WORDS and len(part) <= CACHED_CHARS:
                self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if "<|" not in word and self.PLAIN.fullmatch(word):
            return b"".join([self._part(p) for p in self.PARTS.findall(word.lower())])
        return np.asarray(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, out = self.words, []
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(known) < CACHED_WORDS and len(word) <= CACHED_CHARS:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python process, so later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise every ``text`` and cut what is longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length``
    in the document's ids (its closing id 0 included), ``ids_crc32``, and with
    ``keep_ids`` the ``ids`` themselves (little-endian unsigned 32-bit).
    ``part`` and ``nth`` number the pieces of one length within one task.
    A null text is an empty one: a single piece holding the closing id.
    """
    fields = PIECE_FIELDS + ([("ids", pa.binary())] if keep_ids else [])
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length])
                    rows.append(row + (own,) if keep_ids else row)
                    seen[length] += 1
            columns = list(zip(*rows)) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=schema)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, PIECE_SCHEMA + (", ids binary" if keep_ids else ""))


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes that fits into ``capacity`` and is worth most."""
    most = capacity // int(sizes.min())
    value = np.zeros(capacity + 1)
    picks = []
    for _ in range(most):
        better, pick = value.copy(), np.full(capacity + 1, -1)
        for k, size in enumerate(sizes):
            tried = value[: capacity + 1 - size] + worth[k]
            gain = tried > better[size:] + 1e-12
            better[size:][gain] = tried[gain]
            pick[size:][gain] = k
        value = better
        picks.append(pick)
    chosen, room = np.zeros(len(sizes)), int(np.argmax(value))
    for pick in reversed(picks):
        if pick[room] >= 0:
            chosen[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return float(chosen @ worth), chosen


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 400) -> list[tuple[int, np.ndarray]]:
    """How many sequences use each combination of ``sizes``: column generation, rounded down."""
    basis = np.diag((capacity // sizes).astype(float))
    amount = demand / np.diag(basis)
    for _ in range(steps):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _best_configuration(sizes, worth, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.full(len(sizes), np.inf)
        np.divide(amount, change, out=ratio, where=change > 1e-9)
        leaves = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[leaves] * change, 0)
        amount[leaves] = ratio[leaves]
        basis[:, leaves] = column
    return [(int(a + 1e-6), basis[:, k].astype(int)) for k, a in enumerate(amount) if int(a + 1e-6)]


class _Plan:
    """Sequences filled in runs: alike sequences are one entry, whatever their number."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next_rank = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, number, first sequence, offset
        self.free: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number)
        self.rooms: list[int] = []

    def _offer(self, room: int, first: int, number: int) -> None:
        if room and number:
            if room not in self.free:
                self.free[room] = []
                bisect.insort(self.rooms, room)
            self.free[room].append((first, number))

    def _put(self, length: int, number: int, first: int, offset: int) -> None:
        self.runs.append((length, self.next_rank[length], number, first, offset))
        self.next_rank[length] += number
        self.left[length] -= number

    def open(self, number: int) -> int:
        first = self.sequences
        self.sequences += number
        return first

    def fill_configuration(self, number: int, slots: list[list[int]]) -> None:
        """Open ``number`` sequences; each slot takes one length of its group, longest first."""
        alike = [(self.open(number), number, 0)]
        for lengths in slots:
            after = []
            for first, count, used in alike:
                for length in lengths:
                    take = min(count, self.left[length])
                    if take:
                        self._put(length, take, first, used)
                        after.append((first, take, used + length))
                        first, count = first + take, count - take
                if count:
                    after.append((first, count, used))
            alike = after
        for first, count, used in alike:
            self._offer(self.capacity - used, first, count)

    def best_fit(self) -> None:
        """Place all that is left, longest first, where the least room remains."""
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                at = bisect.bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    number = -(-self.left[length] // (self.capacity // length))
                    self._offer(self.capacity, self.open(number), number)
                    continue
                room = self.rooms[at]
                first, number = self.free[room].pop()
                if not self.free[room]:
                    del self.free[room]
                    self.rooms.pop(at)
                take = min(number, self.left[length])
                self._put(length, take, first, self.capacity - room)
                self._offer(room - length, first, take)
                self._offer(room, first + take, number - take)


def _grouped_plan(counts: dict[int, int], capacity: int, groups: int, large: float = 1 / 3) -> _Plan:
    """Place every piece; lengths above ``large`` of a sequence go in so many groups, none for 0."""
    plan = _Plan({n: c for n, c in counts.items() if c}, capacity)
    big = [n for n in sorted(plan.left, reverse=True) if capacity * large < n < capacity]
    total = sum(plan.left[n] for n in big)
    if total and groups:
        share, members, filled = total / groups, [[]], 0
        for n in big:
            if members[-1] and filled >= share * len(members):
                members.append([])
            members[-1].append(n)
            filled += plan.left[n]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(plan.left[n] for n in m) for m in members], dtype=float)
        for number, column in configurations(sizes, demand, capacity):
            plan.fill_configuration(number, [members[g] for g in np.flatnonzero(column) for _ in range(column[g])])
    plan.best_fit()
    return plan


def pack_histogram(counts: dict[int, int], capacity: int, groups: tuple[int, ...] = (4, 16, 64, 0)) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, number, first sequence, offset) that place every piece once."""
    return min((_grouped_plan(counts, capacity, g) for g in groups), key=lambda plan: plan.sequences).runs


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    ``pieces`` should be a written table: it is read for the histogram and
    again for the placing.  No piece is cut, dropped or moved apart.
    """
    per_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    per_task = staged(per_task, "piece-counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(pack_histogram(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    width = 1 << 48
    starts = runs[:, 0] * width + runs[:, 1]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = runs[np.searchsorted(starts, length * width + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
                names=[*kept, "sequence_id", "offset"],
            )

    types = dict(pieces.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in kept] + ["sequence_id long", "offset long"])
    return ranked.select(*kept, "rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with its place.  Only documents longer than
    ``capacity`` are cut.  Rows with equal ids are packed as separate rows, a
    null id stays null, an empty table gives no rows, other columns are ignored.
    """
    return place_pieces(staged(token_pieces(docs, tokenizer_file, capacity, keep_ids), "pieces"), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (binary, as in ``keep_ids``) and their documents in order."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return placed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id",
        F.aggregate("inside", F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"),
        F.col("inside.doc_id").alias("doc_ids"),
    )
