"""Exact deduplication over an extendible-hash index kept on shared files.

A text's key is a 64-bit hash of its normalised form.  The directory maps the
leading bits of a key to a bucket; a bucket that holds too many bytes is split
on its next bit, doubling the directory when it has no finer entry yet.  Each
bucket is a range of keys with one owner task.  The owner reads its texts in
key order, so texts that collide stand together: they are chained and told
apart by their bytes.  Every task first merges the copies it sees itself, so a
text held by a third of all rows reaches its owner once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.session import staged

SPACE = r"[\x20\x09-\x0D]+"
MAX_DEPTH = 18  # the directory never has more than 2**18 entries
LOCAL_BYTES = 32 << 20  # texts a task remembers while merging its own copies
ENTRY_BYTES = 256  # what a remembered text costs besides its characters
LOCAL_IDS = 10_000  # ids per row, so that a hot text's ids spread over many rows


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACE, " ")


def build_directory(cells: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> tuple[int, list[int]]:
    """Depth of the directory and the bucket of each of its 2**depth entries, in key order.

    ``cells`` has the bytes per ``max_depth``-bit key prefix.  It starts as one
    bucket at depth 0; an overfull bucket splits on its next bit, which doubles
    the directory when the bucket already has an entry of its own.
    """
    sums = [0]
    for prefix in range(1 << max_depth):
        sums.append(sums[-1] + cells.get(prefix, 0))
    depth, todo, buckets = 0, [(0, 0)], []
    while todo:
        prefix, local = todo.pop()
        first, last = (p << (max_depth - local) for p in (prefix, prefix + 1))
        if local < max_depth and sums[last] - sums[first] > capacity:
            depth = max(depth, local + 1)
            todo += [(2 * prefix + 1, local + 1), (2 * prefix, local + 1)]
        else:
            buckets.append(local)
    return depth, [number for number, local in enumerate(buckets) for _ in range(1 << (depth - local))]


def _merge_own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of this task: its first id in row order of ids, and all ids."""
    known: dict[str, list] = {}
    held = 0

    def rows() -> pa.RecordBatch:
        out = [(key, sorted(ids, key=lambda i: (i is None, i or 0)), text) for text, (key, ids) in known.items()]
        known.clear()
        keys, ids, texts = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([i[0] for i in ids], pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(texts, pa.string())],
            names=["key", "head_id", "ids", "text"],
        )

    for batch in batches:
        for doc_id, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            entry = known.get(text)
            if entry is None:
                known[text] = entry = (key, [])
                held += len(text) + ENTRY_BYTES
            entry[1].append(doc_id)
            if held > LOCAL_BYTES or len(entry[1]) >= LOCAL_IDS:
                yield rows()
                held = 0
    yield rows()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in key order: chain those with one key, compare bytes, name the id that stays."""
    current, chain = None, {}
    for batch in batches:
        keep, stays, digest = [], [], []
        for key, head_id, text in zip(batch.column("key").to_pylist(), batch.column("head_id").to_pylist(), batch.column("text")):
            data = text.as_py().encode()
            if key != current:
                current, chain = key, {}
            first = data not in chain
            if first:
                chain[data] = (head_id, hashlib.sha256(data).hexdigest())
            keep.append(chain[data][0])
            digest.append(chain[data][1])
            stays.append(first)
        yield pa.RecordBatch.from_arrays(
            [batch.column("ids"), pa.array(keep, pa.int64()), pa.array(stays, pa.bool_()), pa.array(digest, pa.string()), batch.column("key")],
            names=["ids", "keep_id", "holds_first", "text_sha256", "key"],
        )


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id``, ``text``); of each group one row stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group; a null id counts as largest), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Of rows that repeat the smallest
    id one is kept.  Null counts as the empty text, an empty table gives no rows.
    """
    text = normalised(F.col("text"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    weighed = docs.select(F.xxhash64(text).alias("key"), F.octet_length(text).alias("bytes")).distinct()
    cells = {r["cell"]: r["n"] for r in weighed.groupBy(prefix.alias("cell")).agg(F.sum("bytes").alias("n")).collect()}
    depth, buckets = build_directory(cells, bucket_bytes)
    directory = docs.sparkSession.createDataFrame(list(enumerate(buckets)), "entry long, owner int")
    entry = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    merged = keyed.mapInArrow(_merge_own_copies, "key long, head_id long, ids array<long>, text string")
    index = staged(
        merged.withColumn("entry", entry)
        .join(F.broadcast(directory), "entry")
        .repartitionById(buckets[-1] + 1, F.col("owner"))
        .sortWithinPartitions("key", F.col("head_id").asc_nulls_last())
        .mapInArrow(_chain, "ids array<long>, keep_id long, holds_first boolean, text_sha256 string, key long"),
        "text-index",
    )
    sizes = index.groupBy("key", "text_sha256").agg(F.sum(F.size("ids")).alias("group_size"))
    return (
        index.join(sizes, ["key", "text_sha256"])
        .select("keep_id", "holds_first", "text_sha256", "group_size", F.posexplode("ids").alias("at", "doc_id"))
        .select("doc_id", "keep_id", "group_size", (F.col("holds_first") & (F.col("at") == 0)).alias("kept"), "text_sha256")
    )


def deduplicated(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    row_id, digest = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), F.sha2(normalised(F.col("text")), 256).alias("_sha")
    kept = exact_duplicates(docs, **options).filter("kept").select(row_id, F.col("text_sha256").alias("_sha"))
    whole = docs.select(F.struct("*").alias("row"), row_id, digest)
    return whole.join(kept, ["_id", "_sha"], "left_semi").dropDuplicates(["_id", "_sha"]).select("row.*")
