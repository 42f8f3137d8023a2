"""Hard negatives: vectors of another label that score just below an anchor's positives.

All vectors are written once as Parquet, sorted along a Hilbert curve, so that
vectors which lie close stand in the same block (a Parquet row group).  The
smallest and largest value of every dimension, which Parquet keeps per block,
form a box around the block's vectors.  Interval arithmetic over the box gives
the lowest and highest score an anchor can reach there, and a task reads only
the blocks whose range meets a score window that is still open.

A window is a range of scores with room for a few best rows.  The first search
has one window per anchor, over its own label, and finds the positives.  The
second has one window per positive, over the other labels.  Tasks take a group
of anchors and one file of vectors each; what they find is merged per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.operators.keyed import number_in_order
from cadlake.session import staged
from cadlake.sources.files import file_system

SCALE = 256
LARGEST = 1 << 20  # scaled components beyond it count as it, so scores stay exact in doubles
CURVE_DIMENSIONS, CURVE_BITS = 9, 7
BLOCK_ROWS = 2048
FILE_ROWS = 1 << 21
GROUP_ROWS = 256  # anchors searched together
TASKS = 4096
EVERY_SCORE = 1 << 60
SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def curve_position(levels: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with one row each and coordinates below 2**bits."""
    axes = levels.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:  # undo the turns of the cube that the bits so far chose
            inside = (axis >> bit) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, swap)
            if axis is not axes[0]:
                axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    place = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def _on_the_curve(rows: DataFrame, size: int) -> Column:
    """Curve position over the dimensions that vary most."""
    spread = rows.agg(*[f(F.col(f"d{k}")).alias(f"{n}{k}") for k in range(size) for n, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    chosen = sorted(range(size), key=lambda k: (-spread[f"sd{k}"], k))[:CURVE_DIMENSIONS]
    middle, top = 1 << (CURVE_BITS - 1), (1 << CURVE_BITS) - 1

    @F.pandas_udf("long")
    def position(levels):
        return levels.iloc[:, 0] * 0 + curve_position(levels.to_numpy())

    levels = [middle + F.floor((F.col(f"d{k}") - spread[f"mean{k}"]) * (middle / 3 / (spread[f"sd{k}"] or 1))) for k in chosen]
    return position(F.struct(*[F.least(F.greatest(v, F.lit(0)), F.lit(top)).alias(f"v{n}") for n, v in enumerate(levels)]))


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    return np.column_stack([table.column(f"d{k}").to_numpy().astype(np.float64) for k in range(size)])


def _best(window: np.ndarray, score: np.ndarray, row_id: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` highest scores of each window, ties by smaller id; exact repeats count once."""
    order = np.lexsort((row_id, -score, window))
    window, score, row_id = window[order], score[order], row_id[order]
    new = np.ones(len(window), bool)
    new[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])
    window, score, row_id = window[new], score[new], row_id[new]
    first = np.searchsorted(window, window)
    top = np.arange(len(window)) - first < keep
    return window[top], score[top], row_id[top]


def search_file(anchors: pa.Table, file: pq.ParquetFile, size: int, same_label: bool, keep: int) -> tuple[list[np.ndarray], int]:
    """Best rows of one file for every window of a group of anchors, and how many blocks were read.

    ``anchors`` has ``low`` and ``high``, the score windows of each row.  The
    result is anchor row, window number, row id and score.
    """
    vectors, ids, labels = _matrix(anchors, size), anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    slots = max((len(w) for w in anchors.column("low").to_pylist()), default=0)
    low, high = (np.array([w + [shut] * (slots - len(w)) for w in anchors.column(c).to_pylist()]).reshape(-1, slots) for c, shut in (("low", EVERY_SCORE), ("high", -EVERY_SCORE)))
    blocks = [file.metadata.row_group(b) for b in range(file.metadata.num_row_groups)]
    at = {file.schema_arrow.names[c]: c for c in range(len(file.schema_arrow.names))}
    stats = [[block.column(at[f"d{k}"]).statistics for k in range(size)] for block in blocks]
    least, most = (np.array([[getattr(s, end) for s in own] for own in stats], np.float64).reshape(-1, size).T for end in ("min", "max"))
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    floor, ceiling = up @ least + down @ most, up @ most + down @ least  # lowest and highest score by anchor and block
    held = [np.empty(0, np.int64)] * 3
    read = 0
    for block in np.argsort(-ceiling.max(axis=0, initial=-EVERY_SCORE), kind="stable").tolist():
        open_here = (low <= high) & (ceiling[:, block, None] >= low) & (floor[:, block, None] <= high)
        who = np.flatnonzero(open_here.any(axis=1))
        if not len(who):
            continue
        read += 1
        rows = file.read_row_group(block)
        row_ids = rows.column("vec_id").to_numpy()
        score = (vectors[who] @ _matrix(rows, size).T).astype(np.int64)
        fits = (score >= low[who].min(axis=1)[:, None]) & (score <= high[who].max(axis=1)[:, None])
        fits &= (labels[who][:, None] == rows.column("label").to_numpy()[None, :]) == same_label
        fits &= ids[who][:, None] != row_ids[None, :]
        anchor, row = np.nonzero(fits)
        reached, anchor = score[anchor, row], who[anchor]
        for slot in range(slots):
            inside = np.flatnonzero((reached >= low[anchor, slot]) & (reached <= high[anchor, slot]))
            new = anchor[inside] * slots + slot, reached[inside], row_ids[row[inside]]
            held = [np.concatenate(pair) for pair in zip(held, new)]
        held = list(_best(*held, keep))
        window, first, number = np.unique(held[0], return_index=True, return_counts=True)
        full = number == keep
        low[window[full] // slots, window[full] % slots] = held[1][first[full] + keep - 1]
    return [held[0] // max(slots, 1), held[0] % max(slots, 1), held[2], held[1]], read


def _search(anchors: DataFrame, vectors: DataFrame, size: int, same_label: bool, keep: int) -> DataFrame:
    """``vec_id, slot, found_id, score, rank``: the best rows of every window of ``anchors``, a written table."""
    anchor_files, files = anchors.inputFiles(), vectors.inputFiles()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = [file_system(path) for path in anchor_files]
        stored = pads.dataset([path for _, path in paths], filesystem=paths[0][0], format="parquet")
        for batch in batches:
            for group, path in zip(*(batch.column(c).to_pylist() for c in ("part", "path"))):
                own = stored.to_table(filter=pads.field("part") == group)
                store, local = file_system(path)
                with store.open_input_file(local) as opened:
                    (anchor, slot, found, score), _ = search_file(own, pq.ParquetFile(opened), size, same_label, keep)
                columns = own.column("vec_id").to_numpy()[anchor], slot, found, score
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["vec_id", "slot", "found_id", "score"])

    groups = anchors.select("part").distinct()
    tasks = min(TASKS, max(1, groups.count() * len(files)))
    work = groups.select("part", F.explode(F.array(*map(F.lit, files))).alias("path")).repartition(tasks)
    found = work.mapInArrow(run, "vec_id long, slot long, found_id long, score long").distinct()
    best = Window.partitionBy("vec_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)


def _grouped(anchors: DataFrame) -> DataFrame:
    """Write anchors in curve order, numbered in groups that one task searches together."""
    numbered = number_in_order(anchors, [F.asc("place"), F.asc("vec_id")], -1, "part")
    grouped = numbered.withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
    return staged(grouped.repartitionByRange("part").sortWithinPartitions("part"), "anchors", **{"parquet.block.row.count.limit": GROUP_ROWS})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and positive, the ``negatives`` best rows of other labels within a score window.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; rows for
    which ``is_anchor`` holds are anchors.  Components become whole numbers,
    floor(256 * x), and scores are inner products.  An anchor's positives are
    the ``positives`` highest-scoring other rows of its label.  A negative's
    score lies between the two percentages of ``window`` of the positive's
    score; below 0 there is no such score.  Ties go to the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id, label, vector or component, or one
    that is not finite, take no part; shorter vectors count as ending in
    zeros.  Exact repeats of a row count once; if an anchor's id has several
    vectors, the first in order is the anchor.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(usable)
    count, size = given.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count or not size:
        return spark.createDataFrame([], SCHEMA)
    scaled = [F.floor(F.coalesce(F.get("embedding", F.lit(k)), F.lit(0)).cast("double") * SCALE) for k in range(size)]
    held = [F.least(F.greatest(v, F.lit(-LARGEST)), F.lit(LARGEST)).cast("int").alias(f"d{k}") for k, v in enumerate(scaled)]
    rows = given.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), *held)
    placed = rows.withColumn("place", _on_the_curve(rows, size))
    files = math.ceil(count / FILE_ROWS)
    ordered = placed.repartitionByRange(files, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    stored = staged(ordered, "vectors", **{"parquet.block.row.count.limit": BLOCK_ROWS})

    names = ["place", "label", *[f"d{k}" for k in range(size)]]
    anchors = stored.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct(*names)).alias("row")).select("vec_id", "row.*")
    ends = [F.array(F.lit(end).cast("long")).alias(c) for c, end in (("low", -EVERY_SCORE), ("high", EVERY_SCORE))]
    found = staged(_search(_grouped(anchors.select("*", *ends)), stored, size, True, positives), "positives")

    least, most = window
    score = F.col("score")
    windows = found.filter(score >= 0).groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives"))
    low = F.transform("positives", lambda p: F.ceil(p["score"] * least / 100))
    high = F.transform("positives", lambda p: F.floor(p["score"] * most / 100))
    second = _grouped(anchors.join(windows, "vec_id").withColumns({"low": low, "high": high}))
    near = _search(second, stored, size, False, negatives)
    return near.join(second.select("vec_id", "positives"), "vec_id").select(
        F.col("vec_id").alias("anchor_id"),
        F.get("positives", F.col("slot").cast("int"))["found_id"].alias("positive_id"),
        F.col("rank").cast("int"),
        F.col("found_id").alias("negative_id"),
        F.get("positives", F.col("slot").cast("int"))["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
