"""Mix sources to target weights with balanced (cube method) sampling.

Every document of a source has the same expected number of copies.  Its whole
part is taken as it is; the fraction is an inclusion probability.  The cube
method moves the probabilities of a few documents at a time along directions
that change neither the expected number of documents nor the expected number
of words, until each reaches 0 or 1.  Blocks of one source are worked on in
parallel and leave two undecided documents each; those form the next, much
smaller round.  The last few of a source are landed where its words come
closest to the target.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.session import staged

WORD = r"[^\x20\x09-\x0D]+"
EPS = 1e-9
UNIT_SCHEMA = "doc_id long, row long, size long, source_no int, chance double, taken long, undecided boolean"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target above ``most`` times its size, the excess reshared by weight."""
    target = np.zeros(len(sizes))
    cap = most * np.asarray(sizes, dtype=float)
    weight, is_open, left = np.asarray(weights, dtype=float), np.ones(len(sizes), bool), float(total)
    while is_open.any():
        share = np.where(is_open, left * weight / weight[is_open].sum(), 0)
        over = is_open & (share > cap)
        if not over.any():
            target[is_open] = share[is_open]
            break
        target[over] = cap[over]
        left -= cap[over].sum()
        is_open &= ~over
    return target.tolist()


def fly(size: list[int], chance: list[float], rng: random.Random) -> list[float]:
    """Flight phase: all but at most two chances become 0 or 1; both totals stay as they were."""
    at, waiting, done = [], iter(range(len(size))), list(chance)
    while True:
        for k in waiting:
            if EPS < done[k] < 1 - EPS:
                at.append(k)
                if len(at) == 3:
                    break
        if len(at) < 3:
            return done
        a, b, c = at
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1, -1, 0)
        up = min(((1 - done[k]) if s > 0 else done[k]) / abs(s) for k, s in zip(at, step) if s)
        down = min((done[k] if s > 0 else (1 - done[k])) / abs(s) for k, s in zip(at, step) if s)
        move = up if rng.random() * (up + down) < down else -down
        for k, s in zip(at, step):
            done[k] = min(max(done[k] + move * s, 0.0), 1.0)
        at = [k for k in at if EPS < done[k] < 1 - EPS]


def land(size: list[int], chance: list[float]) -> list[float]:
    """Round the last chances so that the words taken come closest to those expected."""
    open_ = [k for k, p in enumerate(chance) if EPS < p < 1 - EPS]
    best = min(
        itertools.product((0, 1), repeat=len(open_)),
        key=lambda pick: abs(sum((chance[k] - x) * size[k] for k, x in zip(open_, pick))),
    )
    done = [float(round(p)) for p in chance]
    for k, x in zip(open_, best):
        done[k] = float(x)
    return done


def _fly_block(seed: int, last: bool):
    def run(block: pa.Table) -> pa.Table:
        ids, rows, sizes = (block[c].to_pylist() for c in ("doc_id", "row", "size"))
        order = sorted(range(len(ids)), key=lambda k: (-sizes[k], ids[k] is None, ids[k] or 0, rows[k]))
        block = block.take(order)
        size, chance = block["size"].to_pylist(), block["chance"].to_pylist()
        rng = random.Random(f"{seed}/{block['source_no'][0]}/{block['block'][0]}")
        done = fly(size, chance, rng)
        if last:
            done = land(size, done)
        undecided = [EPS < p < 1 - EPS for p in done]
        taken = [0 if u else round(p) for p, u in zip(done, undecided)]
        return block.select(["doc_id", "row", "size", "source_no"]).append_column("chance", pa.array(done, pa.float64())).append_column(
            "taken", pa.array(taken, pa.int64())
        ).append_column("undecided", pa.array(undecided, pa.bool_()))

    return run


def draw(units: DataFrame, seed: int = 0, block: int = 4096) -> DataFrame:
    """Decide every unit (``doc_id, row, size, source_no, chance``): ``taken`` 0 or 1, totals per source balanced."""
    decided = []
    rest = units
    while True:
        most = rest.groupBy("source_no").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // block)
        key = F.pmod(F.xxhash64("doc_id", "row"), F.lit(max(blocks, 1)))
        round_ = staged(
            rest.select("doc_id", "row", "size", "source_no", "chance", key.alias("block"))
            .groupBy("source_no", "block")
            .applyInArrow(_fly_block(seed, blocks <= 1), UNIT_SCHEMA),
            "flight",
        )
        decided.append(round_.filter(~F.col("undecided")))
        if blocks <= 1:
            break
        rest = round_.filter("undecided")
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "row", "size", "source_no", "taken")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document (``doc_id``, ``text``, ``source``).

    ``weights`` go to the sources in code-point order, repeating, null last.
    Returns ``doc_id``, ``row`` (tells rows with equal ids apart), ``size`` in
    words, ``source_size``, ``target`` of its source and ``copies``.  The
    number of sources is taken to fit the driver; documents never go there.
    An empty text counts no words, an empty table gives no rows, reruns agree.
    """
    spark = docs.sparkSession
    sized = staged(
        docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), word_count(F.col("text")).alias("size"), F.col("source").cast("string")
        ),
        "sizes",
    )
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sources]
    own = [weights[k % len(weights)] for k in range(len(sources))]
    targets = source_targets(sizes, own, share * sum(sizes), most)
    rows = [(r["source"], k, r["n"], float(t), t / r["n"] if r["n"] else 0.0) for k, (r, t) in enumerate(zip(sources, targets))]
    plan = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double, rate double")
    plan = plan.withColumn("whole", F.floor(F.col("rate") + EPS)).withColumn("chance", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    units = sized.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    drawn = draw(units.select("doc_id", "row", "size", "source_no", "chance"), seed)
    return drawn.join(F.broadcast(plan), "source_no").select(
        "doc_id", "row", "size", "source_size", "target", (F.col("whole") + F.col("taken")).cast("long").alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns.

    Rows equal in id and text are taken equally often, rounded up.
    """
    copies = mix_sources(docs, **options).groupBy("doc_id", "row").agg(F.ceil(F.avg("copies")).cast("int").alias("copies")).filter("copies > 0")
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_row"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_row") == F.col("row"))
    taken = whole.join(copies, same).select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("document.*")
