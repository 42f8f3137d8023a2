"""Batch maintenance of keyed tables: first-wins inserts, lookups, ids, rules, erasure.

"First" always means the smallest value of an explicit total order.  It is
found with ``min_by``, which combines map-side, so a key
that carries a large share of the requests is reduced per task before the
shuffle instead of being sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.session import shared_dir


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row of each ``key`` under ``order`` (ascending); null keys are skipped."""
    cols = df.columns
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    )
    return picked.select("_row.*")


def insert_if_absent(
    table: DataFrame, requests: DataFrame, key: str, order: list[str], request_id: str
) -> tuple[DataFrame, DataFrame]:
    """Requests whose ``key`` is absent from ``table``, the first per key winning.

    Returns ``(inserted, rejected)``; keys compare as exact values.  Requests
    with a null key are neither inserted nor rejected.
    """
    inserted = first_per_key(requests, key, order).join(table.select(key).distinct(), key, "left_anti")
    rejected = requests.filter(F.col(key).isNotNull()).join(
        inserted.select(request_id), request_id, "left_anti"
    )
    return inserted, rejected


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys`` (each row once)."""
    wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_semi")


def erase_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows whose ``key`` is among ``keys``; unknown keys are ignored."""
    doomed = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.join(doomed, key, "left_anti")


def number_in_order(df: DataFrame, order: list[Column], start: int, out: str = "id") -> DataFrame:
    """Give rows the ids ``start + 1, start + 2, ...`` following the total order ``order``.

    The sort range-partitions the rows; each partition numbers its rows
    locally, the per-partition counts (one row per partition) give the
    offsets, and no step gathers the rows into one task.  The sorted rows are
    checkpointed first so the local numbering is computed once even if tasks
    are retried.
    """
    shared_dir(df.sparkSession)
    local = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.lit(start) + F.col("_offset") + position + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_mono", "_offset")


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]], reason: str = "motivo") -> DataFrame:
    """Tag each row with the name of the first failing rule (null when all pass).

    ``rules`` are ``(name, failed)`` pairs checked in order.
    """
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return df.withColumn(reason, expr)
