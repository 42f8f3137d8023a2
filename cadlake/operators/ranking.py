"""Top-k, capped slices and shares.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no global sort
runs.  Every order spelled here is total, with explicit null placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under the total order ``order``."""
    return df.orderBy(*order).limit(k)


def ascending_nulls_last(columns: list[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in columns]


def top_groups(
    grouped: DataFrame, key: str, metric: str, k: int, rank_by: str | None = None
) -> DataFrame:
    """The ``k`` groups with the largest ``rank_by`` (default ``metric``); ties to the smaller key."""
    order = [F.desc_nulls_last(rank_by or metric), F.asc_nulls_last(key)]
    return grouped.orderBy(*order).limit(k)


def with_share(top: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Each row's ``value`` as a fraction of the total over ``top``.

    Meant for a top-k result: the un-partitioned window then spans k rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return top.withColumn(out, F.col(value).cast("double") / total.cast("double"))


def capped_rows(df: DataFrame, order: list[Column], cap: int) -> DataFrame:
    """A repeatable cap: the first ``cap`` rows under a total order (all if fewer)."""
    return df.orderBy(*order).limit(cap)
