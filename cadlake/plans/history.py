"""The history of every company over the monthly snapshots.

A version is a stretch of consecutive snapshots in which the company has the
same name, legal form and capital.  It is valid from the date of its first
snapshot (``valido_desde``) up to, not including, ``valido_ate``, the date of the
first snapshot without it; that is null while the version is current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.layouts import MONEY
from cadlake.plans.profiles import COMPANY_STATE, KEY, latest_companies
from cadlake.sinks import tables as table_sink

HISTORY_TABLE = "historico_empresas"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("valido_desde", T.DateType()),
        T.StructField("valido_ate", T.DateType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("natureza_juridica", T.IntegerType()),
        T.StructField("capital_social", MONEY),
    ]
)


def with_snapshot(history: DataFrame, states: DataFrame, day: dt.date) -> DataFrame:
    """``history`` continued by the snapshot of ``day``, which holds one row of ``states`` per company.

    ``day`` must not be before the last snapshot.  What an earlier run for the
    same day wrote is undone first, so a snapshot can be applied again, corrected or not.
    """
    today = F.lit(day)
    before = history.filter(F.col("valido_desde") < today).withColumn("valido_ate", F.nullif("valido_ate", today))
    ended = before.filter("valido_ate IS NOT NULL")
    known = before.filter("valido_ate IS NULL").select(KEY, F.struct(*history.columns).alias("known"))
    found = F.struct(KEY, today.alias("valido_desde"), F.lit(None).cast("date").alias("valido_ate"), *COMPANY_STATE)
    pairs = known.join(states.select(KEY, found.alias("found")), KEY, "full")
    same = F.col("known").isNotNull() & F.col("found").isNotNull()
    for field in COMPANY_STATE:
        same &= F.col(f"known.{field}").eqNullSafe(F.col(f"found.{field}"))
    closed = F.when(F.col("known").isNotNull(), F.col("known").withField("valido_ate", today))
    versions = F.when(same, F.array("known")).otherwise(F.array_compact(F.array(closed, "found")))
    return ended.unionByName(pairs.select(F.inline(versions)))


def record_snapshot(spark: SparkSession, companies: DataFrame, day: dt.date, root: str) -> DataFrame:
    """Add the snapshot of ``day`` (companies as landed) to the history table under ``root``; creates it if absent.

    The new history is published whole, so a run that stops leaves the old one live.
    """
    history = table_sink.create_if_absent(spark, root, HISTORY_TABLE, HISTORY_SCHEMA)
    last = history.agg(F.greatest(F.max("valido_desde"), F.max("valido_ate"))).first()[0]
    if last and day < last:
        raise ValueError(f"snapshots are added in date order: {day} is before {last}")
    table_sink.publish(with_snapshot(history, latest_companies(companies), day), root, HISTORY_TABLE)
    return table_sink.read_table(spark, root, HISTORY_TABLE)
