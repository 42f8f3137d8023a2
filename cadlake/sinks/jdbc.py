"""Relational database round trip over JDBC.

Writes go out in batched inserts from every task in parallel; reads are split
into ranges of a numeric column, one query and one task per range.  Rows with
a null range column are read by the first range, so nothing is lost.  The
database and its driver jar are the caller's (any JDBC URL works).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 50_000


def write_table(df: DataFrame, url: str, table: str, batch_rows: int = BATCH_ROWS, **props: str) -> None:
    """Replace ``table`` with the rows of ``df``, inserting ``batch_rows`` rows per batch."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .option("truncate", "false")
        .options(**props)
        .mode("overwrite")
        .save()
    )


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    bounds: tuple[int, int] | None = None,
    **props: str,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the integer ``column``.

    ``bounds`` only spread the ranges; rows outside them are still read.
    When omitted they are taken from the table with one small query.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if bounds is None:
        row = (
            reader.option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
            .load()
            .first()
        )
        lo, hi = (row["LO"] if "LO" in row else row["lo"]), (row["HI"] if "HI" in row else row["hi"])
        bounds = (int(lo or 0), int(hi or 0) + 1)
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(partitions))
        .load()
    )


def cast_like(df: DataFrame, template: DataFrame) -> DataFrame:
    """Cast the columns read back to the types of ``template`` (databases widen some)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in template.schema.fields])
