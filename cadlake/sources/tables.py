"""Reading stored tables: a folder of ``<name>.parquet`` tables, or a SQL query.

A snapshot folder holds the landed (bronze) registry tables, one Parquet
table per name.  Parquet scans prune columns and take pushed filters, so a
job reads only the fields it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a snapshot folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], statement: str, values: dict | None = None) -> DataFrame:
    """The rows of a SQL query over ``tables``, which it names by their keys.

    ``values`` fill the statement's named parameters (``:name``) as data, never
    as SQL.  The statement runs as a subquery, so one that writes is refused.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=values or {})
