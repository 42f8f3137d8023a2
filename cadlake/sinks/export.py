"""CSV export of a result, readable back without loss.

Files are UTF-8, ``;``-separated, one header line each.  A field holding the
separator, a quote or a line break is enclosed in ``"`` with inner quotes
doubled; null is an empty unquoted field.  Outer white space is kept (Spark's
writer trims it unless told otherwise).  Decimals print with their scale and
dates as ``yyyy-MM-dd``.  Every write task produces one file, so the export is
as parallel as the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as CSV files with headers into the new folder ``target``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)


def read_csv_text(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Read an export back with every field as text (header lines are not rows)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
        .option("multiLine", "true")
        .csv(target)
    )
