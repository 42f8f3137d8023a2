"""Plain (unzipped) registry CSV files through Spark's own CSV reader.

The dialect needs care: the charset must be spelled ``ISO-8859-1``, the
default backslash escape would corrupt ``""`` and fields ending in ``\\``, and
quoted line breaks need ``multiLine`` (which reads each file in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_DIALECT = {
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def csv_scan_inferred(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Types inferred from the values (an extra pass over the data).

    Digit-only keys become numbers and lose their leading zeros, which is why
    the loaders read every field as text.
    """
    return spark.read.options(**CSV_DIALECT).option("inferSchema", "true").csv(paths)
