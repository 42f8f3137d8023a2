"""Publishing tables whole, never overwriting what is being read.

A table is a folder ``<root>/<name>/`` holding one sub-folder per version and
a small ``_current`` file naming the live one.  A new version is written in
full by Spark first and made live afterwards by replacing the pointer file, so
readers see either the old or the new table, never a mix, and a job may read
a table and publish its successor in the same plan.  Superseded versions stay
until :func:`drop_version` removes one this process wrote itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadlake.sources.files import file_system, write_whole

POINTER = "_current"

# Versions written by this process; only these may be dropped by it.
_WRITTEN_HERE: set[str] = set()


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def table_path(root: str, name: str) -> str:
    return _join(root, name)


def current_version(root: str, name: str) -> str | None:
    """Path of the live version of ``name``, or None when the table does not exist."""
    fs, base = file_system(table_path(root, name))
    pointer = _join(base, POINTER)
    if fs.get_file_info(pointer).type != pafs.FileType.File:
        return None
    with fs.open_input_stream(pointer) as f:
        version = f.read().decode("utf-8").strip()
    return _join(table_path(root, name), version)


def table_exists(root: str, name: str) -> bool:
    return current_version(root, name) is not None


def _switch(root: str, name: str, version: str) -> None:
    write_whole(_join(table_path(root, name), POINTER), version.encode("utf-8"))


def new_version_path(root: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return _join(table_path(root, name), f"v-{stamp}-{uuid.uuid4().hex[:8]}")


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``name`` and make it live; returns its path."""
    path = new_version_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _WRITTEN_HERE.add(path)
    _switch(root, name, path.rsplit("/", 1)[1])
    return path


def publish_if_not_empty(df: DataFrame, root: str, name: str) -> tuple[str | None, int]:
    """Publish only a non-empty result; an empty one leaves the live table as it was.

    The rows are computed once: they are written to a staged version while an
    observation counts them, and the pointer moves only when the count is
    above zero.  Returns ``(version path or None, rows written)``.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    path = new_version_path(root, name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    _WRITTEN_HERE.add(path)
    rows = int(seen.get["rows"])
    if rows == 0:
        drop_version(path)
        return None, 0
    _switch(root, name, path.rsplit("/", 1)[1])
    return path, rows


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The live version of ``name``."""
    version = current_version(root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} does not exist under {root!r}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def create_if_absent(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Create ``name`` empty with ``schema`` unless it exists; never touch an existing table."""
    if not table_exists(root, name):
        publish(spark.createDataFrame([], schema), root, name)
    return read_table(spark, root, name)


def superseded_versions(root: str, name: str) -> list[str]:
    """Paths of the versions of ``name`` that are not live, oldest first."""
    fs, base = file_system(table_path(root, name))
    folders = [i.base_name for i in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)) if i.type == pafs.FileType.Directory]
    live = current_version(root, name)
    return [path for path in (_join(table_path(root, name), f) for f in sorted(folders) if f.startswith("v-")) if path != live]


def drop_version(path: str) -> bool:
    """Delete a superseded version written by this process; other paths are left alone."""
    if path not in _WRITTEN_HERE:
        return False
    fs, local = file_system(path)
    fs.delete_dir(local)
    _WRITTEN_HERE.discard(path)
    return True
