"""Landing archives into bronze and publishing the loaded tables.

Landing decodes each archive in its own task, tags every record with its
archive and keeps the records of an archive only when the whole archive was
read (its status row says 'ok').  Resumable landing works in chunks of
archives.  A chunk's records are written first, to a folder of their own; then
one file appears whole in the commit log and names the chunk's archives with
their size, time and status.  What a stopped run leaves behind has no such
file and is ignored, so each archive lands exactly once.

A later run reads only what the log does not show as read: new archives,
those whose size or time changed, and those that could not be read.  Storage
errors are tried again within the run.  The last commit of an archive counts.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.sources import archives
from cadlake.sources.files import file_system, write_whole

LOG_SCHEMA = f"{archives.STATUS_SCHEMA}, tamanho bigint, modificado_em string, lote string, gravado_em string"
STORAGE_ATTEMPTS = 3

FILE_SCHEMA = T.StructType(
    [
        T.StructField("caminho", T.StringType()),
        T.StructField("modificado_em", T.TimestampType()),
        T.StructField("tamanho", T.LongType()),
    ]
)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder`` (path, modification time, size), empty files included.

    Only file metadata is listed on the driver; contents are opened by tasks.
    """
    fs, local = file_system(folder)
    infos = fs.get_file_info(pafs.FileSelector(local, recursive=False))
    store = folder.rstrip("/").removesuffix(local.rstrip("/"))  # scheme and host, which paths within a store lack
    rows = [
        (store + i.path, i.mtime, i.size)
        for i in infos
        if i.type == pafs.FileType.File
    ]
    return spark.createDataFrame(sorted(rows), FILE_SCHEMA)


def path_exists(path: str) -> bool:
    fs, local = file_system(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound


@dataclass
class Landed:
    """Records of fully read archives, named by layout, and one status row per archive."""

    records: DataFrame
    status: DataFrame

    def unread(self) -> list[str]:
        """``path: reason`` of every archive that could not be read."""
        rows = self.status.filter(F.col("status") != archives.OK).orderBy("caminho").collect()
        return [f"{row['caminho']}: {row['erro']}" for row in rows]


def _versions(files: DataFrame) -> DataFrame:
    """Each archive's path, size and time, as far as ``files`` has them."""
    size = F.col("tamanho") if "tamanho" in files.columns else F.lit(None)
    time = F.col("modificado_em") if "modificado_em" in files.columns else F.lit(None)
    return files.select("caminho", size.cast("long").alias("tamanho"), time.cast("string").alias("modificado_em"))


def commit_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """The last committed status of every archive that was ever landed in ``work_dir``."""
    log_dir = f"{work_dir}/commits"
    if not path_exists(log_dir):
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).json(log_dir)
    last = log.groupBy("caminho").agg(F.max_by(F.struct(*log.columns), F.struct("gravado_em", "lote")).alias("row"))
    return last.select("row.*")


def _land_chunk(chunk: DataFrame, work_dir: str, mode: str, max_rows: int | None, kept: list[int]) -> list[str]:
    """Decode and commit some archives; returns those whose storage failed."""
    chunk_id = uuid.uuid4().hex
    path = f"{work_dir}/chunks/lote={chunk_id}"
    tagged = archives.scan_with_status(archives.one_task_per_file(chunk), mode, None, max_rows, kept)
    # Fields of all columns are mixed in one array, which only a strong codec stores in little room.
    tagged.write.option("compression", "zstd").parquet(path)
    status = archives.statuses(chunk.sparkSession.read.schema(archives.TAGGED_SCHEMA).parquet(path))
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    rows = [row.asDict() | {"lote": chunk_id, "gravado_em": now} for row in status.join(_versions(chunk), "caminho").collect()]
    write_whole(f"{work_dir}/commits/{chunk_id}.json", "\n".join(map(json.dumps, rows)).encode())
    return [row["caminho"] for row in rows if row["status"] == archives.UNREACHABLE]


def land_resumable(
    spark: SparkSession,
    files: DataFrame,
    fields: list[str],
    work_dir: str,
    chunk_size: int | None = None,
    mode: str = archives.ZIP,
    max_rows: int | None = None,
    columns: list[str] | None = None,
) -> Landed:
    """Decode all ``files`` once into ``work_dir``; return promoted records and statuses.

    Archives land in committed chunks (by default four per core of the cluster),
    so a restarted run with the same ``work_dir`` resumes where it stopped.
    ``files`` has ``caminho`` and, to notice replaced archives, ``tamanho`` and
    ``modificado_em``.  Only ``columns`` are kept of the ``fields`` (all by default).
    """
    columns = columns or fields
    kept = [fields.index(name) for name in columns]
    chunk_size = chunk_size or 4 * spark.sparkContext.defaultParallelism
    current = _versions(files)
    read = commit_log(spark, work_dir).filter(F.col("status") == archives.OK)
    same = [current[name].eqNullSafe(read[name]) for name in ("caminho", "tamanho", "modificado_em")]
    todo = sorted(row["caminho"] for row in current.join(read, same, "left_anti").select("caminho").collect())
    for _ in range(STORAGE_ATTEMPTS):
        chunks = [todo[at : at + chunk_size] for at in range(0, len(todo), chunk_size)]
        todo = [path for chunk in chunks for path in _land_chunk(files.filter(F.col("caminho").isin(chunk)), work_dir, mode, max_rows, kept)]
    log = commit_log(spark, work_dir).join(files.select("caminho"), "caminho", "left_semi")
    chunk_ids = [row["lote"] for row in log.select("lote").distinct().collect()]
    if chunk_ids:
        reader = spark.read.schema(f"{archives.TAGGED_SCHEMA}, lote string").option("basePath", f"{work_dir}/chunks")
        landed = reader.parquet(*[f"{work_dir}/chunks/lote={c}" for c in sorted(chunk_ids)])
    else:
        landed = spark.createDataFrame([], f"{archives.TAGGED_SCHEMA}, lote string")
    records = archives.project_layout(archives.promote(landed, log, ("caminho", "lote")), columns)
    return Landed(records, log.select("caminho", "status", "registros", "erro"))
