"""Company archives loaded as they arrive in a watched snapshot folder.

The folder is read as a file stream of paths (contents are opened by the
decoding tasks, not by the stream source).  Each micro-batch decodes its
archives, one task per archive, and writes records and one status row per
archive under a folder named by the batch id; a replayed batch rewrites the
same folder.  The stream's checkpoint records which files were consumed, so
after a stop the query resumes with the files not yet loaded, and a path seen
once is never offered again.  An archive name that shows up again (in a
later batch) is loaded only from the first batch that could read it whole.
"""

from __future__ import annotations

import json

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadlake.layouts import COMPANY_FIELDS
from cadlake.plans import silver
from cadlake.plans.loading import folder_files
from cadlake.sources import archives
from cadlake.sources.files import file_system, write_whole

# Glob of the file source: names ending in .zip in any letter case.
ZIP_GLOB = "*.[zZ][iI][pP]"
# Folder of the reports on empty archives; Spark passes over names that begin with "_".
EMPTY_LOG = "_vazios"
# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_archive_stream(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch ``watch_dir`` for company archives and land each batch under ``out_dir``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", ZIP_GLOB)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    paths = reader.load(watch_dir).select(F.col("path").alias("caminho"))
    paths = paths.filter(archives.is_company_archive("caminho"))

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        reported = _reported_empty(out_dir, batch_id)
        empty = sorted(_empty_archives(spark, watch_dir) - reported)
        if batch.isEmpty() and not empty:
            return
        tagged = archives.scan_with_status(archives.one_task_per_file(batch))
        if empty:
            rows = [(path, None, None, None, "status", archives.DAMAGED, 0, "empty file") for path in empty]
            tagged = tagged.unionByName(spark.createDataFrame(rows, archives.TAGGED_SCHEMA))
        tagged.withColumn("lote", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/lote={batch_id}")
        if empty:
            write_whole(f"{out_dir}/{EMPTY_LOG}/{batch_id:012d}.json", json.dumps(sorted(reported.union(empty))).encode())

    writer = paths.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _empty_archives(spark: SparkSession, watch_dir: str) -> set[str]:
    """Paths of zero-byte company archives.

    Spark's file sources skip empty files, so the stream never offers them;
    they are found by listing the folder's metadata instead.
    """
    empty = folder_files(spark, watch_dir).filter((F.col("tamanho") == 0) & archives.is_company_archive("caminho"))
    return {row["caminho"] for row in empty.select("caminho").collect()}


def _reported_empty(out_dir: str, batch_id: int) -> set[str]:
    """Empty archives that batches before this one reported.

    Each report holds the earlier ones too, so one small file is read however
    long the stream has run, and a replayed batch passes over its own.
    """
    fs, local = file_system(f"{out_dir}/{EMPTY_LOG}")
    reports = fs.get_file_info(pafs.FileSelector(local, allow_not_found=True))
    earlier = [r for r in reports if r.extension == "json" and not r.base_name.startswith(".") and int(r.base_name[:-5]) < batch_id]
    if not earlier:
        return set()
    with fs.open_input_stream(max(earlier, key=lambda r: r.base_name).path) as f:
        return set(json.loads(f.read()))


def landed_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One status row per archive name: from the first batch that read it whole, else the first that saw it."""
    tagged = spark.read.parquet(out_dir)
    st = tagged.filter(F.col("tipo") == "status").withColumn("_nome", archives.file_name("caminho"))
    first = Window.partitionBy("_nome").orderBy(F.col("status") != "ok", "lote", "caminho")
    return (
        st.withColumn("_n", F.row_number().over(first))
        .filter(F.col("_n") == 1)
        .select("caminho", "status", "registros", "erro", "lote")
    )


def loaded_companies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The companies table over every archive loaded so far (records of 'ok' archives only)."""
    tagged = spark.read.parquet(out_dir)
    status = landed_status(spark, out_dir)
    good = status.filter(F.col("status") == "ok").select("caminho", "lote")
    records = tagged.filter(F.col("tipo") == "registro").join(good, ["caminho", "lote"], "left_semi")
    bronze = archives.project_layout(records, COMPANY_FIELDS)
    return silver.loaded_companies(bronze)
