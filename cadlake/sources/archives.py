"""Parallel readers for the registry's zipped CSV dumps.

Input is a DataFrame with one row per file: ``caminho`` (its path) and,
optionally, ``conteudo`` (its bytes, as Spark's ``binaryFile`` source or a
stored file table gives them).  Without ``conteudo`` each task opens the file
by path through ``pyarrow.fs`` and streams it, so an archive is never held
whole in memory and no 2 GiB binary cap applies.

Deflate cannot be split, so an archive opened by path is one task:
:func:`one_task_per_file` spreads the paths over as many partitions.  The CSV
dialect is the registry's: headerless, ``;``-separated, Latin-1, fields
optionally enclosed in ``"`` with ``""`` for a quote, quoted fields may hold
``;`` and line breaks, records end at an unquoted LF or CRLF.  Records come
out as ``campos`` arrays (an empty field is null, nothing is trimmed) with
their 1-based ``registro`` number, and :func:`project_layout` names them.

Python runs only here, inside ``mapInArrow``; everything downstream is
native Spark.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import re
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.sources.files import file_system

csv.field_size_limit(sys.maxsize)

RECORD_SCHEMA = "caminho string, membro string, registro int, campos array<string>"
STATUS_SCHEMA = "caminho string, status string, registros bigint, erro string"
TAGGED_SCHEMA = (
    "caminho string, membro string, registro int, campos array<string>, "
    "tipo string, status string, registros bigint, erro string"
)

BATCH_ROWS = 8192
LONE_CR = re.compile(r"\r(?!\n)")
CR_SIGN = "\ue000"

# How a file's bytes hold the CSV member.
PLAIN = "plain"  # the file itself is the CSV
ZIP = "zip"  # the first member of a ZIP archive
NESTED = "nested"  # every ZIP member (by glob) inside an outer ZIP, then its first member

_RECORD_ARROW = pa.schema(
    [
        ("caminho", pa.string()),
        ("membro", pa.string()),
        ("registro", pa.int32()),
        ("campos", pa.list_(pa.string())),
    ]
)
_TAGGED_ARROW = pa.schema(
    list(_RECORD_ARROW)
    + [
        ("tipo", pa.string()),
        ("status", pa.string()),
        ("registros", pa.int64()),
        ("erro", pa.string()),
    ]
)


# What became of an archive.
OK = "ok"  # read to the end
DAMAGED = "falha"  # its content cannot be read
UNREACHABLE = "indisponivel"  # its storage failed while it was read; another attempt may succeed


class ArchiveError(RuntimeError):
    """An archive or member that cannot be read, named in the message."""


def file_name(path_col) -> F.Column:
    """The text after the last '/' of a path column."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.substring_index(c, "/", -1)


def is_company_archive(path_col="caminho") -> F.Column:
    """Name ends with '.zip' and contains 'EMPRE', both ignoring case."""
    name = F.upper(file_name(path_col))
    return name.endswith(F.lit(".ZIP")) & name.contains(F.lit("EMPRE"))


def discover_company_archives(files: DataFrame, path_col: str = "caminho") -> DataFrame:
    """The company archives among ``files`` (by name only; content is not opened).

    Raises when none is found, because a snapshot without company archives
    means the wrong folder was given.
    """
    picked = files.filter(is_company_archive(path_col))
    if picked.isEmpty():
        raise ArchiveError("no company archive (*.zip containing EMPRE) found")
    return picked


def one_task_per_file(files: DataFrame, path_col: str = "caminho") -> DataFrame:
    """Spread file rows so each lands in its own partition (one task per archive).

    Rows that carry their file's content stay where they are stored, so no
    content is shuffled; Spark hands them over in batches of bounded size.
    """
    if "conteudo" in files.columns:
        return files
    n = files.count()
    return files.repartitionByRange(max(n, 1), path_col)


# ------------------------------------------------------------------ task side


def _open_source(path: str, content: bytes | None):
    if content is not None:
        return io.BytesIO(content)
    fs, local = file_system(path)
    return fs.open_input_file(local)


def _member_streams(raw, mode: str, member_glob: str | None, path: str) -> Iterator[tuple]:
    """``(member_name, binary stream)`` of each CSV to read, ``(name, None)`` for a directory entry."""
    if mode == PLAIN:
        yield path, raw
        return
    outer = zipfile.ZipFile(raw)
    if mode == NESTED:
        names = [i.filename for i in outer.infolist() if fnmatch.fnmatchcase(i.filename, member_glob)]
        if not names:
            raise ArchiveError(f"{path}: no member matching {member_glob!r}")
        for name in sorted(names):
            inner = zipfile.ZipFile(outer.open(name))
            infos = inner.infolist()
            yield name, None if not infos or infos[0].is_dir() else inner.open(infos[0])
        return
    infos = outer.infolist()
    if not infos:
        raise ArchiveError(f"{path}: empty archive")
    first = infos[0]
    yield first.filename, None if first.is_dir() else outer.open(first)


def _records(stream, kept: list[int] | None) -> Iterator[list[str | None]]:
    text = io.TextIOWrapper(stream, encoding="latin-1", newline="\n")
    # The parser would end a record at a lone CR; a sign that Latin-1 lacks stands in for it.
    lines = (LONE_CR.sub(CR_SIGN, line) if "\r" in line else line for line in text)
    for fields in csv.reader(lines, delimiter=";", quotechar='"', doublequote=True, strict=False):
        if kept is not None:
            fields = [fields[at] if at < len(fields) else None for at in kept]
        yield [f.replace(CR_SIGN, "\r") if f else None for f in fields] or [None]


def _list_array(rows: list[list[str | None]]) -> pa.Array:
    # Flat values plus offsets convert far faster than nested Python lists.
    offsets = [0]
    flat: list = []
    for r in rows:
        flat.extend(r)
        offsets.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.string()))


def _record_batch(path, member, start, rows, tagged: bool) -> pa.RecordBatch:
    n = len(rows)
    cols = [
        pa.array([path] * n, pa.string()),
        pa.array([member] * n, pa.string()),
        pa.array(range(start, start + n), pa.int32()),
        _list_array(rows),
    ]
    if tagged:
        cols += [
            pa.array(["registro"] * n, pa.string()),
            pa.nulls(n, pa.string()),
            pa.nulls(n, pa.int64()),
            pa.nulls(n, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(cols, schema=_TAGGED_ARROW)
    return pa.RecordBatch.from_arrays(cols, schema=_RECORD_ARROW)


def _status_batch(path, status, count, error) -> pa.RecordBatch:
    cols = [
        pa.array([path], pa.string()),
        pa.nulls(1, pa.string()),
        pa.nulls(1, pa.int32()),
        pa.nulls(1, pa.list_(pa.string())),
        pa.array(["status"], pa.string()),
        pa.array([status], pa.string()),
        pa.array([count], pa.int64()),
        pa.array([error], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(cols, schema=_TAGGED_ARROW)


def _scan_file(path, content, mode, member_glob, tagged, max_rows, kept):
    count = 0
    for member, stream in _member_streams(_open_source(path, content), mode, member_glob, path):
        if stream is None:
            continue
        buf: list = []
        start = 1
        for rec in _records(stream, kept):
            if max_rows is not None and count >= max_rows:
                break
            buf.append(rec)
            count += 1
            if len(buf) >= BATCH_ROWS:
                yield _record_batch(path, member, start, buf, tagged)
                start += len(buf)
                buf = []
        if buf:
            yield _record_batch(path, member, start, buf, tagged)
        stream.close()
    if tagged:
        yield _status_batch(path, OK, count, None)


def _scanner(mode: str, member_glob: str | None, on_error: str, max_rows: int | None, only_archives: bool = False, kept: list[int] | None = None):
    tagged = on_error == "status"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("caminho").to_pylist()
            contents = (
                batch.column("conteudo").to_pylist()
                if "conteudo" in batch.schema.names
                else [None] * len(paths)
            )
            for path, content in zip(paths, contents):
                if only_archives and not zipfile.is_zipfile(_open_source(path, content)):
                    continue
                try:
                    yield from _scan_file(path, content, mode, member_glob, tagged, max_rows, kept)
                except ArchiveError as exc:
                    if not tagged:
                        raise
                    yield _status_batch(path, DAMAGED, 0, str(exc))
                except Exception as exc:
                    if not tagged:
                        raise ArchiveError(f"cannot read archive {path}: {exc!r}") from exc
                    storage_failed = isinstance(exc, OSError) and not isinstance(exc, FileNotFoundError)
                    yield _status_batch(path, UNREACHABLE if storage_failed else DAMAGED, 0, f"{type(exc).__name__}: {exc}")

    return scan


# ---------------------------------------------------------------- Spark side


def _files(files: DataFrame) -> DataFrame:
    cols = ["caminho"] + (["conteudo"] if "conteudo" in files.columns else [])
    return files.select(*cols)


def scan_records(
    files: DataFrame,
    mode: str = ZIP,
    member: str | None = None,
    max_rows: int | None = None,
    only_archives: bool = False,
) -> DataFrame:
    """Every CSV record of every file, failing with the archive's name on a bad one.

    ``member`` is the glob of the inner archive in :data:`NESTED` mode;
    ``max_rows`` keeps the first records of each file, in file order.
    ``only_archives`` passes over files without a complete ZIP directory.
    """
    return _files(files).mapInArrow(_scanner(mode, member, "fail", max_rows, only_archives), RECORD_SCHEMA)


def scan_with_status(
    files: DataFrame,
    mode: str = ZIP,
    member: str | None = None,
    max_rows: int | None = None,
    kept: list[int] | None = None,
) -> DataFrame:
    """Records and one status row per file in a single pass; bad files do not fail the job.

    ``tipo`` is 'registro' or 'status'.  A status row has ``status`` 'ok'
    with the record count, or with 0 and an error message 'falha' for damaged
    or missing content and 'indisponivel' for a storage error.  Records
    already decoded from a file that later fails are still in the output:
    keep only records of files whose status is 'ok' (see :func:`promote`).
    ``kept`` are the positions of the fields to keep (all by default).
    """
    return _files(files).mapInArrow(_scanner(mode, member, "status", max_rows, kept=kept), TAGGED_SCHEMA)


def statuses(tagged: DataFrame) -> DataFrame:
    """The per-file status rows of :func:`scan_with_status`."""
    return tagged.filter(F.col("tipo") == "status").select("caminho", "status", "registros", "erro")


def promote(tagged: DataFrame, status: DataFrame, by: tuple[str, ...] = ("caminho",)) -> DataFrame:
    """Records of the files whose status is 'ok' only (all or nothing per file), matched on the columns ``by``."""
    good = status.filter(F.col("status") == OK).select(*by)
    records = tagged.filter(F.col("tipo") == "registro").select("caminho", "membro", "registro", "campos", *by[1:])
    return records.join(good, list(by), "left_semi").select("caminho", "membro", "registro", "campos")


def project_layout(records: DataFrame, fields: list[str], source_col: str | None = "arquivo") -> DataFrame:
    """Name record fields by position (missing ones null) and tag the source file name."""
    cols = [F.get(F.col("campos"), i).alias(name) for i, name in enumerate(fields)]
    if source_col:
        cols.append(file_name("caminho").alias(source_col))
    return records.select(*cols)
