"""Landing archives and building gold across stops, storage errors and replaced files."""

import hashlib
import os
import zipfile

import pytest

from cadlake.layouts import COMPANY_FIELDS
from cadlake.plans import loading, snapshot
from cadlake.sources import archives
from cadlake.sources.files import write_whole


def _company(key, name="firma"):
    return f'"{key}";"{name}";"2062";"";"10,00";"";""\n'


def _branch(key):
    fields = [""] * 30
    fields[0], fields[1], fields[10], fields[11], fields[20] = key, "0001", "20200101", "4721102", "7107"
    return ";".join(f'"{f}"' for f in fields) + "\n"


def _archive(path, text):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("DADOS.CSV", text.encode("latin-1"))


@pytest.fixture()
def folder(tmp_dir):
    path = os.path.join(tmp_dir, "entrada")
    os.makedirs(path)
    for k in range(5):
        _archive(f"{path}/Empresas{k}.zip", "".join(_company(f"{k}{n}") for n in range(3)))
    return path


def _land(spark, folder, tmp_dir, **options):
    files = archives.discover_company_archives(loading.folder_files(spark, folder))
    return loading.land_resumable(spark, files, COMPANY_FIELDS, f"{tmp_dir}/trabalho", **options)


def _keys(landed):
    return sorted(row["cnpj_basico"] for row in landed.records.collect())


EVERY_KEY = sorted(f"{k}{n}" for k in range(5) for n in range(3))


def test_stops_lose_and_repeat_nothing(spark, folder, tmp_dir, monkeypatch):
    """The run stops after the records of its second chunk, and again while it writes that chunk's commit."""
    commits = []

    def stop(path, content):
        if len(commits) == 1:
            raise KeyboardInterrupt
        commits.append(path)
        write_whole(path, content)

    monkeypatch.setattr(loading, "write_whole", stop)
    with pytest.raises(KeyboardInterrupt):
        _land(spark, folder, tmp_dir, chunk_size=2)
    monkeypatch.undo()
    with open(f"{tmp_dir}/trabalho/commits/.half.json.0", "w") as f:
        f.write('{"caminho": "')
    assert len(os.listdir(f"{tmp_dir}/trabalho/chunks")) == 2
    assert _keys(_land(spark, folder, tmp_dir, chunk_size=2)) == EVERY_KEY
    before = set(os.listdir(f"{tmp_dir}/trabalho/chunks"))
    assert _keys(_land(spark, folder, tmp_dir, chunk_size=2)) == EVERY_KEY
    assert set(os.listdir(f"{tmp_dir}/trabalho/chunks")) == before


def test_storage_errors_are_tried_again(spark, tmp_dir):
    """A folder in the archive's place stands for storage that fails; then the archive appears."""
    path = f"{tmp_dir}/Empresas9.zip"
    os.makedirs(path)
    files = spark.createDataFrame([(path,)], "caminho string")
    landed = loading.land_resumable(spark, files, COMPANY_FIELDS, f"{tmp_dir}/trabalho")
    assert [row["status"] for row in landed.status.collect()] == [archives.UNREACHABLE]
    assert len(os.listdir(f"{tmp_dir}/trabalho/commits")) >= loading.STORAGE_ATTEMPTS
    os.rmdir(path)
    _archive(path, _company("7"))
    landed = loading.land_resumable(spark, files, COMPANY_FIELDS, f"{tmp_dir}/trabalho")
    assert _keys(landed) == ["7"] and landed.unread() == []


def test_completed_and_replaced_archives_are_read_again(spark, folder, tmp_dir):
    with open(f"{folder}/Empresas0.zip", "rb") as f:
        whole = f.read()
    with open(f"{folder}/Empresas0.zip", "wb") as f:
        f.write(whole[:60])
    first = _land(spark, folder, tmp_dir)
    assert _keys(first) == [k for k in EVERY_KEY if k[0] != "0"] and len(first.unread()) == 1
    with open(f"{folder}/Empresas0.zip", "wb") as f:
        f.write(whole)
    _archive(f"{folder}/Empresas1.zip", _company("111", "outra firma"))
    assert _keys(_land(spark, folder, tmp_dir)) == sorted(["111", *(k for k in EVERY_KEY if k[0] != "1")])


def test_gold_stays_while_an_archive_is_unread(spark, folder, tmp_dir):
    root, work = f"{tmp_dir}/tabelas", f"{tmp_dir}/trabalho"
    _archive(f"{folder}/Estabelecimentos0.zip", _branch("00") + _branch("10"))

    def gold():
        listing = loading.folder_files(spark, folder)
        found, report = snapshot.build_gold(spark, archives.discover_company_archives(listing), listing.filter("caminho like '%Estabele%'"), root, work)
        return found.count(), report

    assert gold()[0] == 2
    with open(f"{folder}/Estabelecimentos1.zip", "wb") as f:
        f.write(b"PK")
    rows, report = gold()
    assert rows == 2 and report.counts["linhas_gravadas"] == 0 and "Estabelecimentos1.zip" in report.messages[0]
    _archive(f"{folder}/Estabelecimentos1.zip", _branch("20"))
    assert gold()[0] == 3


def test_landed_records_take_little_room_beside_their_archive(spark, tmp_dir):
    """The companies are made up for this test."""
    path = f"{tmp_dir}/Empresas0.zip"
    digests = [hashlib.sha256(str(n).encode()).hexdigest() for n in range(30_000)]
    _archive(path, "".join(_company(f"{n:08}", f"COMERCIO {d[:4]} {d[4:8]} LTDA") for n, d in enumerate(digests)))
    landed = loading.land_resumable(spark, spark.createDataFrame([(path,)], "caminho string"), COMPANY_FIELDS, f"{tmp_dir}/trabalho")
    assert landed.records.count() == 30_000
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{tmp_dir}/trabalho/chunks") for f in files if f.endswith(".parquet"))
    assert stored < 1.5 * os.path.getsize(path)
