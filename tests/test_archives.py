"""Archive readers on archives built by the tests: flat, nested, multi-member,
truncated, zero-byte and plain files."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from cadlake.layouts import COMPANY_FIELDS
from cadlake.plans.loading import folder_files, land_resumable
from cadlake.sources import archives

CSV = (
    '"00000001";"ALFA; ""A"" LTDA";"2062";"";"10,00"\r\n'
    '"00000002";"linha\nquebrada";"2062";"";"20,00"\n'
    '"00000003";"barra\\";"";"";""\n'
).encode("latin-1")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    good = _zip([("EMPRE.CSV", CSV), ("LEIAME.txt", b"x;y\n")])
    nested = _zip([("2026-02/", b""), ("2026-02/Empresas6.zip", _zip([("E.CSV", CSV)]))])
    rows = [
        ("lote/Empresas0.zip", good),
        ("lote/EMPRESAS1.ZIP", _zip([("E.CSV", "\"9\";\"ação\"\n".encode("latin-1"))])),
        ("lote/Empresas2.zip", good[: len(good) // 2]),
        ("lote/Empresas3.zip", b""),
        ("lote/Socios0.zip", _zip([("S.CSV", b'"1";"2"\n')])),
        ("lote/Empresas5.txt", CSV),
        ("lote/2026-02.zip", nested),
    ]
    return spark.createDataFrame(rows, "caminho string, conteudo binary")


def test_discovery(files):
    got = sorted(r.caminho for r in archives.discover_company_archives(files).collect())
    assert got == ["lote/EMPRESAS1.ZIP", "lote/Empresas0.zip", "lote/Empresas2.zip", "lote/Empresas3.zip"]


def test_discovery_fails_without_archives(spark):
    none = spark.createDataFrame([("a/Socios0.zip",)], "caminho string")
    with pytest.raises(archives.ArchiveError):
        archives.discover_company_archives(none)


def test_first_member_records(files):
    one = files.filter(F.col("caminho") == "lote/Empresas0.zip")
    rows = archives.scan_records(one).orderBy("registro").collect()
    assert [r.registro for r in rows] == [1, 2, 3]
    assert rows[0].membro == "EMPRE.CSV"
    assert rows[0].campos == ["00000001", 'ALFA; "A" LTDA', "2062", None, "10,00"]
    assert rows[1].campos[1] == "linha\nquebrada"
    assert rows[2].campos == ["00000003", "barra\\", None, None, None]


def test_latin1(files):
    rows = archives.scan_records(files.filter(F.col("caminho") == "lote/EMPRESAS1.ZIP")).collect()
    assert rows[0].campos == ["9", "ação"]


def test_status_and_promotion(files):
    found = archives.discover_company_archives(files)
    tagged = archives.scan_with_status(archives.one_task_per_file(found))
    status = {r.caminho: (r.status, r.registros) for r in archives.statuses(tagged).collect()}
    assert status == {
        "lote/Empresas0.zip": ("ok", 3),
        "lote/EMPRESAS1.ZIP": ("ok", 1),
        "lote/Empresas2.zip": ("falha", 0),
        "lote/Empresas3.zip": ("falha", 0),
    }
    promoted = archives.promote(tagged, archives.statuses(tagged))
    assert {r.caminho for r in promoted.collect()} == {"lote/Empresas0.zip", "lote/EMPRESAS1.ZIP"}


def test_strict_scan_names_the_archive(files):
    bad = files.filter(F.col("caminho") == "lote/Empresas2.zip")
    with pytest.raises(Exception, match="Empresas2.zip"):
        archives.scan_records(bad).collect()


def test_nested_member(files):
    outer = files.filter(F.col("caminho") == "lote/2026-02.zip")
    rows = archives.scan_records(outer, archives.NESTED, "2026-02/Empresas*.zip").collect()
    assert len(rows) == 3 and {r.membro for r in rows} == {"2026-02/Empresas6.zip"}
    with pytest.raises(Exception, match="Naturezas"):
        archives.scan_records(outer, archives.NESTED, "2026-02/Naturezas.zip").collect()


def test_directory_first_member_gives_no_rows(files):
    outer = files.filter(F.col("caminho") == "lote/2026-02.zip")
    assert archives.scan_records(outer).count() == 0


def test_plain_and_max_rows(files):
    plain = files.filter(F.col("caminho").endswith(".txt"))
    assert archives.scan_records(plain, archives.PLAIN).count() == 3
    assert archives.scan_records(plain, archives.PLAIN, max_rows=2).count() == 2


def test_land_by_path_and_resume(spark, files, tmp_dir):
    snap = os.path.join(tmp_dir, "snap")
    os.makedirs(snap)
    for r in files.collect():
        with open(os.path.join(snap, r.caminho.split("/")[-1]), "wb") as f:
            f.write(r.conteudo)
    listing = folder_files(spark, snap)
    assert listing.count() == 7
    found = archives.discover_company_archives(listing)
    first = land_resumable(spark, found, COMPANY_FIELDS, os.path.join(tmp_dir, "work"), chunk_size=2)
    assert first.records.count() == 4
    again = land_resumable(spark, found, COMPANY_FIELDS, os.path.join(tmp_dir, "work"), chunk_size=2)
    assert again.records.count() == 4 and again.status.count() == 4
    once = land_resumable(spark, found, COMPANY_FIELDS, os.path.join(tmp_dir, "once"))
    assert sorted(r.arquivo for r in once.records.collect()) == ["EMPRESAS1.ZIP"] + ["Empresas0.zip"] * 3
