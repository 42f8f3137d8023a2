"""Loading jobs over a small snapshot that the tests build: every value of every table."""

import io
import os
import zipfile
from datetime import date
from decimal import Decimal

import pytest

from cadlake import jobs
from cadlake.plans import medallion, snapshot
from cadlake.sinks import tables as sink
from cadlake.sources.csv_files import csv_scan_inferred

COMPANIES = '"00000012";" padaria são joão ";"2062";"49";"10000,50";"01";""\r\n"00000034";"NA";"xx";"";"";"";""\n'
FORMS = '"2062";" Sociedade Limitada "\n"XX";"Sem código"\n'


def _branch(key, opened, industry, city):
    fields = [""] * 30
    fields[0], fields[1], fields[10], fields[11], fields[20] = key, "0001", opened, industry, city
    return ";".join(f'"{f}"' for f in fields) + "\n"


def _zipped(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data.encode("latin-1") if isinstance(data, str) else data)
    return out.getvalue()


@pytest.fixture()
def folder(tmp_dir):
    """Archives of one month: two companies with three branches, one of them unmatched, and the code tables."""
    path = os.path.join(tmp_dir, "entrada")
    os.makedirs(path)
    files = {
        "Empresas0.zip": COMPANIES,
        "Estabelecimentos0.zip": _branch("12", "20200229", "4721102", "7107") + _branch("00000034", "20210229", "", "ZZ"),
        "Estabelecimentos1.zip": _branch("99", "20200101", "4721102", "7107"),
        "Cnaes.zip": '"4721102";"Padaria"\n',
        "Municipios.zip": '"7107";"SAO PAULO"\n"0001";"BOM JESUS"\n',
        "Naturezas.zip": FORMS,
    }
    for name, text in files.items():
        with open(os.path.join(path, name), "wb") as f:
            f.write(_zipped(("DADOS.CSV", text)))
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


GOLD = [("12", "PADARIA SÃO JOÃO", Decimal("10000.50"), date(2020, 2, 29), 4721102, 7107)]


def test_refresh_publishes_every_table(spark, folder, tmp_dir):
    root = f"{tmp_dir}/tabelas"
    want = [("cnaes_referencia", 1), ("empresas_amostra", 2), ("empresas_gold", 2), ("municipios_referencia", 2), ("naturezas_referencia", 2)]
    for _ in range(2):  # the second run finds every archive landed
        assert _rows(snapshot.refresh_snapshot(spark, folder, root, f"{tmp_dir}/trabalho")) == want
    gold = _rows(sink.read_table(spark, root, "empresas_gold").filter("cnpj_basico = '12'"))
    assert gold == GOLD
    assert _rows(sink.read_table(spark, root, "naturezas_referencia")) == [(2062, " Sociedade Limitada "), (None, "Sem código")]
    loaded = sink.read_table(spark, root, "empresas_amostra").drop("data_abertura")
    assert _rows(loaded) == [("00000012", "PADARIA SÃO JOÃO", 2062, Decimal("10000.50")), ("00000034", None, 0, Decimal("0.00"))]


def test_layers_hold_the_archives_rows(spark, folder, tmp_dir):
    root = f"{tmp_dir}/tabelas"
    counts = {row["tabela"]: row["linhas"] for row in medallion.refresh_layers(spark, folder, root, f"{tmp_dir}/trabalho").collect()}
    sizes = {"empresas": 2, "estabelecimentos": 3, "cnaes": 1, "municipios": 2, "naturezas": 2}
    assert counts == {f"{layer}_{name}": n for layer in ("bronze", "silver") for name, n in sizes.items()} | {"gold_empresas": 2}
    assert _rows(sink.read_table(spark, root, "bronze_naturezas")) == [("2062", " Sociedade Limitada ", "Naturezas.zip"), ("XX", "Sem código", "Naturezas.zip")]
    assert _rows(sink.read_table(spark, root, "silver_naturezas")) == [(2062, "Sociedade Limitada"), (None, "Sem código")]
    assert _rows(sink.read_table(spark, root, "gold_empresas").filter("cnpj_basico = '12'")) == GOLD
    with open(f"{folder}/Estabelecimentos1.zip", "wb") as f:
        f.write(b"PK")
    medallion.refresh_layers(spark, folder, root, f"{tmp_dir}/trabalho")
    assert sink.read_table(spark, root, "gold_empresas").count() == 2


def test_sample_and_legal_forms_of_the_monthly_archive(spark, tmp_dir):
    inner = ("2026-02/Empresas6.zip", _zipped(("E.CSV", COMPANIES))), ("2026-02/Naturezas.zip", _zipped(("N.CSV", FORMS)))
    rows = [("lote/2026-02.zip", _zipped(("2026-02/", b""), *inner)), ("lote/Empresas0.zip", _zipped(("E.CSV", '"1";"outra"\n')))]
    spark.createDataFrame(rows, "caminho string, conteudo binary").write.parquet(f"{tmp_dir}/pacotes.parquet")
    assert _rows(jobs.load_legal_forms(spark, tmp_dir)) == [(2062, "Sociedade Limitada"), (None, "Sem código")]
    sample = _rows(jobs.load_company_sample(spark, tmp_dir))
    assert [row[:3] for row in sample] == [("00000012", " padaria são joão ", 2062), ("00000034", None, None)]
    assert sample[0][3] == Decimal("10000.50")


def test_types_are_inferred_from_plain_files(spark, tmp_dir):
    with open(f"{tmp_dir}/plain.txt", "w", encoding="latin-1") as f:
        f.write('"0012";"ação; ""x""";"1.5"\n"7";"linha\nquebrada\\";""\n')
    found = csv_scan_inferred(spark, [f"{tmp_dir}/plain.txt"])
    assert [t for _, t in found.dtypes] == ["int", "string", "double"]
    assert _rows(found) == [(12, 'ação; "x"', 1.5), (7, "linha\nquebrada\\", None)]


def test_erasure_names_the_versions_left_to_delete(spark, tmp_dir):
    accounts = spark.createDataFrame([(1, "n", "a@x", "h", True), (2, "n", "b@x", "h", True)], "id long, nome string, email string, senha_hash string, is_active boolean")
    accounts.write.parquet(f"{tmp_dir}/usuarios.parquet")
    spark.createDataFrame([(1, "a@x")], "pedido_id long, email string").write.parquet(f"{tmp_dir}/exclusoes.parquet")
    root = f"{tmp_dir}/tabelas"
    own = sink.publish(accounts, root, "usuarios")
    foreign = f"{root}/usuarios/v-20200101-antiga"  # as if an earlier process had written it
    accounts.write.parquet(foreign)
    assert [row["email"] for row in jobs.erase_accounts(spark, tmp_dir, root).collect()] == ["b@x"]
    assert not os.path.exists(own) and os.path.exists(foreign)
    assert _rows(sink.read_table(spark, root, "versoes_a_apagar")) == [(foreign,)]
