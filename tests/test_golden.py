"""Hand-made registry rows covering quoting, accents, null tokens, unpadded and
all-zero keys, fan-out, orphans on both sides, invalid dates, unmatched codes,
namesake cities, an apostrophe and every band edge."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadlake.layouts import BRANCH_FIELDS, CODE_FIELDS, COMPANY_FIELDS
from cadlake.plans import gold, reports, silver

COMPANIES = [
    ("00000001", " padaria são joão ", "2062", None, "10000,00"),
    ("00000002", 'ALFA; BETA "AB" S.A.', "2046", None, "1000000,01"),
    ("00000003", "gama\\", "2062", None, "10000,01"),
    ("00000004", "NA", "2135", None, "0,00"),
    ("00000005", "delta", "xx", None, "100000,00"),
    ("00000006", "epsilon", "2062", None, "1.000,00"),
    ("00000007", "zeta", "2046", None, "1000000,00"),
    ("00000000", "eta", "2135", None, "500,50"),
]
BRANCHES = [
    ("00000001", "20200229", "4721102", "7107"),
    ("00000002", "20180101", "0111301", "0001"),
    ("2", "20200615", "0111301", "7107"),
    ("00000003", "20210229", "4721102", "9999"),
    ("00000004", "20190101", "4721102", "7107"),
    ("00000005", "0", None, "0002"),
    ("00000099", "20220101", "4721102", "7107"),
    ("00000000", "20180505", "4721102", "0003"),
]
CNAES = [("0111301", "Cultivo de arroz"), ("4721102", "Padaria")]
MUNICIPIOS = [("7107", "SAO PAULO"), ("0001", "BOM JESUS"), ("0003", "BOM JESUS"),
              ("0002", "ESTRELA D'OESTE"), ("ZZ", "SEM CODIGO")]
NATUREZAS = [("2046", " Sociedade Anônima Aberta "), ("2062", "Sociedade Limitada"), ("2135", "Empresário Individual")]


def _text(spark, fields, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))


@pytest.fixture(scope="module")
def tables(spark):
    emp_rows = [r + (None, None) for r in COMPANIES]
    emp = _text(spark, COMPANY_FIELDS, emp_rows).withColumn("arquivo", F.lit("Empresas0.zip"))
    br_rows = []
    for key, opened, cnae, city in BRANCHES:
        row = [None] * len(BRANCH_FIELDS)
        row[0], row[10], row[11], row[20] = key, opened, cnae, city
        br_rows.append(tuple(row))
    est = _text(spark, BRANCH_FIELDS, br_rows).withColumn("arquivo", F.lit("Estabelecimentos0.zip"))
    return {
        "empresas": emp,
        "estabelecimentos": est,
        "cnaes": silver.reference_table(_text(spark, CODE_FIELDS, CNAES)),
        "municipios": silver.reference_table(_text(spark, CODE_FIELDS, MUNICIPIOS)),
        "naturezas": silver.trimmed_reference_table(_text(spark, CODE_FIELDS, NATUREZAS)),
    }


@pytest.fixture(scope="module")
def gold_rows(tables):
    return gold.build_gold(tables["empresas"], tables["estabelecimentos"])


def test_gold(gold_rows):
    rows = gold_rows.collect()
    assert sorted(r.cnpj_basico for r in rows) == ["", "1", "2", "2", "3", "4", "5"]
    assert [r.razao_social for r in rows if r.cnpj_basico == "4"] == [None]
    assert {r.razao_social for r in rows if r.cnpj_basico == "1"} == {"PADARIA SÃO JOÃO"}


def test_summary_and_legal_forms(tables):
    companies = silver.loaded_companies(tables["empresas"])
    s = reports.executive_summary(companies, dt.datetime(2026, 2, 14, 9, 30)).first()
    assert (s.total, s.soma, s.maximo) == (6, Decimal("2120500.52"), Decimal("1000000.01"))
    assert s.soma_txt == "R$ 2.120.500,52" and s.gerado_em == "14/02/2026 09:30"
    joined = reports.legal_form_rows(companies, tables["naturezas"])
    means = {r.natureza: r.capital_medio for r in reports.legal_form_top_means(joined).collect()}
    assert means == pytest.approx(
        {"Sociedade Anônima Aberta": 1000000.005, "Sociedade Limitada": 10000.005, "Empresário Individual": 500.50}
    )
    bands = [r.qtd for r in reports.capital_band_counts(joined).orderBy("ordem").collect()]
    assert bands == [2, 1, 1, 1]
    assert sum(bands) == joined.count()


def test_summary_empty(spark, tables):
    empty = silver.loaded_companies(tables["empresas"]).limit(0)
    s = reports.executive_summary(empty).first()
    assert (s.total, s.soma, s.maximo, s.media, s.soma_txt) == (0, None, None, None, None)
