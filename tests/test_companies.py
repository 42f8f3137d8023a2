"""Snapshot comparison, the dashboard page and SQL over published tables on small rows."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from cadlake import jobs
from cadlake.plans import companies
from cadlake.sinks import tables as sink
from cadlake.sources.tables import query_tables

SILVER = "cnpj_basico string, razao_social string, natureza_juridica int, capital_social decimal(18,2)"


def _changes(spark, before, after):
    frames = [spark.createDataFrame([(k, n, f, Decimal(c)) for k, n, f, c in rows], SILVER) for rows in (before, after)]
    return {r[0]: tuple(r)[1:] for r in companies.snapshot_changes(*frames).collect()}


def test_snapshot_changes_compares_sets(spark):
    before = [("1", "A", 1, 5), ("1", "A", 1, 5), ("2", "B", 1, 5), ("3", None, 1, 5), ("4", "D", 1, 5), ("5", "E", 1, 1), ("5", "F", 2, 1), (None, "X", 1, 1)]
    after = [("1", "A", 1, 5), ("2", "B2", 1, 6), ("3", None, 1, 5), ("6", "G", 1, 5), ("5", "E", 2, 1), ("5", "F", 1, 1)]
    found = _changes(spark, before, after)
    assert found == {
        "2": ("alterada", True, False, True),
        "4": ("removida", None, None, None),
        "6": ("nova", None, None, None),
        "5": ("alterada", False, False, False),  # the same values, paired differently
    }
    swapped = {"nova": "removida", "removida": "nova", "alterada": "alterada"}
    assert _changes(spark, after, before) == {k: (swapped[v[0]], *v[1:]) for k, v in found.items()}


def test_page_repeats_the_single_figures(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    page = {}
    for r in jobs.dashboard_page(spark, folder, root=tmp_dir).orderBy("painel", "ordem").collect():
        page.setdefault(r["painel"], []).append(r)
    kpis = jobs.market_kpis(spark, folder).first()
    assert [(r["rotulo"], r["texto"]) for r in page["kpis"]] == [(n, kpis[f"{n}_txt"]) for n in ("empresas", "capital_total", "capital_medio")]
    assert page["kpis"][0]["valor"] == kpis["empresas"] and page["kpis"][1]["valor"] == kpis["capital_total"]
    years = {str(r["ano"]): r["qtd"] for r in jobs.opening_year_counts(spark, folder).collect()}
    assert {r["rotulo"]: r["valor"] for r in page["aberturas"]} == years
    assert [r["rotulo"] for r in page["aberturas"]] == sorted(years)
    cities = sorted(jobs.top_cities_share(spark, folder).collect(), key=lambda r: (-r["capital_social"], r["cidade"]))
    assert [(r["rotulo"], r["valor"]) for r in page["cidades"]] == [(r["cidade"], r["capital_social"]) for r in cities]
    top = sink.read_table(spark, tmp_dir, "painel_ranking")
    assert top.columns == ["razao_social", "capital_social", "data_abertura", "setor", "cidade", "ano"]
    assert len(page["ranking"]) == top.count() == 20
    assert page["ranking"][0]["texto"] == f"R$ {page['ranking'][0]['valor']}"
    assert [r["ordem"] for r in page["ranking"]] == list(range(1, 21))
    assert jobs.dashboard_page(spark, folder, cidade="D'OESTE' OR 1=1", root=tmp_dir).count() == 0


def test_statement_values_are_data_and_writes_are_refused(spark):
    people = spark.createDataFrame([("D'OESTE", 1), ("x' OR '1'='1", 2)], "cidade string, n int")
    statement = "SELECT n FROM cidades WHERE cidade = :cidade;"
    for value, n in (("D'OESTE", [1]), ("x' OR '1'='1", [2]), ("' OR 1=1 --", [])):
        assert [r["n"] for r in query_tables(spark, {"cidades": people}, statement, {"cidade": value}).collect()] == n
    with pytest.raises(ParseException):
        query_tables(spark, {"cidades": people}, "DROP VIEW cidades")


def test_invalid_values_are_set_aside(spark, data_dir, tmp_dir):
    losses = jobs.cleaning_losses(spark, os.path.join(data_dir, "sf0.001"), root=tmp_dir).groupBy().sum("invalidos").first()[0]
    aside = sink.read_table(spark, tmp_dir, "valores_invalidos")
    assert aside.columns == ["arquivo", "cnpj_basico", "campo", "valor"]
    assert aside.count() == losses > 0
