"""The Spark jobs agree with their plain-SQL statements (run by DuckDB) on the
small snapshot and on the copy with nulls, repeated rows and repeated keys."""

import decimal
import os

import duckdb
import pytest

from cadlake import jobs
from cadlake.plans import reference_sql as q

TABLES = ["empresas", "estabelecimentos", "cnaes", "municipios", "naturezas", "usuarios", "cadastros", "exclusoes", "pacotes"]

PAIRS = {
    "market_slice": (jobs.market_slice, q.MARKET_SLICE_SQL),
    "capital_by_city": (jobs.capital_by_city, q.CAPITAL_BY_CITY_SQL),
    "opening_year_counts": (jobs.opening_year_counts, q.OPENING_YEAR_COUNTS_SQL),
    "top_cities_share": (jobs.top_cities_share, q.TOP_CITIES_SHARE_SQL),
    "top_companies": (jobs.top_companies, q.TOP_COMPANIES_SQL),
    "capped_market_kpis": (jobs.capped_market_kpis, q.CAPPED_MARKET_KPIS_SQL),
    "kpis_by_filter_choice": (jobs.kpis_by_filter_choice, q.KPIS_BY_FILTER_CHOICE_SQL),
    "companies_by_city": (jobs.approx_companies_by_city, q.APPROX_COMPANIES_BY_CITY_SQL),
    "mean_capital_by_legal_form": (jobs.mean_capital_by_legal_form, q.MEAN_CAPITAL_BY_LEGAL_FORM_SQL),
    "legal_form_top_means": (jobs.legal_form_top_means, q.LEGAL_FORM_TOP_MEANS_SQL),
    "capital_band_counts": (jobs.capital_band_counts, q.CAPITAL_BAND_COUNTS_SQL),
    "filter_options": (jobs.filter_options, q.FILTER_OPTIONS_SQL),
    "validate_account_requests": (jobs.validate_account_requests, q.VALIDATE_ACCOUNT_REQUESTS_SQL),
    "insert_if_absent": (jobs.insert_if_absent, q.NEW_EMAIL_REQUESTS_SQL),
    "erase_accounts": (jobs.erase_accounts, q.REMAINING_ACCOUNTS_SQL),
    "erasure_leftovers": (jobs.erasure_leftovers, q.ERASURE_LEFTOVERS_SQL),
    "lookup_accounts": (jobs.lookup_accounts, q.REQUESTED_ACCOUNTS_SQL),
    "archive_discovery": (jobs.archive_discovery, q.COMPANY_ARCHIVES_SQL),
    "dimension_code_check": (jobs.dimension_code_check, q.DIMENSION_CODE_CHECK_SQL),
    "branches_per_company": (jobs.branches_per_company, q.BRANCHES_PER_COMPANY_SQL),
    "gold_orphans": (jobs.gold_orphans, q.GOLD_ORPHANS_SQL),
    "capital_by_state": (jobs.capital_by_state, q.CAPITAL_BY_STATE_SQL),
    "industry_openings_closures": (jobs.industry_openings_closures, q.INDUSTRY_OPENINGS_CLOSURES_SQL),
    "industry_presence": (jobs.industry_presence, q.INDUSTRY_PRESENCE_SQL),
    "industry_survival": (jobs.industry_survival, q.INDUSTRY_SURVIVAL_SQL),
    "city_specialisation": (jobs.city_specialisation, q.CITY_SPECIALISATION_SQL),
    "company_profiles": (jobs.company_profiles, q.COMPANY_PROFILES_SQL),
    "industry_concentration": (jobs.industry_concentration, q.INDUSTRY_CONCENTRATION_SQL),
    "industry_pairs": (jobs.industry_pairs, q.INDUSTRY_PAIRS_SQL),
    "cleaning_losses": (jobs.cleaning_losses, q.CLEANING_LOSSES_SQL),
    "published_sql": (jobs.published_sql, q.LEGAL_FORM_CAPITAL_SQL),
    "legal_form_band_matrix": (jobs.legal_form_band_matrix, q.LEGAL_FORM_BAND_MATRIX_SQL),
}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snapshot(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, snapshot, name):
    folder, con = snapshot
    job, sql = PAIRS[name]
    assert _rows(job(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
