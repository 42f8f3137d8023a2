"""Ready-made jobs over a snapshot folder of landed registry tables.

Each job takes a session and the folder holding the snapshot's bronze tables
(``empresas``, ``estabelecimentos``, ``cnaes``, ``municipios``, ``naturezas``,
the account tables and ``pacotes``, one Parquet table each) and returns a lazy
DataFrame.  Jobs that publish tables write below the session's shared folder
unless a ``root`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.layouts import CODE_FIELDS, COMPANY_FIELDS
from cadlake.plans import accounts, companies, dashboard, forecast, gold, industries, profiles, quality, reports, silver
from cadlake.sinks import export
from cadlake.sources import archives
from cadlake.session import scratch_path, staged
from cadlake.sinks import tables as table_sink
from cadlake.sources.tables import query_tables, snapshot_table

# The branch-heaviest city name of the snapshot, used by the single-city slice.
BUSIEST_CITY = "PORTO VELHACO DA SERRA"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return snapshot_table(spark, folder, name)


# ---------------------------------------------------------------- silver / gold


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned company rows."""
    return silver.silver_companies(_t(spark, folder, "empresas"))


def silver_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned branch rows."""
    return silver.silver_branches(_t(spark, folder, "estabelecimentos"))


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The gold join computed from the landed bronze tables (nothing written)."""
    return gold.build_gold(_t(spark, folder, "empresas"), _t(spark, folder, "estabelecimentos"))


def reference(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A typed code table (integer code, description as loaded)."""
    return silver.reference_table(_t(spark, folder, name))


def loaded_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The companies table as loaded: cleaned fields and a repeatable opening date."""
    return silver.loaded_companies(_t(spark, folder, "empresas"))


# ------------------------------------------------------------------- dashboard


def market_slice(
    spark: SparkSession,
    folder: str,
    setor: str = dashboard.ALL_INDUSTRIES,
    cidade: str = dashboard.ALL_CITIES,
) -> DataFrame:
    """The dashboard slice, optionally filtered by exact industry and city names."""
    return dashboard.market_slice(
        gold_rows(spark, folder),
        reference(spark, folder, "cnaes"),
        reference(spark, folder, "municipios"),
        setor=setor,
        cidade=cidade,
    )


def market_slice_by_city(spark: SparkSession, folder: str, cidade: str = BUSIEST_CITY) -> DataFrame:
    """The slice of one city name (namesakes included)."""
    return market_slice(spark, folder, cidade=cidade)


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the whole slice with display texts."""
    return dashboard.market_kpis(market_slice(spark, folder))


def capped_market_kpis(spark: SparkSession, folder: str, cap: int = 30_000) -> DataFrame:
    """Headline figures over a repeatable cap of the slice."""
    return dashboard.capped_market_kpis(market_slice(spark, folder), cap)


def opening_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per opening year."""
    return dashboard.opening_year_counts(market_slice(spark, folder))


def top_cities_share(spark: SparkSession, folder: str) -> DataFrame:
    """The ten city names with most capital and their shares of those ten."""
    return dashboard.top_cities_share(market_slice(spark, folder))


def capital_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Capital per city name."""
    return dashboard.capital_by_city(market_slice(spark, folder))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty slice rows with most capital."""
    return dashboard.top_companies(market_slice(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct industry and city descriptions for the dashboard selectors."""
    return dashboard.filter_options(reference(spark, folder, "cnaes"), reference(spark, folder, "municipios"))


def kpis_by_filter_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for every selectable (industry, city) pair."""
    return dashboard.kpis_by_filter_choice(market_slice(spark, folder))


def approx_companies_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct companies per city name."""
    return dashboard.approx_companies_by_city(silver_companies(spark, folder), silver_branches(spark, folder), reference(spark, folder, "municipios"))


def dashboard_page(
    spark: SparkSession,
    folder: str,
    setor: str = dashboard.ALL_INDUSTRIES,
    cidade: str = dashboard.ALL_CITIES,
    root: str | None = None,
) -> DataFrame:
    """The whole dashboard page of one filter choice, read from the published gold table.

    Gold is taken from ``root`` and published there first if it is missing.
    The ranking's full rows are published as ``painel_ranking``.
    """
    root = root or scratch_path(spark, "tables")
    if not table_sink.table_exists(root, "empresas_gold"):
        table_sink.publish(gold_rows(spark, folder), root, "empresas_gold")
    published = table_sink.read_table(spark, root, "empresas_gold")
    chosen = dashboard.market_slice(published, reference(spark, folder, "cnaes"), reference(spark, folder, "municipios"), setor, cidade)
    table_sink.publish(dashboard.top_companies(chosen), root, "painel_ranking")
    cells = staged(dashboard.page_cells(chosen), "page-cells")
    return dashboard.dashboard_page(cells, table_sink.read_table(spark, root, "painel_ranking"))


# ------------------------------------------------------- companies and branches


def branches_per_company(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How many companies have how many branches; publishes each company's count as ``filiais_por_empresa``."""
    root = root or scratch_path(spark, "tables")
    table_sink.publish(companies.branch_counts(_t(spark, folder, "empresas"), _t(spark, folder, "estabelecimentos")), root, "filiais_por_empresa")
    return companies.branches_per_company(table_sink.read_table(spark, root, "filiais_por_empresa"))


def gold_orphans(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Records the gold join loses; publishes them as ``orfaos`` and their counts as ``orfaos_por_arquivo``."""
    root = root or scratch_path(spark, "tables")
    table_sink.publish(companies.orphans(_t(spark, folder, "empresas"), _t(spark, folder, "estabelecimentos")), root, "orfaos")
    lost = table_sink.read_table(spark, root, "orfaos")
    table_sink.publish(companies.orphans_by_archive(lost), root, "orfaos_por_arquivo")
    return lost


def capital_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Companies and capital per state of the head office."""
    return companies.capital_by_state(silver_companies(spark, folder), _t(spark, folder, "estabelecimentos"))


def industry_openings_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Openings, closures and their balance per industry and year."""
    return industries.openings_closures(_t(spark, folder, "estabelecimentos"), reference(spark, folder, "cnaes"))


def industry_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Branches and companies per industry code, secondary activities included."""
    return industries.industry_presence(_t(spark, folder, "estabelecimentos"))


def industry_survival(spark: SparkSession, folder: str, until: dt.date = industries.SNAPSHOT_DAY) -> DataFrame:
    """The share of each industry's branches still open after each year."""
    return industries.survival(_t(spark, folder, "estabelecimentos"), reference(spark, folder, "cnaes"), until)


def city_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    """Industries that a city has more of than the country."""
    return industries.city_specialisation(_t(spark, folder, "estabelecimentos"), reference(spark, folder, "cnaes"), reference(spark, folder, "municipios"))


def industry_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Industries that the same branch combines, and how much more often than by chance."""
    return industries.industry_pairs(_t(spark, folder, "estabelecimentos"))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.company_profiles(_t(spark, folder, "empresas"), _t(spark, folder, "estabelecimentos"))


def company_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per company with its head office and branch counts; publishes ``perfis_empresas``."""
    root = root or scratch_path(spark, "tables")
    table_sink.publish(_profiles(spark, folder), root, "perfis_empresas")
    return table_sink.read_table(spark, root, "perfis_empresas")


def industry_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How share capital is spread over the companies of each industry."""
    return profiles.industry_concentration(_profiles(spark, folder), reference(spark, folder, "cnaes"))


def company_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that share a contact e-mail, directly or through others."""
    return profiles.company_groups(_t(spark, folder, "estabelecimentos"), profiles.latest_companies(_t(spark, folder, "empresas")))


def opening_forecast(spark: SparkSession, folder: str, corte: dt.date = forecast.FIRST_MONTH) -> DataFrame:
    """Expected branch openings per state in the twelve months from ``corte`` on."""
    return forecast.openings(_t(spark, folder, "estabelecimentos"), corte)


def cleaning_losses(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Values the cleaning cannot read, per archive and field; publishes them as ``valores_invalidos``."""
    root = root or scratch_path(spark, "tables")
    readings = quality.field_readings(_t(spark, folder, "empresas"), quality.COMPANY_READERS).unionByName(
        quality.field_readings(_t(spark, folder, "estabelecimentos"), quality.BRANCH_READERS)
    )
    table_sink.publish(readings.filter("invalido").drop("vazio", "invalido"), root, "valores_invalidos")
    return quality.cleaning_losses(readings)


# --------------------------------------------------------------------- reports

LEGAL_FORM_CAPITAL = """
WITH funded AS (
  SELECT natureza_juridica AS codigo, capital_social FROM empresas_amostra WHERE capital_social > :minimo
)
SELECT descricao AS natureza, capital_social FROM funded JOIN naturezas_referencia USING (codigo)
"""


def published_sql(
    spark: SparkSession, folder: str, statement: str = LEGAL_FORM_CAPITAL, values: dict | None = None, root: str | None = None
) -> DataFrame:
    """The rows of an analyst's read-only SQL statement with named parameters.

    It can name every table a refresh publishes: those under ``root``, or the
    same tables derived from the landed ones when no ``root`` is given.
    """
    if root:
        names = [*silver.REFERENCE_TABLES.values(), "empresas_amostra", "empresas_gold"]
        tables = {name: table_sink.read_table(spark, root, name) for name in names if table_sink.table_exists(root, name)}
    else:
        tables = {published: reference(spark, folder, landed) for landed, published in silver.REFERENCE_TABLES.items()}
        tables |= {"empresas_amostra": loaded_companies(spark, folder), "empresas_gold": gold_rows(spark, folder)}
    return query_tables(spark, tables, statement, {"minimo": 0} if values is None else values)


def _legal_form_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.legal_form_rows(
        loaded_companies(spark, folder),
        silver.trimmed_reference_table(_t(spark, folder, "naturezas")),
    )


def legal_form_top_means(spark: SparkSession, folder: str) -> DataFrame:
    """The ten legal forms with the highest mean capital."""
    return reports.legal_form_top_means(_legal_form_rows(spark, folder))


def mean_capital_by_legal_form(spark: SparkSession, folder: str) -> DataFrame:
    """Mean capital per legal form."""
    return reports.mean_capital_by_legal_form(_legal_form_rows(spark, folder))


def capital_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per capital band over companies with a known legal form."""
    return reports.capital_band_counts(_legal_form_rows(spark, folder))


def legal_form_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Companies per legal form and capital band."""
    return reports.legal_form_band_matrix(_legal_form_rows(spark, folder))


def executive_summary(
    spark: SparkSession, folder: str, agora: dt.datetime = reports.DEFAULT_REPORT_TIME
) -> DataFrame:
    """Totals over all loaded companies with positive capital."""
    return reports.executive_summary(loaded_companies(spark, folder), agora)


def dimension_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and unparseable codes of the three code tables."""
    return quality.dimension_code_check(
        {name: _t(spark, folder, name) for name in ("cnaes", "municipios", "naturezas")}
    )


# -------------------------------------------------------------------- accounts


def validate_account_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each sign-up request with its verdict."""
    out = accounts.validate_account_requests(_t(spark, folder, "usuarios"), _t(spark, folder, "cadastros"))
    return out.select("pedido_id", "email", "valido", "motivo")


def register_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the sign-up batch and publish the new accounts table; returns it."""
    root = root or scratch_path(spark, "accounts")
    new_table, rejected = accounts.register_accounts(
        _t(spark, folder, "usuarios"), _t(spark, folder, "cadastros")
    )
    table_sink.publish(rejected, root, "cadastros_rejeitados")
    table_sink.publish(new_table, root, "usuarios")
    return table_sink.read_table(spark, root, "usuarios")


def insert_if_absent(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sign-ups whose e-mail is new, first request per e-mail; publishes the others as ``pedidos_recusados``."""
    root = root or scratch_path(spark, "accounts")
    inserted, rejected = accounts.insert_new_emails(_t(spark, folder, "usuarios"), _t(spark, folder, "cadastros"))
    table_sink.publish(rejected.drop("senha"), root, "pedidos_recusados")
    return inserted


def erase_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Erase the requested accounts and publish the new table; returns it.

    Older versions of the table still hold the erased rows.  Those that this
    process wrote are removed.  The others belong to whoever keeps the folder;
    their paths are published as ``versoes_a_apagar``.
    """
    root = root or scratch_path(spark, "accounts")
    current = _t(spark, folder, "usuarios")
    table_sink.publish(accounts.erase_accounts(current, _t(spark, folder, "exclusoes")), root, "usuarios")
    left = [(path,) for path in table_sink.superseded_versions(root, "usuarios") if not table_sink.drop_version(path)]
    table_sink.publish(spark.createDataFrame(left, "caminho string"), root, "versoes_a_apagar")
    return table_sink.read_table(spark, root, "usuarios")


def erasure_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Records that still name people who asked for erasure."""
    return accounts.erasure_leftovers(_t(spark, folder, "usuarios"), _t(spark, folder, "cadastros"), _t(spark, folder, "exclusoes"))


def lookup_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts named by the erasure requests."""
    return accounts.lookup_accounts(_t(spark, folder, "usuarios"), _t(spark, folder, "exclusoes"))




# ------------------------------------------------------- archives in a file table
#
# ``pacotes`` holds the files of a snapshot folder as rows (path, time, size,
# bytes), the shape Spark's binaryFile source gives a folder.

MONTHLY_ARCHIVE = "2026-02.zip"
SAMPLE_MEMBER = "2026-02/Empresas*.zip"
LEGAL_FORMS_MEMBER = "2026-02/Naturezas.zip"
SAMPLE_ROWS = 20_000


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "pacotes")


def archive_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Company archives of the snapshot, picked by name."""
    return archives.discover_company_archives(_files(spark, folder)).select("caminho")


def tolerant_archive_scan(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One status row per company archive; unreadable ones do not stop the scan.

    Publishes the records of the readable archives as ``registros_lidos``.
    """
    root = root or scratch_path(spark, "tables")
    found = archives.discover_company_archives(_files(spark, folder))
    tagged = staged(archives.scan_with_status(archives.one_task_per_file(found)), "archives")
    status = archives.statuses(tagged)
    table_sink.publish(archives.promote(tagged, status), root, "registros_lidos")
    return status


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the first member of every complete ZIP archive among the files.

    An archive with a complete directory whose member cannot be read fails the scan.
    """
    return archives.scan_records(archives.one_task_per_file(_files(spark, folder)), only_archives=True)


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).filter(archives.file_name("caminho") == F.lit(MONTHLY_ARCHIVE))


def nested_zip_scan(spark: SparkSession, folder: str, member: str = SAMPLE_MEMBER) -> DataFrame:
    """Records of the inner archive ``member`` of every monthly outer archive."""
    return archives.scan_records(archives.one_task_per_file(_monthly(spark, folder)), archives.NESTED, member)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the plain CSV files (``*.txt``) among the files."""
    plain = _files(spark, folder).filter(F.col("caminho").endswith(".txt"))
    return archives.scan_records(archives.one_task_per_file(plain), archives.PLAIN)


def _first_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder).orderBy("caminho").limit(1)


def load_company_sample(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """First 20,000 company records of the monthly archive; publishes ``empresas_amostra``."""
    root = root or scratch_path(spark, "tables")
    records = archives.scan_records(_first_monthly(spark, folder), archives.NESTED, SAMPLE_MEMBER, SAMPLE_ROWS)
    sample = silver.sample_companies(archives.project_layout(records, COMPANY_FIELDS, None))
    table_sink.publish(sample, root, "empresas_amostra")
    return table_sink.read_table(spark, root, "empresas_amostra")


def load_legal_forms(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Legal forms of the monthly archive, descriptions trimmed; publishes ``naturezas_referencia``."""
    root = root or scratch_path(spark, "tables")
    records = archives.scan_records(_first_monthly(spark, folder), archives.NESTED, LEGAL_FORMS_MEMBER)
    forms = silver.trimmed_reference_table(archives.project_layout(records, CODE_FIELDS, None))
    table_sink.publish(forms, root, "naturezas_referencia")
    return table_sink.read_table(spark, root, "naturezas_referencia")


# ---------------------------------------------------------------------- export


def csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the whole dashboard slice as ';' CSV with headers, then read it back as text."""
    target = target or scratch_path(spark, "export")
    export.write_csv(market_slice(spark, folder), target)
    return export.read_csv_text(spark, target, dashboard.SLICE_COLUMNS)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "dt"}]
