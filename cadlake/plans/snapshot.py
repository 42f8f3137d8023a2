"""Loading one monthly snapshot from its archives into published tables.

The steps mirror how the registry is consumed: code tables first, then the
companies table, then the gold join.  Each table is published whole (see
:mod:`cadlake.sinks.tables`); a failed or empty step leaves the previous
version live.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.functions.fill import DEFAULT_SEED
from cadlake.layouts import BRANCH_FIELDS, CODE_FIELDS, COMPANY_FIELDS, GOLD_SCHEMA
from cadlake.plans import gold as gold_plan
from cadlake.plans import silver
from cadlake.plans.loading import folder_files, land_resumable
from cadlake.sinks import tables as sink
from cadlake.sources import archives

# Archive file names of the three code tables and the tables they load.
CODE_ARCHIVES = {
    "Cnaes.zip": "cnaes_referencia",
    "Municipios.zip": "municipios_referencia",
    "Naturezas.zip": "naturezas_referencia",
}


# Branch fields that the typed branch rows are made from.
GOLD_BRANCH_FIELDS = ["cnpj_basico", "cnpj_ordem", "data_abertura", "cnae_fiscal", "cod_municipio"]


@dataclass
class StepReport:
    """Row counts a step read and wrote, and the archives it could not read."""

    counts: dict[str, int] = field(default_factory=dict)
    messages: list[str] = field(default_factory=list)


def company_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Company archives of a snapshot folder, by name; raises when there are none."""
    return archives.discover_company_archives(folder_files(spark, folder))


def load_companies(
    spark: SparkSession,
    folder: str,
    root: str,
    work_dir: str,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Land every company archive (resumably) and publish ``empresas_amostra``.

    Returns the published table and the per-archive status.  Unreadable
    archives contribute no rows and a 'falha' status row.
    """
    files = company_archive_files(spark, folder)
    landed = land_resumable(spark, files, COMPANY_FIELDS, work_dir)
    table = silver.loaded_companies(landed.records, seed=seed)
    sink.publish(table, root, "empresas_amostra")
    return sink.read_table(spark, root, "empresas_amostra"), landed.status


def load_dimensions(
    spark: SparkSession, folder: str, root: str, work_dir: str
) -> tuple[DataFrame, StepReport]:
    """Load the code tables present in ``folder``; a missing archive is reported and skipped.

    Returns all loaded rows tagged with ``tabela`` and a report of the row
    count of each table.
    """
    listing = folder_files(spark, folder).withColumn("_nome", archives.file_name("caminho"))
    present = {r["_nome"]: r["caminho"] for r in listing.filter(F.col("_nome").isin(list(CODE_ARCHIVES))).collect()}
    report = StepReport()
    loaded = []
    for archive_name, table_name in CODE_ARCHIVES.items():
        if archive_name not in present:
            report.messages.append(f"{archive_name}: missing, {table_name} skipped")
            continue
        files = listing.filter(F.col("caminho") == present[archive_name])
        landed = land_resumable(spark, files, CODE_FIELDS, f"{work_dir}/{table_name}")
        if failed := landed.unread():
            report.messages.append(f"{failed[0]}, {table_name} skipped")
            continue
        path = sink.publish(silver.reference_table(landed.records), root, table_name)
        table = spark.read.parquet(path)
        report.counts[table_name] = table.count()
        loaded.append(table.select(F.lit(table_name).alias("tabela"), "codigo", "descricao"))
    if not loaded:
        raise archives.ArchiveError("no code-table archive could be loaded")
    out = loaded[0]
    for t in loaded[1:]:
        out = out.unionByName(t)
    return out, report


def build_gold(
    spark: SparkSession,
    company_files: DataFrame,
    branch_files: DataFrame,
    root: str,
    work_dir: str,
    max_rows: int | None = None,
) -> tuple[DataFrame, StepReport]:
    """Land company and branch archives, join them and publish ``empresas_gold``.

    The gold table is published only when every archive was read and the join
    has rows; otherwise the live table stays.  ``max_rows`` limits the records
    read per archive; all are read without it.  The report holds the records
    read from each side, the rows the join produced and the rows written, and
    names the archives that could not be read.
    """
    companies = land_resumable(spark, company_files, COMPANY_FIELDS, f"{work_dir}/empresas", max_rows=max_rows)
    branches = land_resumable(spark, branch_files, BRANCH_FIELDS, f"{work_dir}/estabelecimentos", max_rows=max_rows, columns=GOLD_BRANCH_FIELDS)
    unread = companies.unread() + branches.unread()
    written = 0
    if not unread:
        joined = gold_plan.build_gold(companies.records, branches.records)
        _, written = sink.publish_if_not_empty(joined, root, "empresas_gold")

    def _read(status: DataFrame) -> int:
        row = status.filter(F.col("status") == "ok").agg(F.sum("registros")).first()
        return int(row[0] or 0)

    report = StepReport(
        messages=unread,
        counts={
            "empresas_lidas": _read(companies.status),
            "estabelecimentos_lidos": _read(branches.status),
            "linhas_cruzadas": written,
            "linhas_gravadas": written,
        }
    )
    if sink.table_exists(root, "empresas_gold"):
        return sink.read_table(spark, root, "empresas_gold"), report
    return spark.createDataFrame([], GOLD_SCHEMA), report


def audit_frame(spark: SparkSession, report: StepReport) -> DataFrame:
    """A step report as rows ``(etapa, linhas)``."""
    return spark.createDataFrame(sorted(report.counts.items()), "etapa string, linhas bigint")


def refresh_snapshot(
    spark: SparkSession, folder: str, root: str, work_dir: str, agora: dt.datetime | None = None
) -> DataFrame:
    """Code tables, companies and gold for one snapshot folder; one row per published table.

    Every step publishes its table whole.  Landing is resumable in every step,
    so rerunning with the same ``work_dir`` after a stop continues with the
    archives not yet landed and republishes.  The companies table and gold share
    one landing of the company archives.
    """
    _, dims = load_dimensions(spark, folder, root, f"{work_dir}/dimensoes")
    companies, _ = load_companies(spark, folder, root, f"{work_dir}/empresas")
    listing = folder_files(spark, folder)
    branch_files = listing.filter(
        F.upper(archives.file_name("caminho")).startswith("ESTABELE")
        & F.upper(archives.file_name("caminho")).endswith(".ZIP")
    )
    company_files = archives.discover_company_archives(listing)
    gold, _ = build_gold(spark, company_files, branch_files, root, work_dir)
    counts = dict(dims.counts)
    counts["empresas_amostra"] = companies.count()
    counts["empresas_gold"] = gold.count()
    return spark.createDataFrame(sorted(counts.items()), "tabela string, linhas bigint")
