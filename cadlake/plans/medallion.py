"""Bronze, silver and gold layers of one snapshot.

* bronze: every archive record as text, tagged with its archive, exactly as
  landed (only archives read to the end are promoted);
* silver: typed and cleaned companies, branches and code tables;
* gold: companies joined to branches, one row per branch.

Each layer reads the published version of the layer below, so the layers can
be rebuilt one at a time, and every table is published whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.layouts import BRANCH_FIELDS, CODE_FIELDS, COMPANY_FIELDS
from cadlake.plans import gold as gold_plan
from cadlake.plans import silver
from cadlake.plans.loading import folder_files, land_resumable
from cadlake.sinks import tables as sink
from cadlake.sources import archives

# Which archives feed each bronze table, by upper-cased file-name prefix.
BRONZE_SOURCES = {
    "empresas": ("EMPRE", COMPANY_FIELDS),
    "estabelecimentos": ("ESTABELE", BRANCH_FIELDS),
    "cnaes": ("CNAE", CODE_FIELDS),
    "municipios": ("MUNIC", CODE_FIELDS),
    "naturezas": ("NATUREZ", CODE_FIELDS),
}


def _archives_for(listing: DataFrame, marker: str) -> DataFrame:
    name = F.upper(archives.file_name("caminho"))
    return listing.filter(name.endswith(F.lit(".ZIP")) & name.contains(F.lit(marker)))


def land_bronze(spark: SparkSession, folder: str, root: str, work_dir: str) -> dict[str, DataFrame]:
    """Land every archive kind found in ``folder`` and publish ``bronze_<name>`` tables."""
    listing = folder_files(spark, folder)
    out = {}
    for name, (marker, fields) in BRONZE_SOURCES.items():
        files = _archives_for(listing, marker)
        if files.isEmpty():
            continue
        landed = land_resumable(spark, files, fields, f"{work_dir}/{name}")
        sink.publish(landed.records, root, f"bronze_{name}")
        sink.publish(landed.status, root, f"bronze_{name}_status")
        out[name] = sink.read_table(spark, root, f"bronze_{name}")
    return out


def build_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Publish ``silver_<name>`` from the live bronze tables."""
    out = {}
    steps = {
        "empresas": silver.silver_companies,
        "estabelecimentos": silver.silver_branches,
        "cnaes": silver.reference_table,
        "municipios": silver.reference_table,
        "naturezas": silver.trimmed_reference_table,
    }
    for name, step in steps.items():
        if not sink.table_exists(root, f"bronze_{name}"):
            continue
        sink.publish(step(sink.read_table(spark, root, f"bronze_{name}")), root, f"silver_{name}")
        out[name] = sink.read_table(spark, root, f"silver_{name}")
    return out


def _all_read(spark: SparkSession, root: str) -> bool:
    """Whether every company and branch archive of the live bronze tables was read."""
    status = [sink.read_table(spark, root, f"bronze_{name}_status") for name in ("empresas", "estabelecimentos")]
    return status[0].unionByName(status[1]).filter(F.col("status") != archives.OK).isEmpty()


def build_gold(spark: SparkSession, root: str) -> DataFrame | None:
    """Publish ``gold_empresas`` from the live silver tables.

    The live table stays as it is while an archive could not be read, or when
    the join has no rows.
    """
    if not _all_read(spark, root):
        return sink.read_table(spark, root, "gold_empresas") if sink.table_exists(root, "gold_empresas") else None
    joined = gold_plan.gold_from_silver(
        sink.read_table(spark, root, "silver_empresas"),
        sink.read_table(spark, root, "silver_estabelecimentos"),
    )
    sink.publish_if_not_empty(joined, root, "gold_empresas")
    return sink.read_table(spark, root, "gold_empresas") if sink.table_exists(root, "gold_empresas") else None


def refresh_layers(spark: SparkSession, folder: str, root: str, work_dir: str) -> DataFrame:
    """Rebuild all three layers; one row per published table ``(camada, tabela, linhas)``."""
    rows = []
    for name, df in land_bronze(spark, folder, root, work_dir).items():
        rows.append(("bronze", f"bronze_{name}", df.count()))
    for name, df in build_silver(spark, root).items():
        rows.append(("silver", f"silver_{name}", df.count()))
    g = build_gold(spark, root)
    if g is not None:
        rows.append(("gold", "gold_empresas", g.count()))
    return spark.createDataFrame(rows, "camada string, tabela string, linhas bigint")
