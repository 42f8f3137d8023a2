"""How companies and their branches fit together, and how companies change between snapshots.

Rows are reduced per company key before any join, so a chain that holds a large
share of all branches reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions import null_tokens, strip_leading_zeros
from cadlake.layouts import MONEY_TOTAL, SOURCE_COLUMN

HEAD_OFFICE = "0001"


def _keys(bronze: DataFrame) -> DataFrame:
    return bronze.select(strip_leading_zeros(null_tokens("cnpj_basico")).alias("cnpj_basico"), SOURCE_COLUMN)


def branch_counts(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """``registros`` (company rows) and ``estabelecimentos`` (branch rows, 0 if none) of every company key."""
    own = _keys(companies).filter("cnpj_basico IS NOT NULL").groupBy("cnpj_basico").agg(F.count("*").alias("registros"))
    theirs = _keys(branches).groupBy("cnpj_basico").agg(F.count("*").alias("estabelecimentos"))
    return own.join(theirs, "cnpj_basico", "left").fillna(0, ["estabelecimentos"])


def branches_per_company(counts: DataFrame) -> DataFrame:
    """Per branch count: the companies that have it and the gold rows they make."""
    return counts.groupBy("estabelecimentos").agg(
        F.count("*").alias("empresas"), F.sum(F.col("registros") * F.col("estabelecimentos")).alias("linhas_gold")
    )


def orphans(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows that the gold join loses, per side, key and archive.

    A null key matches nothing, so its rows are always among them.
    """
    sides = {"empresa": _keys(companies), "estabelecimento": _keys(branches)}

    def without_partner(side: str, other: str) -> DataFrame:
        counted = sides[side].groupBy("cnpj_basico", SOURCE_COLUMN).agg(F.count("*").alias("linhas"))
        lost = counted.join(sides[other].select("cnpj_basico").distinct(), "cnpj_basico", "left_anti")
        return lost.select(F.lit(side).alias("lado"), "cnpj_basico", SOURCE_COLUMN, "linhas")

    return without_partner("empresa", "estabelecimento").unionByName(without_partner("estabelecimento", "empresa"))


def orphans_by_archive(lost: DataFrame) -> DataFrame:
    """Orphan keys (a null key is none) and orphan rows per side and archive."""
    return lost.groupBy("lado", SOURCE_COLUMN).agg(F.count("cnpj_basico").alias("chaves"), F.sum("linhas").alias("linhas"))


def capital_by_state(silver_companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Companies and share capital per state of the head office.

    Other branches add nothing; repeated company or head-office records count
    each time, as they do in gold.
    """
    capital = silver_companies.filter("capital_social > 0").groupBy("cnpj_basico").agg(F.sum("capital_social").cast(MONEY_TOTAL).alias("capital"))
    heads = branches.filter(F.col("cnpj_ordem") == HEAD_OFFICE).select(
        strip_leading_zeros(null_tokens("cnpj_basico")).alias("cnpj_basico"), null_tokens("uf").alias("uf")
    )
    heads = heads.filter("uf IS NOT NULL").groupBy("cnpj_basico", "uf").agg(F.count("*").cast("decimal(10,0)").alias("registros"))
    return heads.join(capital, "cnpj_basico").groupBy("uf").agg(
        F.count("*").alias("empresas"), F.sum(F.col("capital") * F.col("registros")).cast(MONEY_TOTAL).alias("capital_social")
    )


def snapshot_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Companies that are new, gone or changed between two snapshots of cleaned company rows.

    A company's records are compared as sets, whole and column by column: one
    pass finds for every distinct value which snapshots hold it, so no company's
    records are ever gathered.  Rows without a key are left out.
    """
    fields = ["razao_social", "natureza_juridica", "capital_social"]
    key = "cnpj_basico"
    rows = earlier.select(key, *fields, F.lit(True).alias("antes")).unionByName(later.select(key, *fields, F.lit(False).alias("antes")))
    sets = [[key, *fields], *([key, f] for f in fields)]
    values = (
        rows.filter(F.col(key).isNotNull())
        .groupingSets(sets, key, *fields)
        .agg(F.bool_or("antes").alias("antes"), F.bool_or(~F.col("antes")).alias("depois"), *[F.grouping(f).alias(f"sem_{f}") for f in fields])
    )
    differs = F.col("antes") != F.col("depois")

    def differs_in(*kept: str):
        return F.bool_or(differs & F.expr(" AND ".join(f"sem_{f} = {int(f not in kept)}" for f in fields)))

    companies = values.groupBy(key).agg(
        F.bool_or("antes").alias("antes"), F.bool_or("depois").alias("depois"), differs_in(*fields).alias("mudou"), *[differs_in(f).alias(f) for f in fields]
    )
    both = F.col("antes") & F.col("depois")
    return companies.filter("mudou").select(
        key,
        F.when(both, "alterada").when(F.col("depois"), "nova").otherwise("removida").alias("mudanca"),
        F.when(both, F.col("razao_social")).alias("nome_mudou"),
        F.when(both, F.col("natureza_juridica")).alias("natureza_mudou"),
        F.when(both, F.col("capital_social")).alias("capital_mudou"),
    )
