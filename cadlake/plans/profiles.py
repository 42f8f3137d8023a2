"""One row per company: its latest record, its head office and its branch counts.

The registry repeats records and lets them contradict each other.  Figures per
company, capital above all, are right only over rows that hold each company once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions import null_tokens, strip_leading_zeros, trim_text
from cadlake.layouts import MONEY_TOTAL, SOURCE_COLUMN
from cadlake.operators.components import connected_components
from cadlake.plans import silver
from cadlake.plans.companies import HEAD_OFFICE
from cadlake.plans.industries import ACTIVE
from cadlake.session import staged

KEY = "cnpj_basico"
COMPANY_STATE = ["razao_social", "natureza_juridica", "capital_social"]
HEAD_OFFICE_STATE = ["data_abertura", "cnae_fiscal", "cod_municipio", "uf"]


def _by_recency(fields: list[str]) -> Column:
    """A record that compares greater the later it is.

    The longer archive name is later (10 follows 9), then the greater name; within
    an archive the greater values win, so that repeated runs agree.
    """
    return F.struct(F.length(SOURCE_COLUMN).alias("name_length"), SOURCE_COLUMN, *fields)


def latest_companies(bronze: DataFrame) -> DataFrame:
    """Name, legal form and capital of every company key, together from its latest record."""
    rows = silver.silver_companies(bronze).filter(F.col(KEY).isNotNull())
    latest = rows.groupBy(KEY).agg(F.max(_by_recency(COMPANY_STATE)).alias("latest"))
    return latest.select(KEY, *(F.col(f"latest.{f}").alias(f) for f in COMPANY_STATE))


def company_profiles(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per company key of ``companies`` (both tables as landed).

    Adds the latest head-office record, all null without one, and how many
    branches the company has and had active.  Rows are reduced per branch number
    before they are reduced per company, so a large chain spreads over tasks and
    meets its company as one row.
    """
    active = F.col("situacao_cadastral").eqNullSafe(ACTIVE)
    rows = silver.silver_branches(branches, null_tokens("uf").alias("uf"), active.alias("ativo")).filter(F.col(KEY).isNotNull())
    head = F.max(F.when(F.col("cnpj_ordem") == HEAD_OFFICE, _by_recency(HEAD_OFFICE_STATE)))
    each = rows.groupBy(KEY, "cnpj_ordem").agg(F.bool_or("ativo").alias("ativo"), head.alias("head"))
    counted = each.groupBy(KEY).agg(
        F.max("head").alias("head"),
        F.count("cnpj_ordem").alias("estabelecimentos"),
        F.count_if(F.col("ativo") & F.col("cnpj_ordem").isNotNull()).alias("ativos"),
    )
    return (
        latest_companies(companies)
        .join(counted, KEY, "left")
        .fillna(0, ["estabelecimentos", "ativos"])
        .select(KEY, *COMPANY_STATE, *(F.col(f"head.{f}").alias(f) for f in HEAD_OFFICE_STATE), "estabelecimentos", "ativos")
    )


def industry_concentration(profiles: DataFrame, cnaes: DataFrame) -> DataFrame:
    """How share capital is spread over the companies of each industry description.

    Gives the median capital, the largest company's share and the
    Herfindahl index (the sum of squared shares).  Companies are counted per
    industry and amount first: the windows sort distinct amounts, not companies.
    """
    amounts = profiles.filter("capital_social > 0").groupBy(F.col("cnae_fiscal").alias("codigo"), "capital_social").agg(F.count("*").alias("n"))
    names = cnaes.select("codigo", F.col("descricao").alias("setor")).dropna().distinct()
    named = amounts.join(names, "codigo").groupBy("setor", "capital_social").agg(F.sum("n").alias("n"))
    industry = Window.partitionBy("setor")
    value = (F.col("capital_social") * F.col("n").cast("decimal(10,0)")).cast(MONEY_TOTAL)
    placed = named.select(
        "setor",
        "capital_social",
        "n",
        value.alias("value"),
        F.sum("n").over(industry.orderBy("capital_social").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to_here"),
        F.sum("n").over(industry).alias("empresas"),
        F.sum(value).over(industry).cast(MONEY_TOTAL).alias("total"),
    )

    def ranked(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to_here") >= rank, F.col("capital_social"))).cast("double")

    share = F.col("capital_social").cast("double") / F.col("total").cast("double")
    return placed.groupBy("setor").agg(
        F.max("empresas").alias("empresas"),
        F.max("total").alias("capital_social"),
        ((ranked(F.ceil(F.col("empresas") / 2)) + ranked(F.floor(F.col("empresas") / 2) + 1)) / 2).alias("mediana"),
        F.max(share).alias("maior_parcela"),
        F.sum(F.col("n") * share * share).alias("concentracao"),
    )


def company_groups(branches: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies that share a contact e-mail, directly or through other companies.

    One row per company in a group of two or more: the group's smallest key, its
    size and its share capital (of ``companies``, which holds each key once).  Every company is linked only to the smallest one
    with the same e-mail, so an address used by very many companies (their
    accountant's, say) makes as many links as it has companies, not as many as pairs.
    """
    email = F.lower(trim_text(null_tokens("correio_eletronico")))
    used = branches.select(strip_leading_zeros(null_tokens(KEY)).alias(KEY), email.alias("email"))
    used = staged(used.filter(F.col(KEY).isNotNull() & (F.col("email") != "")).distinct(), "company-emails")
    shared = used.groupBy("email").agg(F.min(KEY).alias("v"), F.max(KEY).alias("last")).filter("v != last")
    links = used.join(shared, "email").select(F.col(KEY).alias("u"), "v")
    rest = connected_components(links).select(F.col("node").alias(KEY), F.col("root").alias("grupo"))
    members = staged(rest.unionByName(rest.select(F.col("grupo").alias(KEY), "grupo").distinct()), "company-groups")
    capital = members.join(companies.select(KEY, "capital_social"), KEY, "left")
    totals = capital.groupBy("grupo").agg(
        F.count("*").alias("empresas"), F.coalesce(F.sum("capital_social"), F.lit(0)).cast(MONEY_TOTAL).alias("capital_grupo")
    )
    return members.join(totals, "grupo").select(KEY, "grupo", "empresas", "capital_grupo")
