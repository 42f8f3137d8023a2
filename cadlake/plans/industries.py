"""Industries over all branches: openings, closures and survival, who is active in them, and where they gather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions import null_tokens, parse_code_or_zero, parse_compact_date, strip_leading_zeros
from cadlake.session import staged

ACTIVE, CLOSED = "02", "08"
SNAPSHOT_DAY = dt.date(2026, 2, 14)


def openings_closures(branches: DataFrame, cnaes: DataFrame) -> DataFrame:
    """Openings, closures and their balance per industry description and year.

    Branches are counted per code and year before the code table (integer
    ``codigo``, ``descricao``) is joined.  Unreadable dates count nowhere.
    """
    opened = F.year(parse_compact_date(null_tokens("data_abertura")))
    closed = F.year(F.when(F.col("situacao_cadastral") == CLOSED, parse_compact_date(null_tokens("data_situacao_cadastral"))))
    one, none = F.lit(1), F.lit(0)
    events = F.array(
        F.struct(opened.alias("ano"), one.alias("aberturas"), none.alias("baixas")), F.struct(closed.alias("ano"), none.alias("aberturas"), one.alias("baixas"))
    )
    by_code = (
        branches.select(parse_code_or_zero(null_tokens("cnae_fiscal")).alias("codigo"), F.inline(events))
        .filter("ano IS NOT NULL")
        .groupBy("codigo", "ano")
        .agg(F.sum("aberturas").alias("aberturas"), F.sum("baixas").alias("baixas"))
    )
    named = by_code.join(cnaes.filter("descricao IS NOT NULL"), "codigo").withColumnRenamed("descricao", "setor")
    totals = named.groupBy("setor", "ano").agg(F.sum("aberturas").alias("aberturas"), F.sum("baixas").alias("baixas"))
    return totals.withColumn("saldo", F.col("aberturas") - F.col("baixas"))


def _secondary_codes() -> Column:
    listed = F.transform(F.split(null_tokens("cnae_fiscal_secundaria"), ","), lambda c: parse_code_or_zero(null_tokens(c)))
    return F.coalesce(listed, F.array().cast("array<int>"))


def industry_presence(branches: DataFrame) -> DataFrame:
    """Branches with each industry code as main or as secondary activity, and their companies.

    Counting per code and company first spreads a very common code over all
    tasks and makes the distinct companies a plain row count.
    """
    main = parse_code_or_zero(null_tokens("cnae_fiscal"))
    codes = branches.select(strip_leading_zeros(null_tokens("cnpj_basico")).alias("empresa"), main.alias("main"), _secondary_codes().alias("listed"))
    each = codes.select("empresa", "main", "listed", F.explode(F.array_union(F.array("main"), "listed")).alias("cnae")).filter("cnae != 0")
    by_company = each.groupBy("cnae", "empresa").agg(
        F.count_if(F.col("cnae") == F.col("main")).alias("principal"), F.count_if(F.array_contains("listed", F.col("cnae"))).alias("secundaria")
    )
    return by_company.groupBy("cnae").agg(
        F.sum("principal").alias("principal"), F.sum("secundaria").alias("secundaria"), F.count("empresa").alias("empresas")
    )


def industry_pairs(branches: DataFrame) -> DataFrame:
    """Pairs of industry codes that one branch combines, as main or secondary activities.

    ``afinidade`` compares how often the two meet with how often they would by
    chance; above 1 they attract each other.  Branches with the same codes are
    counted first, so each combination is paired up only once.
    """
    codes = F.array_union(F.array(parse_code_or_zero(null_tokens("cnae_fiscal"))), _secondary_codes())
    combined = branches.select(F.array_sort(F.filter(codes, lambda c: c != 0)).alias("codes")).filter(F.size("codes") > 0)
    combined = staged(combined.groupBy("codes").agg(F.count("*").alias("n")), "industry-sets")
    branches_with_code = combined.agg(F.sum("n")).first()[0]
    single = combined.select(F.explode("codes").alias("cnae"), "n").groupBy("cnae").agg(F.sum("n").cast("double").alias("holding"))
    first = combined.select("codes", "n", F.posexplode("codes").alias("place", "cnae_a"))
    later = F.slice("codes", F.col("place") + 2, F.size("codes"))
    pairs = first.select("cnae_a", F.explode(later).alias("cnae_b"), "n").groupBy("cnae_a", "cnae_b").agg(F.sum("n").alias("estabelecimentos"))
    for side in ("cnae_a", "cnae_b"):
        pairs = pairs.join(single.select(F.col("cnae").alias(side), F.col("holding").alias(f"with_{side}")), side)
    affinity = F.col("estabelecimentos").cast("double") * F.lit(branches_with_code) / (F.col("with_cnae_a") * F.col("with_cnae_b"))
    return pairs.select("cnae_a", "cnae_b", "estabelecimentos", affinity.alias("afinidade"))


def survival(branches: DataFrame, cnaes: DataFrame, until: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Per industry description and year of age, the share of branches that are still open.

    The Kaplan-Meier estimate: a branch that is open on ``until`` counts as at
    risk up to its age and never as closed.  Branches with an unreadable date,
    or that close before they open, are left out.  Ages are counted per code
    before the code table is joined, so few rows meet it.
    """
    closed = F.col("situacao_cadastral").eqNullSafe(CLOSED)
    start = parse_compact_date(null_tokens("data_abertura"))
    end = F.when(closed, parse_compact_date(null_tokens("data_situacao_cadastral"))).otherwise(F.lit(until))
    lives = branches.select(parse_code_or_zero(null_tokens("cnae_fiscal")).alias("codigo"), start.alias("start"), end.alias("end"), closed.cast("long").alias("closed"))
    birthday_ahead = 100 * F.month("end") + F.day("end") < 100 * F.month("start") + F.day("start")
    age = (F.year("end") - F.year("start") - birthday_ahead.cast("int")).alias("idade")
    by_code = lives.filter("end >= start").groupBy("codigo", age).agg(F.count("*").alias("n"), F.sum("closed").alias("fechadas"))
    named = by_code.join(cnaes.filter("descricao IS NOT NULL"), "codigo").withColumnRenamed("descricao", "setor")
    every_age = named.groupBy("setor").agg(F.explode(F.sequence(F.lit(0), F.max("idade"))).alias("idade"))
    gaps = every_age.withColumns({"n": F.lit(0).cast("long"), "fechadas": F.lit(0).cast("long")})
    ages = named.select("setor", "idade", "n", "fechadas").unionByName(gaps).groupBy("setor", "idade").agg(F.sum("n").alias("n"), F.sum("fechadas").alias("fechadas"))
    so_far = Window.partitionBy("setor").orderBy("idade").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("setor").orderBy("idade").rowsBetween(0, Window.unboundedFollowing)
    at_risk = ages.withColumn("em_risco", F.sum("n").over(from_here))
    stays = F.product(1 - F.col("fechadas") / F.col("em_risco")).over(so_far)
    return at_risk.select("setor", "idade", "em_risco", "fechadas", stays.alias("sobrevivencia"))


def city_specialisation(branches: DataFrame, cnaes: DataFrame, municipios: DataFrame) -> DataFrame:
    """How much more common an industry is among a city's active branches than in the whole country.

    ``quociente`` is the industry's share in the city over its share in the
    country.  Branches are counted per pair of codes first; names come later.
    """
    active = branches.filter(F.col("situacao_cadastral") == ACTIVE)
    codes = active.groupBy(*(parse_code_or_zero(null_tokens(c)).alias(c) for c in ("cnae_fiscal", "cod_municipio"))).agg(F.count("*").alias("n"))
    named = codes.join(cnaes.select(F.col("codigo").alias("cnae_fiscal"), F.col("descricao").alias("setor")).dropna(), "cnae_fiscal")
    named = named.join(municipios.select(F.col("codigo").alias("cod_municipio"), F.col("descricao").alias("cidade")).dropna(), "cod_municipio")
    pairs = staged(named.groupBy("cidade", "setor").agg(F.sum("n").alias("estabelecimentos")), "city-industries")
    country = pairs.agg(F.sum("estabelecimentos")).first()[0]
    in_city = F.col("estabelecimentos") / F.sum("estabelecimentos").over(Window.partitionBy("cidade"))
    in_country = F.sum("estabelecimentos").over(Window.partitionBy("setor")) / F.lit(country)
    return pairs.select("cidade", "setor", "estabelecimentos", (in_city / in_country).alias("quociente"))
