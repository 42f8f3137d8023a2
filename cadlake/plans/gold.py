"""Gold: every company joined to its branches, one row per branch.

The key is normalised (leading zeros stripped) on both sides before the join,
and typing happens in silver, before the shuffle.  The join is a sort-merge
join on the key; adaptive execution splits the partition of a chain with a
very large number of branches into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadlake.operators.joins import normalized_key_join
from cadlake.plans.silver import silver_branches, silver_companies

GOLD_COLUMNS = [
    "cnpj_basico",
    "razao_social",
    "capital_social",
    "data_abertura",
    "cnae_fiscal",
    "cod_municipio",
]


def gold_from_silver(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Join typed companies to typed branches on the normalised key."""
    c = companies.select("cnpj_basico", "razao_social", "capital_social")
    b = branches.select("cnpj_basico", "data_abertura", "cnae_fiscal", "cod_municipio")
    return normalized_key_join(c, b, "cnpj_basico").select(*GOLD_COLUMNS)


def build_gold(bronze_companies: DataFrame, bronze_branches: DataFrame) -> DataFrame:
    """Gold rows from the two bronze tables (lazy; nothing is written)."""
    return gold_from_silver(silver_companies(bronze_companies), silver_branches(bronze_branches))
