"""Joins of facts to facts and of facts to code tables.

Fact-to-fact joins shuffle on the key and rely on adaptive execution to split
skewed partitions.  For code tables Spark chooses broadcast or shuffle itself,
from sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def normalized_key_join(companies: DataFrame, branches: DataFrame, key: str) -> DataFrame:
    """Inner join of companies to branches on an already normalised key.

    One company row meets every branch row with its key; nothing is
    de-duplicated, so repeated rows multiply.  SQL equality applies: null keys
    match nothing.
    """
    return companies.join(branches, on=key, how="inner")


def dimension_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_code: str,
    label: str,
    code: str = "codigo",
    description: str = "descricao",
) -> DataFrame:
    """Add ``dim``'s description as ``label``; unmatched facts keep a null.

    A fact matching k code rows appears k times.
    """
    d = dim.select(F.col(code).alias(f"_{label}_code"), F.col(description).alias(label))
    joined = fact.join(d, F.col(fact_code) == F.col(f"_{label}_code"), "left")
    return joined.drop(f"_{label}_code")


def cast_key_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_code: str,
    label: str,
    code: str = "codigo",
    description: str = "descricao",
) -> DataFrame:
    """Inner join to a code table on integer codes; unmatched facts drop out."""
    d = dim.select(F.col(code).alias(f"_{label}_code"), F.col(description).alias(label))
    joined = fact.join(
        d, F.col(fact_code).cast("int") == F.col(f"_{label}_code").cast("int"), "inner"
    )
    return joined.drop(f"_{label}_code")
