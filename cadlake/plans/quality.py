"""Checks on what cleaning and joins change silently: doubtful codes and unreadable values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions import null_tokens, parse_code_or_null, parse_compact_date, parse_money_or_null
from cadlake.layouts import SOURCE_COLUMN
from cadlake.plans.silver import reference_table

# Cleaned fields and how each is read; what gives null here becomes 0 or null in silver.
COMPANY_READERS = {"natureza_juridica": parse_code_or_null, "capital_social": parse_money_or_null}
BRANCH_READERS = {"data_abertura": parse_compact_date, "cnae_fiscal": parse_code_or_null, "cod_municipio": parse_code_or_null}


def dimension_code_check(code_tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated parsed codes and unparseable codes of each code table.

    One row per table and code held by two or more rows (``codigo_repetido``;
    '0012' and '12' are the same code) and one row per table with rows whose
    code is not a number (``codigo_invalido``, ``codigo`` null).  A single
    aggregate per table finds both.
    """
    frames = [
        reference_table(df).select(F.lit(name).alias("tabela"), "codigo")
        for name, df in code_tables.items()
    ]
    codes = frames[0]
    for f in frames[1:]:
        codes = codes.unionByName(f)
    counts = codes.groupBy("tabela", "codigo").agg(F.count(F.lit(1)).alias("linhas"))
    motivo = F.when(F.col("codigo").isNull(), F.lit("codigo_invalido")).when(
        F.col("linhas") >= 2, F.lit("codigo_repetido")
    )
    return (
        counts.withColumn("motivo", motivo)
        .filter(F.col("motivo").isNotNull())
        .select("tabela", F.col("codigo").cast("int"), "motivo", F.col("linhas").cast("long"))
    )


def field_readings(bronze: DataFrame, readers: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Every record's value of each field: is it empty, and does the cleaning fail to read it?"""
    found = []
    for name, read in readers.items():
        value = null_tokens(name)
        found.append(
            F.struct(
                F.lit(name).alias("campo"),
                F.col(name).alias("valor"),
                value.isNull().alias("vazio"),
                (value.isNotNull() & read(value).isNull()).alias("invalido"),
            )
        )
    return bronze.select(SOURCE_COLUMN, "cnpj_basico", F.inline(F.array(*found)))


def cleaning_losses(readings: DataFrame) -> DataFrame:
    """Rows, empty values and unreadable values per archive and field."""
    return readings.groupBy(SOURCE_COLUMN, "campo").agg(
        F.count("*").alias("linhas"), F.count_if("vazio").alias("vazios"), F.count_if("invalido").alias("invalidos")
    )
