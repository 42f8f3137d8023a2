"""Bronze (all-text) to silver (typed, cleaned) for every registry table.

Cleaning happens before any join: the typed rows are narrower than the raw
text, so the join shuffles less, and the silver tables are reusable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.functions import (
    fill_date_column,
    normalize_name,
    null_tokens,
    parse_code_or_null,
    parse_code_or_zero,
    parse_compact_date,
    parse_decimal_comma,
    strip_leading_zeros,
    trim_text,
)
from cadlake.functions.fill import DEFAULT_END, DEFAULT_SEED, DEFAULT_START
from cadlake.layouts import SOURCE_COLUMN

# Names the loaders give the three typed code tables.
REFERENCE_TABLES = {
    "cnaes": "cnaes_referencia",
    "municipios": "municipios_referencia",
    "naturezas": "naturezas_referencia",
}


def _clean_company_fields(bronze: DataFrame) -> dict:
    return {
        "razao_social": normalize_name(null_tokens("razao_social")),
        "natureza_juridica": parse_code_or_zero(null_tokens("natureza_juridica")),
        "capital_social": parse_decimal_comma(null_tokens("capital_social")),
    }


def silver_companies(bronze: DataFrame) -> DataFrame:
    """Typed companies: zero-stripped key, trimmed upper-case name, legal form and capital."""
    cleaned = _clean_company_fields(bronze)
    return bronze.select(
        strip_leading_zeros(null_tokens("cnpj_basico")).alias("cnpj_basico"),
        cleaned["razao_social"].alias("razao_social"),
        cleaned["natureza_juridica"].alias("natureza_juridica"),
        cleaned["capital_social"].alias("capital_social"),
        F.col(SOURCE_COLUMN),
    )


def silver_branches(bronze: DataFrame, *more: Column) -> DataFrame:
    """Typed branches: zero-stripped key, strict opening date, industry and city codes, and ``more`` columns of ``bronze``."""
    return bronze.select(
        strip_leading_zeros(null_tokens("cnpj_basico")).alias("cnpj_basico"),
        null_tokens("cnpj_ordem").alias("cnpj_ordem"),
        parse_compact_date(null_tokens("data_abertura")).alias("data_abertura"),
        parse_code_or_zero(null_tokens("cnae_fiscal")).alias("cnae_fiscal"),
        parse_code_or_zero(null_tokens("cod_municipio")).alias("cod_municipio"),
        F.col(SOURCE_COLUMN),
        *more,
    )


def loaded_companies(
    bronze: DataFrame,
    seed: int = DEFAULT_SEED,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """The companies table as the loader writes it: key as read, cleaned fields, filled date.

    The registry's companies file has no opening date; a repeatable date is
    derived from ``seed`` and the key so every run agrees.
    """
    cleaned = _clean_company_fields(bronze)
    return bronze.select(
        F.col("cnpj_basico"),
        cleaned["razao_social"].alias("razao_social"),
        cleaned["natureza_juridica"].alias("natureza_juridica"),
        cleaned["capital_social"].alias("capital_social"),
        fill_date_column("cnpj_basico", start, end, seed).alias("data_abertura"),
    )


def sample_companies(bronze: DataFrame) -> DataFrame:
    """The quick-look sample: key and name as read (null tokens aside), capital cleaned."""
    return bronze.select(
        F.col("cnpj_basico"),
        null_tokens("razao_social").alias("razao_social"),
        parse_code_or_null(null_tokens("natureza_juridica")).alias("natureza_juridica"),
        parse_decimal_comma(null_tokens("capital_social")).alias("capital_social"),
    )


def reference_table(bronze: DataFrame) -> DataFrame:
    """A typed code table: integer code (null when not a number), description as read."""
    return bronze.select(
        parse_code_or_null(null_tokens("codigo")).alias("codigo"),
        null_tokens("descricao").alias("descricao"),
    )


def trimmed_reference_table(bronze: DataFrame) -> DataFrame:
    """As :func:`reference_table` with descriptions trimmed of outer Unicode white space."""
    return bronze.select(
        parse_code_or_null(null_tokens("codigo")).alias("codigo"),
        trim_text(null_tokens("descricao")).alias("descricao"),
    )
