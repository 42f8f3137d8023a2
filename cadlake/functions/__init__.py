"""Scalar Column functions: parsing, cleaning, banding, formatting and fills."""

from cadlake.functions.fill import fill_date_column
from cadlake.functions.formatting import (
    format_brl,
    format_count,
    format_money_display,
    format_money_plain,
    format_timestamp,
)
from cadlake.functions.parsing import (
    CAPITAL_BANDS,
    NULL_TOKENS,
    capital_band,
    capital_band_ordinal,
    extract_year,
    normalize_name,
    null_tokens,
    parse_code_or_null,
    parse_code_or_zero,
    parse_compact_date,
    parse_decimal_comma,
    parse_money_or_null,
    strip_leading_zeros,
    trim_text,
)

__all__ = [
    "CAPITAL_BANDS",
    "NULL_TOKENS",
    "capital_band",
    "capital_band_ordinal",
    "extract_year",
    "fill_date_column",
    "format_brl",
    "format_count",
    "format_money_display",
    "format_money_plain",
    "format_timestamp",
    "normalize_name",
    "null_tokens",
    "parse_code_or_null",
    "parse_code_or_zero",
    "parse_compact_date",
    "parse_decimal_comma",
    "parse_money_or_null",
    "strip_leading_zeros",
    "trim_text",
]
