"""Cleaning functions for registry text fields, as native Column expressions.

Every function maps Column -> Column and stays inside whole-stage codegen.
Casts use ``try_cast`` so malformed text never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadlake.layouts import MONEY

# Texts a pandas-style CSV reader takes as missing, even for text columns:
# the empty field and the spellings of NA, NULL, NaN and None it recognises.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F.
OUTER_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Code values must fit a 32-bit int after truncation.
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Share capital of this size or more is treated as garbage.
_CAPITAL_LIMIT = 10**16

# Right-closed capital bands: (ordinal, label, lower bound excluded, upper bound included).
CAPITAL_BANDS = [
    (1, "Até 10k", 0, 10_000),
    (2, "10k - 100k", 10_000, 100_000),
    (3, "100k - 1M", 100_000, 1_000_000),
    (4, "Acima de 1M", 1_000_000, None),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null when the text is exactly one of ``tokens`` (default :data:`NULL_TOKENS`)."""
    c = _col(c)
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def trim_text(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; ``trim`` alone drops only spaces."""
    return F.btrim(_col(c), F.lit(OUTER_SPACE_CHARS))


def normalize_name(c: Column | str) -> Column:
    """Trim and upper-case a name, keeping accents and nulls."""
    return F.upper(trim_text(c))


def strip_leading_zeros(c: Column | str) -> Column:
    """Remove leading '0' characters only; an all-zero key becomes ''."""
    return F.ltrim(_col(c), F.lit("0"))


def _number(c: Column | str) -> Column:
    # Wide decimal: exponents and signs parse, 'inf', 'NaN' and suffixes such
    # as '12d' do not, and digits are never rounded through a double.
    return trim_text(c).try_cast("decimal(38,18)")


def parse_code_or_null(c: Column | str) -> Column:
    """Read a code as a number truncated to int; null when not a number or out of range."""
    d = _number(c)
    in_range = (d >= F.lit(_INT_MIN)) & (d < F.lit(_INT_MAX + 1))
    return F.when(in_range, d.try_cast("int"))


def parse_code_or_zero(c: Column | str) -> Column:
    """As :func:`parse_code_or_null`, but anything unreadable gives 0."""
    return F.coalesce(parse_code_or_null(c), F.lit(0))


def parse_money_or_null(c: Column | str) -> Column:
    """Money with a decimal comma: every ',' becomes '.', then a decimal rounded half up.

    Unreadable text, infinities and amounts of 10^16 or more give null, so a
    thousands dot (``1.000,00``) also gives null.
    """
    d = F.translate(trim_text(c), ",", ".").try_cast("decimal(38,18)")
    rounded = F.round(d, 2)
    ok = F.abs(rounded) < F.lit(_CAPITAL_LIMIT)
    return F.when(ok, rounded.cast(MONEY))


def parse_decimal_comma(c: Column | str) -> Column:
    """As :func:`parse_money_or_null`, but anything unreadable gives 0."""
    return F.coalesce(parse_money_or_null(c), F.lit(0).cast(MONEY))


def parse_compact_date(c: Column | str) -> Column:
    """A date from exactly eight digits ``yyyyMMdd`` forming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def extract_year(c: Column | str) -> Column:
    """Year of a date (or of text coercible to a date); null stays null."""
    return F.year(F.to_date(_col(c)))


def capital_band(c: Column | str) -> Column:
    """Label of the right-closed capital band; 0, negatives and null give null."""
    c = _col(c)
    expr = None
    for _, label, lo, hi in CAPITAL_BANDS:
        cond = c > F.lit(lo) if hi is None else (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def capital_band_ordinal(c: Column | str) -> Column:
    """Ordinal (1 to 4) of the band of :func:`capital_band`; null outside every band."""
    c = _col(c)
    expr = None
    for ordem, _, lo, hi in CAPITAL_BANDS:
        cond = c > F.lit(lo) if hi is None else (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(ordem)) if expr is None else expr.when(cond, F.lit(ordem))
    return expr
