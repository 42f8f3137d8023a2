"""Display texts for figures, as native Column expressions.

``format_number`` rounds half to even, so amounts are first rounded half up
with ``round`` (exact on decimals) and only then formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rounded(c: Column | str) -> Column:
    return F.round(_col(c), 2).cast("decimal(38,2)")


def format_count(c: Column | str) -> Column:
    """A count with ',' thousands separators: ``1,234``."""
    return F.format_number(_col(c).cast("long"), 0)


def format_money_display(c: Column | str) -> Column:
    """Money as ``R$ 1,234.56`` (',' thousands, '.' decimals), half up; null stays null."""
    return F.concat(F.lit("R$ "), F.format_number(_rounded(c), 2))


def format_money_plain(c: Column | str) -> Column:
    """Money as ``R$ 1234.56`` with no thousands separator, half up."""
    return F.concat(F.lit("R$ "), _rounded(c).cast("string"))


def format_brl(c: Column | str) -> Column:
    """Money in Brazilian style, ``R$ 1.234.567,89``, half up; null stays null."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(_rounded(c), 2), ",.", ".,"))


def format_timestamp(c: Column | str) -> Column:
    """Day-first timestamp text ``dd/MM/yyyy HH:mm``."""
    return F.date_format(_col(c), "dd/MM/yyyy HH:mm")
