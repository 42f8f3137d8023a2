"""Expected branch openings per state and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions import null_tokens, parse_compact_date
from cadlake.session import staged

FIRST_MONTH = dt.date(2025, 2, 1)
# A country's openings rarely more than double or halve within a year; a
# nearly empty earlier year must not blow the forecast up.
GROWTH_RANGE = (0.5, 2.0)


def openings(branches: DataFrame, start: dt.date = FIRST_MONTH) -> DataFrame:
    """Openings expected in each of the twelve months from ``start`` (the first day of a month).

    The country's last twelve months grow as they did over the year before.  They are
    dealt out to months by the country's seasons of five years and to states by
    their part in the openings of three years: single states have too few
    openings a month to show seasons of their own.  Only openings before
    ``start`` are used; every state that has any gets twelve rows.
    """
    if start.day != 1:
        raise ValueError(f"a forecast starts on the first day of a month, not on {start}")
    opened = parse_compact_date(null_tokens("data_abertura"))
    rows = branches.select(null_tokens("uf").alias("uf"), opened.alias("day")).filter(F.col("uf").isNotNull() & (F.col("day") < F.lit(start)))
    months_ago = 12 * (F.lit(start.year) - F.year("day")) + F.lit(start.month) - F.month("day")
    monthly = staged(rows.groupBy("uf", months_ago.alias("ago")).agg(F.count("*").alias("n")), "monthly-openings")

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    seasons = [total(f"ago <= 60 AND ago % 12 = {-step % 12}").alias(f"m{step}") for step in range(12)]
    country = monthly.agg(total("ago <= 12").alias("year"), total("ago BETWEEN 13 AND 24").alias("year_before"), total("ago <= 36").alias("recent"), *seasons).first()
    growth = min(max(country["year"] / country["year_before"], GROWTH_RANGE[0]), GROWTH_RANGE[1]) if country["year_before"] else 1.0
    five_years = sum(country[f"m{step}"] for step in range(12))
    expected = [country["year"] * growth * country[f"m{step}"] / max(five_years, 1) for step in range(12)]
    dates = [dt.date(start.year + (start.month - 1 + step) // 12, (start.month - 1 + step) % 12 + 1, 1) for step in range(12)]
    months = F.array(*(F.struct(F.lit(d).alias("mes"), F.lit(float(n)).alias("country")) for d, n in zip(dates, expected)))
    part = monthly.groupBy("uf").agg((total("ago <= 36") / F.lit(max(country["recent"], 1))).alias("part"))
    return part.select("uf", "part", F.inline(months)).select("uf", "mes", (F.col("part") * F.col("country")).alias("previsto"))
