"""Share-capital reports over the loaded companies table.

The legal-form results use companies with positive capital inner-joined to the
legal-form code table (descriptions trimmed); the executive summary uses the
same companies unjoined, so its count can be the larger one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.functions import format_brl, format_timestamp
from cadlake.operators import aggregates as agg
from cadlake.operators import ranking
from cadlake.operators.joins import cast_key_join

DEFAULT_REPORT_TIME = dt.datetime(2026, 2, 14, 9, 30, 0)


def legal_form_rows(companies: DataFrame, legal_forms: DataFrame) -> DataFrame:
    """Companies with positive capital, each once per matching legal-form row."""
    positive = companies.filter(F.col("capital_social") > 0).select(
        "natureza_juridica", "capital_social"
    )
    return cast_key_join(positive, legal_forms, "natureza_juridica", "natureza")


def mean_capital_by_legal_form(joined: DataFrame) -> DataFrame:
    """Exact mean capital per non-null legal-form description."""
    return agg.mean_by(joined, "natureza", "capital_social", "capital_medio").select(
        "natureza", "capital_medio"
    )


def legal_form_top_means(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` legal forms with the highest exact mean; ties to the smaller name."""
    means = agg.mean_by(joined, "natureza", "capital_social", "capital_medio")
    top = ranking.top_groups(means, "natureza", "capital_medio", k, rank_by="_exact_mean")
    return top.select("natureza", "capital_medio")


def capital_band_counts(joined: DataFrame) -> DataFrame:
    """Joined rows per capital band, in band order, empty bands as 0."""
    return agg.band_histogram(joined, "capital_social")


def legal_form_band_matrix(joined: DataFrame) -> DataFrame:
    """Joined rows per legal form and capital band; every legal form has all four bands."""
    return agg.band_histogram(joined.filter("natureza IS NOT NULL"), "capital_social", "natureza")


def executive_summary(companies: DataFrame, agora: dt.datetime = DEFAULT_REPORT_TIME) -> DataFrame:
    """Count, exact sum, maximum and mean of positive capital, with Brazilian texts."""
    positive = companies.filter(F.col("capital_social") > 0)
    stats = agg.summary_stats(positive, "capital_social")
    mean_exact = F.try_divide(F.col("soma"), F.col("total").cast("decimal(20,0)"))
    return stats.select(
        "total",
        "soma",
        "maximo",
        "media",
        format_brl("soma").alias("soma_txt"),
        format_brl(mean_exact).alias("media_txt"),
        format_timestamp(F.lit(agora).cast("timestamp_ntz")).alias("gerado_em"),
    )
