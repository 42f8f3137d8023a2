import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cadlake.functions import (
    capital_band,
    fill_date_column,
    format_brl,
    format_count,
    format_money_display,
    normalize_name,
    null_tokens,
    parse_code_or_null,
    parse_code_or_zero,
    parse_compact_date,
    parse_decimal_comma,
    strip_leading_zeros,
    trim_text,
)


def _eval(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_decimal_comma(spark):
    got = _eval(spark, ["000000010000,50", "-3,10", "1,005", "1.000,00", "inf", "", None, "1e3", "12d"], parse_decimal_comma)
    assert got == [Decimal("10000.50"), Decimal("-3.10"), Decimal("1.01"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("1000.00"), Decimal("0.00")]


def test_parse_decimal_comma_limit(spark):
    got = _eval(spark, ["9999999999999999,99", "10000000000000000", "-10000000000000000,00"], parse_decimal_comma)
    assert got == [Decimal("9999999999999999.99"), Decimal("0.00"), Decimal("0.00")]


def test_parse_codes(spark):
    values = ["0111301", "12.7", "1e3", "12d", "", " 2062", "xx", "99999999999", "-4.9"]
    assert _eval(spark, values, parse_code_or_zero) == [111301, 12, 1000, 0, 0, 2062, 0, 0, -4]
    assert _eval(spark, values, parse_code_or_null) == [111301, 12, 1000, None, None, 2062, None, None, -4]


def test_strip_leading_zeros(spark):
    assert _eval(spark, ["00012300", "00000000", None, " 00123"], strip_leading_zeros) == ["12300", "", None, " 00123"]


def test_trim_and_normalize(spark):
    values = ["\t ação  ", " padaria são joão ", "x\x1c", None]
    assert _eval(spark, values, trim_text) == ["ação", "padaria são joão", "x", None]
    assert _eval(spark, values, normalize_name) == ["AÇÃO", "PADARIA SÃO JOÃO", "X", None]


def test_null_tokens(spark):
    values = ["NA", "N/A", "nan", "None", "", "#N/A N/A", "NAN", " NA", "ok"]
    assert _eval(spark, values, null_tokens) == [None, None, None, None, None, None, "NAN", " NA", "ok"]


def test_parse_compact_date(spark):
    values = ["20200229", "20210229", "0", "00000000", "2020011", "2020-01-01", None]
    assert _eval(spark, values, parse_compact_date) == [dt.date(2020, 2, 29)] + [None] * 6


def test_capital_band_edges(spark):
    values = ["0", "10000", "10000.01", "100000", "1000000", "1000000.01", "-1"]
    got = _eval(spark, values, lambda c: capital_band(c.cast("decimal(18,2)")))
    assert got == [None, "Até 10k", "10k - 100k", "10k - 100k", "100k - 1M", "Acima de 1M", None]


def test_money_texts(spark):
    assert _eval(spark, ["1234567.891"], lambda c: format_brl(c.cast("decimal(18,3)"))) == ["R$ 1.234.567,89"]
    assert _eval(spark, ["2.675", "0.125"], lambda c: format_money_display(c.cast("decimal(18,3)"))) == ["R$ 2.68", "R$ 0.13"]
    assert _eval(spark, ["1234"], lambda c: format_count(c.cast("long"))) == ["1,234"]
    assert _eval(spark, [None], lambda c: format_brl(c.cast("decimal(18,2)"))) == [None]


def test_fill_date_is_repeatable(spark):
    got = _eval(spark, ["1", "1"], fill_date_column)
    assert got == [dt.date(2020, 10, 30)] * 2
    many = spark.range(5000).select(fill_date_column(F.col("id").cast("string")).alias("d"))
    lo, hi = many.agg(F.min("d"), F.max("d")).first()
    assert dt.date(2018, 1, 1) <= lo and hi <= dt.date(2026, 1, 1)
