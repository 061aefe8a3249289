"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from deskware.functions import (
    dollar_amount,
    email_provider,
    first_name,
    integer_text,
    last_name,
    match_key,
    parse_day,
    share_count,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    got = _one_column(spark, ["Vensu Rini ", " vensu rini", "VENSU RINI", None], match_key)
    assert got == ["vensu rini", " vensu rini", "vensu rini", None]


def test_integer_text(spark):
    values = ["1016", " 1016 ", "+5", "-5", "5.0", "abc", "", "99999999999999999999", "٥", None, "\t42\n"]
    got = _one_column(spark, values, integer_text)
    assert got == [1016, 1016, 5, -5, None, None, None, None, None, None, 42]


def test_parse_day_is_strict(spark):
    values = ["12/03/2023", "1/3/2023", "31/02/2023", " 12/03/2023", "29/02/2024", "12/03/23", None]
    got = _one_column(spark, values, parse_day)
    assert [str(d) if d else None for d in got] == ["2023-03-12", None, None, None, "2024-02-29", None, None]


def test_names_split_at_first_space(spark):
    values = ["Ana Maria Lopez", "Ana ", "Cher", " Lead", None]
    assert _one_column(spark, values, first_name) == ["Ana", "Ana", "Cher", "", None]
    assert _one_column(spark, values, last_name) == ["Maria Lopez", "", None, "Lead", None]


def test_email_provider(spark):
    values = ["a@Gmail.com", "a.b@yahoo.co.uk", "x@y@walla.com", "no-at.com", "a@nodot", "a@.com", "a@ grazi.com", None]
    got = _one_column(spark, values, email_provider)
    assert got == ["gmail", "yahoo", "walla", None, None, None, " grazi", None]


def test_amounts(spark):
    dollars = ["8580$", "-1060.38$", "200 $", "12.34565$", "1,250$", "$300", "--40$", "١٢٣$", "7e3$", "-$"]
    got = _one_column(spark, dollars, dollar_amount)
    assert got == [Decimal("8580.0000"), Decimal("1060.3800"), Decimal("200.0000"), Decimal("12.3457"),
                   None, None, None, None, None, None]
    shares = ["18", "-15", "2.5", "--40", "abc", " 7 ", "- 7", "9.9.9"]
    got = _one_column(spark, shares, share_count)
    assert got == [Decimal("18"), Decimal("15"), Decimal("2.5"), None, None, None, None, None]
