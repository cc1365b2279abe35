"""Cleaning, rounding and calendar expressions on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.calendar import (month_key, month_label_long, month_label_short,
                                           whole_days, whole_hours)
from marketlens.functions.cleaning import converts, text_to_decimal, text_to_int, text_to_timestamp
from marketlens.functions.measures import mean2, pct2, ratio2


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_text_to_int_rounds_half_away_and_rejects_non_numbers(spark):
    got = _one(spark, ["2888.0", "2888.5", "-2.5", "01310", "1,5", " 12", "", None, "1e3",
                       "99999999999"], text_to_int("v"))
    assert got == [2888, 2889, -3, 1310, None, None, None, None, None, None]


def test_text_to_decimal(spark):
    got = _one(spark, ["129.90", "12,90", "12.345", "", "7"], text_to_decimal("v", 10))
    assert got == [Decimal("129.90"), None, Decimal("12.35"), None, Decimal("7.00")]


def test_text_to_timestamp_is_strict_and_zone_free(spark):
    got = _one(spark, ["2017-10-15 00:30:00", "2018-02-30 10:00:00", "15/03/2018 10:00",
                       "2018-01-01 10:00:00.123", "2018-01-01"], text_to_timestamp("v"))
    assert got == [dt.datetime(2017, 10, 15, 0, 30), None, None, None, None]


def test_text_that_ends_in_a_line_end_is_no_value(spark):
    for end in ("\n", "\r", "\r\n"):
        assert _one(spark, ["5" + end], text_to_int("v")) == [None]
        assert _one(spark, ["12.90" + end], text_to_decimal("v", 10)) == [None]
        assert _one(spark, ["2018-01-01 10:00:00" + end], text_to_timestamp("v")) == [None]


def test_conversions_know_how_large_a_column_is(spark):
    assert _one(spark, ["123456789.00", "99999999.99"], converts("decimal(10,2)", "v")) == [None, Decimal("99999999.99")]


def test_calendar_in_a_daylight_saving_gap(spark):
    df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-15 02:00:00")], "a string, b string")
    a, b = text_to_timestamp("a"), text_to_timestamp("b")
    r = df.select(month_key(a), whole_hours(a, b), whole_days(a, b), F.to_date(a)).first()
    assert tuple(r) == ("2017-10-01", 1, 0, dt.date(2017, 10, 15))


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame([("2018-01-10 12:00:00", "2018-01-14 11:59:59")], "a string, b string")
    a, b = text_to_timestamp("a"), text_to_timestamp("b")
    assert tuple(df.select(whole_days(a, b), whole_days(b, a)).first()) == (3, -3)


def test_month_labels(spark):
    got = spark.createDataFrame([("2018-01-01",), ("2017-12-01",)], "m string").select(
        month_label_short("m"), month_label_long("m")).collect()
    assert [tuple(r) for r in got] == [("2018 Jan", "2018 January"), ("2017 Dec", "2017 December")]


def test_ratio2_is_exact_on_half_cents(spark):
    df = spark.createDataFrame([(201, 200), (23, 160), (-1, 200), (1, 0), (1, 3), (-5, -2)],
                               "a long, b long")
    got = [r[0] for r in df.select(ratio2(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("1.01"), Decimal("0.14"), Decimal("-0.01"), None, Decimal("0.33"),
                   Decimal("2.50")]
    assert df.select(pct2(F.lit(23), F.lit(160))).first()[0] == Decimal("14.38")


def test_mean2_avoids_premature_rounding(spark):
    values = [(Decimal("0.01"),)] * 1 + [(Decimal("0.00"),)] * 1
    df = spark.createDataFrame(values, "x decimal(10,2)")
    assert df.agg(mean2(F.col("x"))).first()[0] == Decimal("0.01")
    empty = spark.createDataFrame([], "x decimal(10,2)")
    assert empty.agg(mean2(F.col("x"))).first()[0] is None
