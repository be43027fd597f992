"""Column functions: counter parsing, month/day/year dates and ages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.functions import age_seconds, normalize_date, parse_grouped_int, row_total


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


COUNTER_CASES = [
    (None, 0),
    ("", 0),
    ("   ", 0),
    ("\t\r\n", 0),
    ("1,000", 1000),
    ("1,2,3", 123),
    (" 12 ", 12),
    ("-5", -5),
    ("+5", 5),
    ("4,000,000,000", 4000000000),
    ("9,223,372,036,854,775,807", 9223372036854775807),
    ("12,34,567", 1234567),
]


@pytest.mark.parametrize("text,expected", COUNTER_CASES)
def test_counter_rule_accepts(spark, text, expected):
    assert _one(spark, [text], parse_grouped_int("v")) == [expected]


@pytest.mark.parametrize("text", ["abc", "1.5", "1e3", "1_000", ",", " , ", "N/A", "-", "1.2K", "9223372036854775808", "１２"])
def test_counter_rule_rejects(spark, text):
    assert _one(spark, [text], parse_grouped_int("v", on_error="null")) == [None]
    with pytest.raises(Exception, match="unparseable counter"):
        _one(spark, [text], parse_grouped_int("v"))


def test_row_total_is_64_bit(spark):
    df = spark.createDataFrame([("2,000,000,000", "2,000,000,000")], "a string, b string")
    out = df.select(row_total(parse_grouped_int("a"), parse_grouped_int("b")).alias("t")).collect()
    assert out[0]["t"] == 4000000000


DATE_CASES = [
    ("4/26/2024", "2024-04-26"),
    ("01/01/2024", "2024-01-01"),
    ("1/1/1950", "1950-01-01"),
    ("2/29/2024", "2024-02-29"),
    ("2/30/2024", None),
    ("13/1/2024", None),
    ("13/4/2020", None),
    ("4/6/24", None),
    ("2024-04-06", None),
    ("4/6/2024 x", None),
    (" 4/6/2024", None),
    ("1/1/0000", None),
    ("12/31/0999", "0999-12-31"),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_month_day_year(spark, text, expected):
    assert _one(spark, [text], normalize_date("v")) == [expected]


def test_age_in_whole_days(spark):
    as_of = dt.date(2024, 6, 1)
    rows = [(dt.date(2024, 4, 26),), (dt.date(1950, 1, 1),), (dt.date(2024, 6, 2),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    got = [r[0] for r in df.select(age_seconds(F.col("d"), as_of)).collect()]
    assert got == [3110400, 2348352000, -86400, None]


def test_age_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
        got = df.select(age_seconds(F.col("d"), dt.date(2024, 6, 1))).collect()[0][0]
        assert got == 152 * 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counter_predicate_agrees_with_the_parser_on_line_separators(spark):
    from pyspark.sql import functions as F

    from layerkit.functions.counters import counter_parses, parse_grouped_int

    values = ["12", "12 ", "12\u0085", "12\n", " 12", "1,2", "9" * 19, "", None, "-"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = rows.select("v", counter_parses("v").alias("ok"), parse_grouped_int("v", on_error="null").alias("n")).collect()
    assert [r["ok"] for r in found] == [r["n"] is not None for r in found]
