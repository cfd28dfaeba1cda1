"""Edge values of the text and parsing expressions, on literal rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from railmart.functions.parse import (parse_bigint, parse_clock_time, parse_date_text, parse_log_timestamp,
                                      parse_number, parse_rate, parse_timestamp_text)
from railmart.functions.text import clean_text, first_non_empty


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_date_text(spark):
    values = ["46285", "20260920", "2026/9/5", "20/09/2026", "5-9-2026", "2026-09-20 08:00", "", None, "2026-02-30",
              "abc", "08:15"]
    got = one_col(spark, values, parse_date_text)
    assert got == [dt.date(2026, 9, 20), dt.date(2026, 9, 20), dt.date(2026, 9, 5), dt.date(2026, 9, 20),
                   dt.date(2026, 9, 5), dt.date(2026, 9, 20), None, None, None, None, None]


def test_parse_clock_time(spark):
    got = one_col(spark, ["8:05", "08:05:07", "8", "", None, "12:30:45 extra", " 7:00 "], parse_clock_time)
    assert got == ["08:05:00", "08:05:07", None, None, None, None, "07:00:00"]


def test_parse_log_timestamp(spark):
    values = ["20261001000246", "31 Oct 2026, 23:57:17", "31 Oct 2026", "1 Jan 2026, 08:05", "20/09/2026 08:05",
              "4/01/2024 16:03", "", "2026-09-20T08:05:07", "31 Foo 2026", "20261301000000"]
    got = one_col(spark, values, parse_log_timestamp)
    assert got == [dt.datetime(2026, 10, 1, 0, 2, 46), dt.datetime(2026, 10, 31, 23, 57, 17),
                   dt.datetime(2026, 10, 31), dt.datetime(2026, 1, 1, 8, 5), dt.datetime(2026, 9, 20, 8, 5),
                   dt.datetime(2024, 1, 4, 16, 3), None, None, None, None]


def test_parse_rate(spark):
    got = one_col(spark, ["100%", "5.5%", "25", "1", "0.56", "abc", "", "1,250"], lambda c: parse_rate(c))
    assert got == [Decimal("1.0000"), Decimal("0.0550"), Decimal("0.2500"), Decimal("1.0000"), Decimal("0.5600"),
                   None, None, Decimal("12.5000")]


def test_parse_number(spark):
    got = one_col(spark, ["1,234.50", "12abc", "abc", "", None, "-7.125", ".5"],
                  lambda c: parse_number(c, "decimal(15,2)", 0))
    assert got == [Decimal("1234.50"), Decimal("12.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("-7.13"), Decimal("0.50")]


def test_parse_bigint(spark):
    assert one_col(spark, ["A-10 01", "abc", None], parse_bigint) == [1001, None, None]


def test_clean_text_and_first_non_empty(spark):
    assert one_col(spark, [None, "  padded  ", "x" * 300], lambda c: clean_text(c, 100)) == ["", "padded", "x" * 100]
    df = spark.createDataFrame([("", None, "c"), (None, "b", "c"), ("", "", "")], "a string, b string, c string")
    got = [r[0] for r in df.select(first_non_empty("a", "b", "c", default="-")).collect()]
    assert got == ["c", "b", "-"]


def test_sql_text_and_column_forms_agree(spark):
    values = ["20261001000246", "31 Oct 2026, 23:57:17", "31 oct 2026", "1 Jan 2026, 08:05", "4/01/2024 16:03",
              "20/09/2026 08:05:60", "31 Foo 2026", "", None, "1,234.50", "12abc", "-7.125", "  padded  ", "x" * 80]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    pairs = [(parse_log_timestamp("v"), parse_log_timestamp(F.col("v"))),
             (parse_number("v", "decimal(15,2)", 0), parse_number(F.col("v"), "decimal(15,2)", 0)),
             (parse_number("v", "decimal(14,2)", None), parse_number(F.col("v"), "decimal(14,2)", None)),
             (clean_text("v", 50), clean_text(F.col("v"), 50)), (clean_text("v"), clean_text(F.col("v")))]
    for by_name, by_column in pairs:
        got = df.orderBy("i").select(by_name.alias("a"), by_column.alias("b")).collect()
        assert all(r.a == r.b for r in got), got


def test_parse_timestamp_text_forms(spark):
    cases = [("46027.5", dt.datetime(2026, 1, 5, 12, 0)), ("46027", dt.datetime(2026, 1, 5)),
             ("20261001000246", dt.datetime(2026, 10, 1, 0, 2, 46)),
             ("31 Oct 2026, 23:57:17", dt.datetime(2026, 10, 31, 23, 57, 17)),
             ("4/01/2024 16:03", dt.datetime(2024, 1, 4, 16, 3)),
             ("2026/01/05 09:30:15", dt.datetime(2026, 1, 5, 9, 30, 15)),
             ("2026-01-05T10:11:12Z", dt.datetime(2026, 1, 5)), ("2026-02-30", None), ("20260105", None),
             ("abc", None), ("", None), (None, None)]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_timestamp_text("v")).collect()]
    assert got == [want for _, want in cases]
