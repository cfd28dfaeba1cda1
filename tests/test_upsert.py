"""Laws of the keyed fold: first row gives every column, later rows overwrite only listed ones,
repeated and out-of-order deliveries give the same table as one clean fold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railmart.operators import upsert
from railmart.operators.upsert import fold_first_last, merge_ordered

COLS = ["k", "a", "b", "source_file"]
SCHEMA = "k string, a string, b string, source_file string, file_time timestamp_ntz, row_no int"


def landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sample_rows():
    t1, t2, t3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    return [("x", "a1", "b1", "f1", t1, 1), ("x", "a2", "b2", "f2", t2, 1), ("x", "a3", None, "f3", t3, 7),
            ("y", "ya", "yb", "f2", t2, 2), ("y", "ya", "yb", "f2", t2, 2), ("z", None, "zb", "f1", t1, 3)]


def as_dict(df):
    return {r["k"]: tuple(r[c] for c in COLS) for r in df.collect()}


def test_first_row_fills_and_later_rows_overwrite_listed(spark):
    out = as_dict(fold_first_last(landed(spark, sample_rows()), ["k"], COLS, ["b"]))
    assert out["x"] == ("x", "a1", None, "f1")
    assert out["y"] == ("y", "ya", "yb", "f2")
    assert out["z"] == ("z", None, "zb", "f1")


def test_merge_in_any_delivery_order_equals_one_fold(spark):
    rows = sample_rows()
    clean = as_dict(fold_first_last(landed(spark, rows), ["k"], COLS, ["b", "source_file"]))
    late_first = [rows[2], rows[5]], [rows[0], rows[1], rows[3]], [rows[4], rows[2]]
    table = None
    for delivery in late_first:
        merged = merge_ordered(table, landed(spark, delivery), ["k"], COLS, ["b", "source_file"])
        table = spark.createDataFrame(merged.collect(), merged.schema)
    assert as_dict(table.select(*COLS)) == clean
    again = merge_ordered(table, landed(spark, rows), ["k"], COLS, ["b", "source_file"])
    assert as_dict(again.select(*COLS)) == clean


def test_rows_dealt_by_month_are_folded_with_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_SHARE", 2)
    rows = landed(spark, sample_rows()).withColumn("month", F.substring("k", 1, 1))
    columns = [*COLS, "month"]
    plain = merge_ordered(None, rows, ["k"], columns, ["b"])
    dealt = merge_ordered(None, rows, ["k"], columns, ["b"], month_col="month", most=6)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hash") == 1
    assert dealt.columns == plain.columns and sorted(dealt.collect(), key=str) == sorted(plain.collect(), key=str)
