"""Money audits and month closing on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from railmart.plans import audits, recon, recon_items


def test_double_settlements(spark):
    # made-up settlements
    rows = [("R1", "Xendit", D(100), "settled"), ("R1", "Doku QR", D(100), "PAID"), ("R1", "Doku QR", D(5), "FAILED"),
            ("R2", "Finnet", D(50), "SUCCESS"), ("r1", "Finnet", D(9), "PAID"), ("", "Finnet", D(1), "PAID"),
            ("", "Finnet", D(1), "PAID"), (None, "Finnet", D(1), "PAID"), ("R3", "Finnet", D(2), "PAID"),
            ("R3", "Finnet", D(3), "CAPTURED"), ("R4", "Finnet", D(2), None), ("R4", "Finnet", D(2), "PAID")]
    paid = spark.createDataFrame(
        rows, "ref_id string, provider string, pg_gross_amount decimal(15,2), pg_settlement_status string")
    sales = spark.createDataFrame([("R1", D(60)), ("R1", D(70)), (None, D(1)), ("R2", D(50))],
                                  "plat_trade_no string, after_tax_price decimal(12,2)")
    got = {r.ref_id: tuple(r)[1:] for r in audits.double_settlements(paid, sales).collect()}
    assert got == {"R1": (2, ["Doku QR", "Xendit"], D(200), D(130), D(70)), "R3": (2, ["Finnet"], D(5), D(0), D(5))}


def test_only_incoming_payments(spark):
    rows = spark.createDataFrame([("PAYMENT",), ("disbursement",), (None,)], "type string")
    assert {r.type for r in audits.incoming_payments(rows).collect()} == {"PAYMENT", None}


def test_refund_audit(spark):
    def day(n):
        return dt.date(2026, 5, n)
    # made-up refunds and sales
    refunds = [("O1", "T1", day(9), day(2), D(40)), ("O1", "T1", day(10), day(2), D(70)), ("O2", "T1", day(1), day(2), D(500)),
               ("O3", "T1", day(5), None, D(7)), ("O3", "T1", day(6), None, D(8)), ("O4", "T1", day(5), day(5), D(10)),
               ("O5", "T1", day(5), day(5), None)]
    sales = [("O1", "T1", day(2), D(100)), ("O2", "T1", day(2), D(100)), ("O4", "T1", day(5), D(10)), ("o5", "T1", day(5), D(1))]
    got = audits.refund_audit(
        spark.createDataFrame(refunds, "order_no string, ticket_no string, refund_date date, purchase_date date, "
                                       "actual_refund_amount decimal(12,2)"),
        spark.createDataFrame(sales, "order_no string, ticket_no string, purchase_date date, "
                                     "after_tax_price decimal(12,2)")).collect()
    assert {(r.order_no, r.refund_date.day): (r.paid_amount, r.refunded_total, r.finding) for r in got} == {
        ("O1", 9): (D(100), D(110), "OVER_REFUND"), ("O1", 10): (D(100), D(110), "OVER_REFUND"),
        ("O2", 1): (D(100), D(500), "BEFORE_PURCHASE"), ("O3", 5): (None, D(15), "NO_SALE"),
        ("O3", 6): (None, D(15), "NO_SALE"), ("O4", 5): (D(10), D(10), "OK"), ("O5", 5): (None, None, "NO_SALE")}
    assert len(got) == len(refunds)


def test_refresh_comparison_sees_changed_rows_behind_equal_sums(spark):
    d1, d2, d3 = (dt.date(2026, 5, n) for n in (1, 2, 3))
    def mart(*rows):
        return spark.createDataFrame(rows, "summary_date date, station string, fare decimal(14,2)")
    once = mart((d1, "A", D(1)), (d1, "B", D(2)), (d2, "A", D(3)))
    twice = mart((d1, "A", D(2)), (d1, "B", D(1)), (d2, "A", D(3)))
    dates = spark.createDataFrame([(d1,), (d3,)], "summary_date date")
    got = {r.summary_date: tuple(r)[1:] for r in
           audits.refresh_comparison(mart((d2, "A", D(3))), once, twice, dates, "fare").collect()}
    assert got == {d1: (True, 0, 2, 2, D(3), D(3), False), d2: (False, 1, 1, 1, D(3), D(3), True),
                   d3: (True, 0, 0, 0, D(0), D(0), True)}


def test_months_closed_together_equal_one_month_closed_alone(spark, small, tmp_path):
    from railmart import jobs
    inputs = (jobs._recon_sales(spark, small), jobs._recon_middleware(spark, small), jobs._settlements(spark, small))
    events = spark.read.parquet(f"{small}/dispute_resolutions.parquet")
    reports = {}
    for name, window in {"all": (), "one": (dt.date(2026, 10, 1), dt.date(2026, 10, 31))}.items():
        store = str(tmp_path / name)
        recon_items.close_months(spark, store, recon.reconcile_months(*inputs, *window), events)
        reports[name] = recon_items.closing_report(recon_items.visible_items(spark, store))
    october = {tuple(r) for r in reports["all"].filter(F.col("start_date") == dt.date(2026, 10, 1)).collect()}
    assert october and october == {tuple(r) for r in reports["one"].collect()}
    alone = recon.reconcile(*inputs, dt.date(2026, 10, 1), dt.date(2026, 10, 31))
    assert sum(r[3] for r in october) == alone.count()
    assert reports["all"].filter("resolved + ignored + unresolved <> items").isEmpty()
