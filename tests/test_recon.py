"""Reconciliation: classification of hand-built references and laws over a real-sized run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from railmart import jobs
from railmart.plans import recon

LO, HI = dt.date(2026, 10, 1), dt.date(2026, 10, 31)
SALES = ("order_no string, ticket_no string, purchase_date date, purchase_time string, ticketing_station string, "
         "payment_gateway string, ticketing_channel string, after_tax_price decimal(12,2), plat_trade_no string")
MW = ("business_serial_number string, middleware_serial_number string, payment_gateway string, "
      "payment_channel string, transaction_amount decimal(15,2), processing_fee decimal(15,2), "
      "additional_vat decimal(15,2), settlement_amount decimal(15,2), middleware_transaction_time timestamp_ntz")
PG = ("ref_id string, provider string, payment_channel string, pg_trx_id string, pg_gross_amount decimal(15,2), "
      "pg_fee_amount decimal(15,2), pg_net_amount decimal(15,2), pg_settlement_status string, "
      "pg_payment_time timestamp_ntz")


def d(x):
    return Decimal(x)


def build(spark):
    day = dt.date(2026, 10, 5)
    ts = dt.datetime(2026, 10, 5, 10, 0)
    sales = [("O1", "T1", day, "10:00:00", "", "Xendit", "APP", d("1000.00"), "CLEAN"),
             ("O2", "T2", day, None, "", "Xendit", "APP", d("1100.00"), "EDGE"),
             ("O3", "T3", day, None, "", "", "APP", d("1000.00"), "MISMATCH"),
             ("O4", "T4", day, None, "", "", "APP", d("1000.00"), "PENDING"),
             ("O5", "T5", day, None, "ST", "Finnet", "", d("500.00"), "UNSETTLED"),
             ("O6", "T6", day, None, "", "", "APP", d("1.00"), ""),
             ("O7", "T7", dt.date(2026, 11, 5), None, "", "", "APP", d("1.00"), "OUTSIDE")]
    mw = [("UNSETTLED", "M1", "", "QR", d("500"), d("10"), d("1"), d("489"), ts),
          ("MWONLY", "M2", "DOKU", "", d("9"), d("0"), d("0"), d("9"), ts),
          ("LATE", "M3", "", "", d("9"), d("0"), d("0"), d("9"), dt.datetime(2026, 10, 31, 23, 59, 59, 500000))]
    pg = [("CLEAN", "Xendit", "VA", "x1", d("1000.00"), d("10"), d("990"), "settled", ts),
          ("CLEAN", "Finnet", "VA", "f1", d("1000.00"), d("0"), d("1000"), "PAID", ts),
          ("EDGE", "Xendit", "VA", "x2", d("1000.00"), d("0"), d("1000"), "SETTLED", ts),
          ("MISMATCH", "Finnet", "VA", "f2", d("899.99"), d("0"), d("899.99"), "CAPTURED", ts),
          ("PENDING", "Doku QR", "QRIS", "q1", d("5.00"), d("0"), d("5"), None, ts),
          ("ORPHAN", "Doku All", "VA", "a1", d("70.00"), d("0"), d("70"), "SUCCESS", ts)]
    return (spark.createDataFrame(sales, SALES), spark.createDataFrame(mw, MW), spark.createDataFrame(pg, PG))


def test_every_status_and_the_inclusive_tolerance(spark):
    sales, mw, pg = build(spark)
    items = {r.golden_reference: r for r in recon.reconcile(sales, mw, pg, LO, HI, batch_no="REC-1").collect()}
    assert set(items) == {"CLEAN", "EDGE", "MISMATCH", "PENDING", "UNSETTLED", "MWONLY", "ORPHAN"}
    assert items["CLEAN"].recon_status == "MATCH_CLEAN" and items["CLEAN"].provider == "Xendit"
    assert items["EDGE"].recon_status == "MATCH_CLEAN" and items["EDGE"].amount_variance == d("100.00")
    assert items["MISMATCH"].recon_status == "DISPUTE_AMOUNT_MISMATCH"
    assert items["MISMATCH"].amount_variance == d("100.01")
    assert items["PENDING"].recon_status == "MATCH_PENDING" and items["PENDING"].amount_variance == d("995.00")
    assert items["UNSETTLED"].recon_status == "DISPUTE_UNSETTLED" and items["UNSETTLED"].provider == "QR"
    assert items["UNSETTLED"].mw_fee == d("11.00") and items["UNSETTLED"].amount_variance == d("500.00")
    assert items["MWONLY"].recon_status == "MW_ORPHAN" and items["MWONLY"].amount_variance == d("0.00")
    assert items["ORPHAN"].recon_status == "DISPUTE_ORPHAN_PAID" and items["ORPHAN"].amount_variance == d("-70.00")
    assert items["ORPHAN"].hrts_ticket_count == 0 and items["ORPHAN"].transaction_date == dt.date(2026, 10, 5)
    assert {r.batch_no for r in items.values()} == {"REC-1"}


def test_provider_filter_keeps_tickets_and_middleware(spark):
    sales, mw, pg = build(spark)
    items = {r.golden_reference: r.recon_status
             for r in recon.reconcile(sales, mw, pg, LO, HI, provider="doku qr", batch_no="B").collect()}
    assert items["CLEAN"] == "DISPUTE_UNSETTLED" and items["PENDING"] == "MATCH_PENDING"
    assert "ORPHAN" not in items


def test_monthly_runs_equal_separate_runs(spark, medium):
    sales = jobs.ingest.current_sales(spark, medium)
    mw = jobs.ingest.current_middleware(spark, medium)
    pg = jobs._settlements(spark, medium)
    months = recon.reconcile_months(sales, mw, pg, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).filter(F.col("period_start") == dt.date(2026, 2, 1))
    single = recon.reconcile(sales, mw, pg, dt.date(2026, 2, 1), dt.date(2026, 2, 28), batch_no="X")
    cols = [c for c in recon.ITEM_COLUMNS if c != "batch_no"]
    assert sorted(map(tuple, months.select(*cols).collect())) == sorted(map(tuple, single.select(*cols).collect()))


def test_batch_laws(spark, medium):
    items = jobs.recon_items(spark, medium, batch_no="REC-T")
    totals = recon.batch_totals(items).collect()[0]
    counts = [totals[s.lower()] for s in recon.STATUSES]
    assert sum(counts) == totals.total_refs == items.count()
    assert items.select("golden_reference").distinct().count() == totals.total_refs
    layers = (jobs.recon_ticket_layer(spark, medium).select("ref_id")
              .union(jobs.recon_middleware_layer(spark, medium).select("ref_id"))
              .union(jobs.recon_gateway_layer(spark, medium).select("ref_id")).distinct().count())
    assert layers == totals.total_refs
    kpis = recon.batch_kpis(recon.batch_totals(items)).collect()[0]
    assert Decimal(0) <= kpis.clean_pct <= Decimal(100)


def test_stored_batch_is_visible_only_with_its_record(spark, medium, tmp_path):
    from railmart.plans import recon_items as store_api
    store = str(tmp_path / "recon")
    sales = jobs.ingest.current_sales(spark, medium)
    b = store_api.run_batch(spark, store, sales, jobs.ingest.current_middleware(spark, medium),
                            jobs._settlements(spark, medium))
    visible = store_api.visible_items(spark, store, b)
    assert visible.count() == jobs.recon_items(spark, medium).count()
    assert store_api.completed_batches(spark, store).filter(F.col("batch_no") == b).count() == 1
    orphan = visible.limit(3).withColumn("batch_no", F.lit("REC-19990101000000-0000"))
    orphan.write.mode("append").partitionBy("batch_no").parquet(f"{store}/{store_api.ITEMS_TABLE}")
    assert store_api.visible_items(spark, store, "REC-19990101000000-0000").count() == 0


def test_export_file_layout(spark, medium, tmp_path):
    from railmart.plans import recon_items as store_api
    rows = store_api.export_rows(jobs.recon_items(spark, medium))
    out = str(tmp_path / "export")
    store_api.write_export(spark, rows, out)
    import glob
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    data = open(files[0], "rb").read().decode()
    lines = data.split("\r\n")
    assert lines[0].startswith("Golden Reference ID,Recon Status,Date,")
    assert len([x for x in lines[1:] if x]) == rows.count()
    first = lines[1].split(",")
    assert first[0].startswith('"') and first[5] in ("TRUE", "FALSE")
