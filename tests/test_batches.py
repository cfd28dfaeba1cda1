"""Stored reconciliation batches: states of runs, what readers see, decisions and notes in exports."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from railmart import jobs
from railmart.plans import recon, recon_items

JANUARY, FEBRUARY = ((dt.date(2026, 1, 1), dt.date(2026, 1, 31)), (dt.date(2026, 2, 1), dt.date(2026, 2, 28)))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def made_items(spark, *rows):
    """Items from (reference, status, provider, month); the other columns are empty."""
    found = spark.createDataFrame(rows, "golden_reference string, recon_status string, provider string, period_start date")
    amounts = {"hrts_amount", "mw_amount", "mw_fee", "mw_settlement_amount", "pg_gross_amount", "pg_fee_amount", "pg_net_amount", "amount_variance"}
    kinds = {"transaction_date": "date", "hrts_ticket_count": "int", "has_hrts": "boolean", "has_mw": "boolean", "has_pg": "boolean"}
    rest = [F.lit(1 if c in amounts else None).cast("decimal(15,2)" if c in amounts else kinds.get(c, "string")).alias(c)
            for c in recon.ITEM_COLUMNS if c not in found.columns]
    return found.select("*", *rest).withColumn("period_end", F.last_day("period_start"))


def test_readers_see_the_latest_completed_run(spark, store):
    assert recon_items.newest_batches(spark, store).count() == 0
    first = recon_items.close_months(spark, store, made_items(spark, ("a", "MATCH_PENDING", "x", JANUARY[0]), ("b", "MATCH_CLEAN", "x", FEBRUARY[0])))
    broken = made_items(spark, ("a", "MATCH_CLEAN", "x", JANUARY[0])).withColumn("mw_channel", F.raise_error(F.lit("the disk is full")).cast("string"))
    with pytest.raises(Exception, match="the disk is full"):
        recon_items.close_months(spark, store, broken)

    def states():
        return sorted((r.status, r.error is not None) for r in recon_items.run_states(spark, store).collect())

    def seen():
        return {(r.golden_reference, r.recon_status) for r in recon_items.visible_items(spark, store).collect()}

    assert states() == [("COMPLETED", False), ("FAILED", True)]
    assert seen() == {("a", "MATCH_PENDING"), ("b", "MATCH_CLEAN")}
    recon_items._log_state(spark, store, "REC-died", recon_items.RUNNING)
    later = dt.datetime.now() + dt.timedelta(minutes=1)
    recon_items.close_months(spark, store, made_items(spark, ("a", "MATCH_CLEAN", "x", JANUARY[0])), run_time=later)
    assert states() == [("COMPLETED", False)] * 2 + [("FAILED", True), ("RUNNING", False)]
    assert seen() == {("a", "MATCH_CLEAN"), ("b", "MATCH_CLEAN")}
    assert recon_items.latest_batch(spark, store, dt.date(2026, 1, 9)).first().match_clean == 1
    assert recon_items.visible_items(spark, store, f"{first}-202601").first().recon_status == "MATCH_PENDING"
    assert [r.start_date.month for r in recon_items.newest_batches(spark, store).collect()] == [1, 2, 1]


def test_periods_without_items_complete_with_zeros(spark, store):
    recon_items.close_months(spark, store, made_items(spark, ("a", "MATCH_CLEAN", "x", FEBRUARY[0])), periods=[JANUARY, FEBRUARY])
    rows = {r.start_date.month: r for r in recon_items.newest_batches(spark, store).collect()}
    assert (rows[1].total_refs, rows[1].sum_hrts, rows[2].total_refs) == (0, 0, 1)
    assert recon_items.latest_batch(spark, store, dt.date(2026, 3, 1)).count() == 0


def test_a_window_without_items_is_an_empty_batch(spark, small, store):
    inputs = (jobs._recon_sales(spark, small), jobs._recon_middleware(spark, small), jobs._settlements(spark, small))
    batch = recon_items.run_batch(spark, store, *inputs, dt.date(1999, 1, 1), dt.date(1999, 1, 2))
    assert recon_items.visible_items(spark, store, batch).count() == 0
    assert recon_items.completed_batches(spark, store).first().total_refs == 0


def test_exports_hold_decisions_and_notes(spark, store, tmp_path):
    # made-up disputes and decisions
    items = made_items(spark, ("r1", "DISPUTE_UNSETTLED", "Pay, \"one\"", JANUARY[0]), ("r1", "DISPUTE_UNSETTLED", "Pay, \"one\"", FEBRUARY[0]),
                       ("r2", "DISPUTE_ORPHAN_PAID", "pay/two", JANUARY[0]), ("R2", "DISPUTE_ORPHAN_PAID", "Pay/two", JANUARY[0]))
    events = spark.createDataFrame([(1, "B", "r1", "resolved ", "Said \"no\",\nthen yes", "me", dt.datetime(2026, 3, 1)),
                                    (2, "B", "r2", "IGNORED", None, "me", dt.datetime(2026, 3, 1))],
                                   "resolution_id long, batch_no string, golden_reference string, resolution_status string, "
                                   "resolution_notes string, resolved_by string, resolved_at timestamp_ntz")
    recon_items.close_months(spark, store, items, events)
    rows = recon_items.export_rows(recon_items.visible_items(spark, store), keep=(F.col("period_start").alias("start_date"),))
    found = sorted(map(tuple, rows.collect()))
    assert {r[1]: r[-2:] for r in found} == {
        "r1": ("RESOLVED", "Said \"no\",\nthen yes"), "r2": ("IGNORED", ""), "R2": ("UNRESOLVED", "")}
    recon_items.write_provider_exports(rows, str(tmp_path / "files"))
    files = glob.glob(f"{tmp_path}/files/*/part-*")
    assert len(files) == 3
    read = []
    for name in files:
        with open(name, newline="", encoding="utf-8") as f:
            assert f.read().endswith("\r\n")
            f.seek(0)
            header, *records = csv.reader(f)
        assert header == recon_items.EXPORT_LABELS
        assert len({r[3] for r in records}) == 1
        read += records
    assert sorted(read) == sorted(list(r[1:]) for r in found)
