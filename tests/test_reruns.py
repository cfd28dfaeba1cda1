"""Months run again after closing: what was known then, and which references changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railmart import jobs
from railmart.plans import ingest, recon, recon_items
from tests.test_batches import FEBRUARY, JANUARY, made_items


def test_versions_at_close_equal_tables_of_the_files_known_then(spark, small):
    """For each month, the versions at its closing are the month's rows of a table folded from the files that had arrived."""
    for kind, columns in ((ingest.FINNET, recon.FINNET_INPUT), (ingest.XENDIT, recon.XENDIT_INPUT), (ingest.SALES, recon.TICKET_INPUT),
                          (ingest.MIDDLEWARE, recon.MIDDLEWARE_INPUT)):
        rows = ingest.accepted(ingest.prepared(spark, small, kind)).cache()
        month = F.date_format(kind.business_date, "yyyy-MM")
        known = ingest.known_at_close(kind, rows, columns, 4).withColumn("_month", month).cache()
        for year, number in ((2025, 3), (2026, 9), (2026, 10)):
            closed = dt.datetime(year, number + 1, 4)
            then = ingest.fold(kind, rows.where(F.col("file_time") < closed), columns).where(month == f"{year}-{number:02}")
            found = known.where(F.col("_month") == f"{year}-{number:02}").drop("_month")
            assert sorted(map(str, found.select(*then.columns).collect())) == sorted(map(str, then.collect()))


def test_changed_new_and_gone_references(spark, tmp_path):
    store = str(tmp_path / "store")
    now = dt.datetime(2026, 3, 4)
    first = recon_items.close_months(spark, store, made_items(
        spark, ("same", "MATCH_CLEAN", "x", JANUARY[0]), ("late", "MATCH_PENDING", "x", JANUARY[0]), ("moved", "MW_ORPHAN", "x", FEBRUARY[0])), run_time=now)
    second = recon_items.close_months(spark, store, made_items(
        spark, ("same", "MATCH_CLEAN", "x", JANUARY[0]), ("late", "MATCH_CLEAN", "x", JANUARY[0]), ("moved", "MW_ORPHAN", "x", JANUARY[0])),
        run_time=now + dt.timedelta(hours=1), periods=recon_items.stored_periods(spark, store))
    runs = [recon_items.items_of_run(spark, store, run) for run in (first, second)]
    found = {(r.start_date.month, r.golden_reference): (r.old_status, r.new_status) for r in recon_items.changed_statuses(*runs).collect()}
    assert found == {(1, "late"): ("MATCH_PENDING", "MATCH_CLEAN"), (1, "moved"): (None, "MW_ORPHAN"), (2, "moved"): ("MW_ORPHAN", None)}
    assert recon_items.changed_statuses(runs[1], runs[1]).count() == 0
    # the second run left February empty, and readers see that
    assert {r.golden_reference for r in recon_items.visible_items(spark, store).where("month(period_start) = 2").collect()} == set()
    assert recon_items.latest_batch(spark, store, dt.date(2026, 2, 3)).first().total_refs == 0


def test_rerun_of_the_landed_tables(spark, small):
    rows = jobs.rerun_closed_months(spark, small)
    assert rows.columns == ["start_date", "golden_reference", "old_status", "new_status", "old_variance", "new_variance", "resolution_status"]
    assert rows.where("old_status <=> new_status").isEmpty() and rows.count() > 0
