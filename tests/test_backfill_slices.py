"""Slice-by-slice backfill: slices together equal one fold, reruns resume, marts match the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from railmart.operators import marts, upsert
from railmart.operators.tables import path_exists
from railmart.plans import backfill, ingest
from railmart.sources.landing import read_landing


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sliced_refund_backfill_equals_one_fold_and_resumes(spark, small, tmp_path):
    raw = read_landing(spark, small, "ticket_refunds")
    staged = backfill.staged_refunds(raw)
    work = str(tmp_path / "work")
    table = backfill.run_sliced_backfill(spark, staged, "refund_month", backfill.fold_staged_refunds,
                                         f"{work}/refund", marts.refund_mart, f"{work}/refund_mart", work, 6)
    cols = list(ingest.REFUND.columns)
    want = rows(backfill.backfill_refunds(raw), cols)
    assert rows(table, cols) == want
    mart = spark.read.parquet(f"{work}/refund_mart").drop("summary_month")
    assert rows(mart, marts.refund_mart(table).columns) == rows(marts.refund_mart(table), marts.refund_mart(table).columns)

    months = sorted(r[0] for r in table.select("refund_month").distinct().collect())
    slices = backfill.month_slices(months, 6)
    assert len(slices) > 1 and all(path_exists(spark, f"{work}/done/{s[0]}_{s[-1]}") for s in slices)
    again = backfill.run_sliced_backfill(spark, staged, "refund_month", backfill.fold_staged_refunds,
                                         f"{work}/refund", marts.refund_mart, f"{work}/refund_mart", work, 6)
    assert rows(again, cols) == want


def test_interrupted_backfill_completes_the_missing_slices(spark, small, tmp_path):
    raw = read_landing(spark, small, "train_occupancy")
    staged = backfill.staged_occupancy(raw)
    months = sorted(r[0] for r in staged.select("train_month").distinct().collect())
    first = backfill.month_slices(months, 1)[0]
    work = str(tmp_path / "work")
    # a run that stopped after its first slice: only that slice is written and committed
    backfill.run_sliced_backfill(spark, staged.filter(F.col("train_month").isin(first)), "train_month",
                                 backfill.fold_staged_occupancy, f"{work}/occ", marts.occupancy_mart,
                                 f"{work}/occ_mart", str(tmp_path / "first"), 1)
    done = backfill.run_sliced_backfill(spark, staged, "train_month", backfill.fold_staged_occupancy,
                                        f"{work}/occ", marts.occupancy_mart, f"{work}/occ_mart", work, 1)
    cols = list(ingest.OCCUPANCY.columns)
    assert rows(done, cols) == rows(backfill.backfill_occupancy(raw), cols)


def test_insert_if_absent_copy_keeps_first_rows_and_rerun_inserts_nothing(spark, small, tmp_path):
    raw = read_landing(spark, small, "ticket_sales")
    staged = backfill.staged_sales(raw)
    work = str(tmp_path / "work")
    cols = list(ingest.SALES.columns)
    first = rows(backfill.insert_if_absent_in_slices(spark, staged, f"{work}/sales", work), cols)
    assert first == rows(backfill.insert_if_absent_sales(raw), cols)
    again = backfill.insert_if_absent_in_slices(spark, staged, f"{work}/sales", work)
    assert rows(again, cols) == first


def test_insert_if_absent_copy_deals_large_months_to_several_tasks(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_SHARE", 20)
    raw = read_landing(spark, small, "ticket_sales")
    table = backfill.insert_if_absent_in_slices(spark, backfill.staged_sales(raw), str(tmp_path / "sales"), str(tmp_path))
    assert rows(table, ingest.SALES.columns) == rows(backfill.insert_if_absent_sales(raw), ingest.SALES.columns)
