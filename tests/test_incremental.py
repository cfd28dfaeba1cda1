"""Stored incremental ingest and streaming: replays, re-deliveries and restarts change nothing."""

from __future__ import annotations

import os
import threading

from pyspark.sql import functions as F

from railmart import jobs
from railmart.operators import marts
from railmart.plans import ingest, upload
from railmart.streaming.ingest_stream import run_ingest_stream
from railmart.streaming.resolution_stream import run_resolution_stream, state_table
from railmart.plans.resolution import current_state
from railmart.sources.landing import read_landing


def table_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_two_loads_equal_one_and_marts_match_rebuild(spark, small, tmp_path):
    store = str(tmp_path / "store")
    landed = {k: read_landing(spark, small, ingest.KIND_BY_NAME[k].table) for k in ("sales", "refund", "occupancy")}
    cut = F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    upload.ingest_new_rows(spark, store, {k: df.filter(F.col("file_time") >= cut) for k, df in landed.items()})
    upload.ingest_new_rows(spark, store, {k: df.filter(F.col("file_time") < cut) for k, df in landed.items()})
    upload.ingest_new_rows(spark, store, {"sales": landed["sales"]})
    assert table_rows(upload.current_view(spark, store, ingest.SALES)) == table_rows(jobs.ingest_sales_reports(spark, small))
    assert table_rows(upload.current_view(spark, store, ingest.REFUND)) == table_rows(jobs.ingest_refund_reports(spark, small))
    assert table_rows(upload.mart_table(spark, store, "sales_mart")) == table_rows(jobs.daily_sales_mart(spark, small))
    assert table_rows(upload.mart_table(spark, store, "occupancy_mart")) == table_rows(
        jobs.daily_occupancy_mart(spark, small))
    audit = upload.audit_table(spark, store)
    assert audit.count() == audit.select("source_file").distinct().count()


def test_mart_refresh_twice_equals_once(spark, small, tmp_path):
    store = str(tmp_path / "store")
    landed = {k: read_landing(spark, small, ingest.KIND_BY_NAME[k].table) for k in ("sales", "refund", "occupancy")}
    upload.ingest_new_rows(spark, store, landed)
    names = ("sales_mart", "refund_mart", "occupancy_mart")
    before = {n: table_rows(upload.mart_table(spark, store, n)) for n in names}
    month = upload.mart_table(spark, store, "sales_mart").groupBy(F.trunc("summary_date", "month").alias("m")).count() \
        .orderBy(F.col("count").desc(), "m").first().m

    def dates():
        """Every date of one busy month, each listed twice, plus a date without any facts; read
        from the sales mart that the refresh itself replaces."""
        sales = upload.mart_table(spark, store, "sales_mart")
        days = sales.filter(F.trunc("summary_date", "month") == month).select(F.col("summary_date").alias("d"))
        return days.unionByName(days).unionByName(spark.range(1).select(F.lit("1999-01-01").cast("date").alias("d")))

    upload.refresh_marts(spark, store, dates())
    once = {n: table_rows(upload.mart_table(spark, store, n)) for n in names}
    upload.refresh_marts(spark, store, dates())
    twice = {n: table_rows(upload.mart_table(spark, store, n)) for n in names}
    assert once == twice == before


def test_stream_restart_and_redelivery(spark, small, tmp_path):
    landing = tmp_path / "landing"
    raw = read_landing(spark, small, "gw_xendit")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    half = files[: len(files) // 2]
    os.makedirs(landing)
    first = raw.filter(F.col("source_file").isin(half))
    first.write.mode("append").parquet(str(landing / "gw_xendit.parquet"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    run_ingest_stream(spark, str(landing), store, ckpt, ("pg_xendit",))
    # the rest arrives after a restart, and the first half is delivered a second time
    raw.filter(~F.col("source_file").isin(half)).write.mode("append").parquet(str(landing / "gw_xendit.parquet"))
    first.write.mode("append").parquet(str(landing / "gw_xendit.parquet"))
    run_ingest_stream(spark, str(landing), store, ckpt, ("pg_xendit",))
    run_ingest_stream(spark, str(landing), store, ckpt, ("pg_xendit",))
    assert table_rows(upload.current_view(spark, store, ingest.XENDIT)) == table_rows(
        jobs.ingest_xendit_settlements(spark, small))
    assert table_rows(upload.audit_table(spark, store).drop("batch_id")) == table_rows(
        ingest.file_audit(ingest.XENDIT, ingest.prepared(spark, small, ingest.XENDIT), raw))


def test_resolution_stream_in_small_batches(spark, small, tmp_path):
    landing = tmp_path / "landing"
    events = read_landing(spark, small, "dispute_resolutions")
    ids = sorted(r.resolution_id for r in events.select("resolution_id").collect())
    step = max(1, len(ids) // 4)
    for i in range(0, len(ids), step):
        part = events.filter(F.col("resolution_id").isin(ids[::-1][i:i + step]))
        part.coalesce(1).write.mode("append").parquet(str(landing / "dispute_resolutions.parquet"))
    store = str(tmp_path / "store")
    run_resolution_stream(spark, str(landing), store, str(tmp_path / "ckpt"), max_files=1)
    assert table_rows(state_table(spark, store)) == table_rows(current_state(events))


def test_mart_sums_equal_fact_sums_per_date(spark, medium):
    sales = jobs.ingest_sales_reports(spark, medium)
    mart = marts.sales_mart(sales)
    a = sales.groupBy("purchase_date").agg(F.sum("after_tax_price").alias("s")).withColumnRenamed("purchase_date", "d")
    b = mart.groupBy("summary_date").agg(F.sum("total_net_amount").alias("s")).withColumnRenamed("summary_date", "d")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_of_several_kinds_run_at_the_same_time(spark, small, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(upload, "ingest_new_rows", lambda *args, **options: both.wait())
    run_ingest_stream(spark, small, str(tmp_path / "store"), str(tmp_path / "ckpt"), ("pg_xendit", "pg_finnet"))
    assert not both.broken
