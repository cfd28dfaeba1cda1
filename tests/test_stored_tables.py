"""Stored tables at their edges: no rows, only rejected rows, nothing to move, odd cells and search texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railmart.functions.parse import parse_clock_time
from railmart.operators import tables
from railmart.plans import ingest, maintenance, recon_items, upload
from railmart.schemas import DECLARED_LANDING_SCHEMAS
from railmart.session import run_folder
from railmart.streaming import resolution_stream


def sales_rows(spark, *rows):
    """Landed ticket sales from dicts; other columns are null."""
    layout = DECLARED_LANDING_SCHEMAS["ticket_sales"]
    return spark.createDataFrame(
        [{"source_file": f"f{k}.csv", "file_time": dt.datetime(2025, 1, 1 + k), "row_no": 1, **r} for k, r in enumerate(rows)], layout)


def test_table_without_rows_reads_back(spark):
    path = run_folder(spark, "test") + "/t"
    tables.overwrite_partitions(spark.createDataFrame([], "a int, m string"), path, "m")
    assert tables.read_stored(spark, path).columns == ["a", "m"]
    assert tables.read_stored(spark, path).count() == 0


def test_first_batch_of_rejects_only_then_a_good_one(spark):
    store = run_folder(spark, "test")
    good = {"order_no": "O1", "ticket_no": "T1", "purchase_date": dt.date(2025, 3, 4)}
    audit = upload.ingest_new_rows(spark, store, {"sales": sales_rows(spark, {"order_no": None})})
    assert [(r.source_file, r.rows_accepted) for r in audit.collect()] == [("f0.csv", 0)]
    upload.ingest_new_rows(spark, store, {"sales": sales_rows(spark, {"order_no": ""}, good)})
    rows = upload.current_view(spark, store, ingest.SALES).collect()
    assert [(r.order_no, r.ticket_no) for r in rows] == [("O1", "T1")]


def test_first_resolution_event_may_be_invalid(spark, tmp_path):
    store, landing = str(tmp_path / "store"), tmp_path / "landing"
    event = (1, "REC-1", "ref", "NONSENSE", None, "me", dt.datetime(2025, 1, 1))
    for status, states in (("NONSENSE", 0), ("RESOLVED", 1)):
        row = (event[0] + states, *event[1:3], status, *event[4:])
        spark.createDataFrame([row], DECLARED_LANDING_SCHEMAS["dispute_resolutions"]).write.mode("append").parquet(
            str(landing / "dispute_resolutions.parquet"))
        resolution_stream.run_resolution_stream(spark, str(landing), store, str(tmp_path / "ckpt"))
        assert resolution_stream.state_table(spark, store).count() == states
        assert spark.read.parquet(f"{store}/resolution_quarantine").count() == 1


def test_resolution_stream_restarts_with_late_and_repeated_events(spark, tmp_path):
    store, landing = str(tmp_path / "store"), tmp_path / "landing"
    # made-up decisions: (id, reference, status, day)
    deliveries = [[(1, "a", "RESOLVED", 5), (2, "b", "ignored", 5)], [(3, "a", "UNRESOLVED", 2), (1, "a", "RESOLVED", 5)],
                  [(5, "a", "IGNORED", 5), (4, "a", "UNRESOLVED", 5), (6, "b", "RESOLVED", None)]]
    seen = []
    for rows in deliveries:
        events = [(i, "REC-1", ref, status, None, "me", day and dt.datetime(2025, 1, day)) for i, ref, status, day in rows]
        spark.createDataFrame(events, DECLARED_LANDING_SCHEMAS["dispute_resolutions"]).write.mode("append").parquet(
            str(landing / "dispute_resolutions.parquet"))
        resolution_stream.run_resolution_stream(spark, str(landing), store, str(tmp_path / "ckpt"))
        seen.append({r.golden_reference: (r.resolution_status, r.events) for r in resolution_stream.state_table(spark, store).collect()})
    assert seen == [{"a": ("RESOLVED", 1), "b": ("IGNORED", 1)}, {"a": ("RESOLVED", 2), "b": ("IGNORED", 1)},
                    {"a": ("IGNORED", 4), "b": ("IGNORED", 2)}]


def test_nothing_to_archive(spark):
    store = run_folder(spark, "test")
    tables.write_new(spark.createDataFrame([("2025-03", 5)], "m string, net int"), f"{store}/live", "m")
    moved = maintenance.archive_months(spark, f"{store}/live", f"{store}/old", f"{store}/new", "m", "net", "2025-01")
    assert moved.count() == 0 and tables.read_stored(spark, f"{store}/new").count() == 1


def test_backslash_is_an_ordinary_search_character(spark):
    ids = "golden_reference string, recon_status string, provider string, hrts_order_no string, mw_order_id string, pg_trx_id string"
    items = spark.createDataFrame([("a\\b", "x", "p", None, None, None), ("ab", "x", "p", None, None, None)], ids)
    assert [r.golden_reference for r in recon_items.search_items(items, "\\").collect()] == ["a\\b"]


@pytest.mark.parametrize("text, time", [("0.25", "06:00:00"), (".5", "12:00:00"), ("0.999999", "00:00:00"), ("7:05", "07:05:00"), ("1.5", None)])
def test_clock_times(spark, text, time):
    assert spark.range(1).select(parse_clock_time(F.lit(text)).alias("t")).first().t == time


def test_a_load_stopped_inside_a_swap_loses_no_row(spark, small, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    rows = spark.read.parquet(f"{small}/ticket_refunds.parquet")
    upload.ingest_new_rows(spark, store, {"refund": rows})
    before = {tuple(r) for r in upload.current_view(spark, store, ingest.REFUND).collect()}

    def stopped(df, path, partition_col):
        # the old partitions are gone and the new ones have not arrived
        df.limit(0).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upload, "overwrite_partitions", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            upload.ingest_new_rows(spark, store, {"refund": rows})
    upload.ingest_new_rows(spark, store, {"refund": rows.limit(1)})
    assert {tuple(r) for r in upload.current_view(spark, store, ingest.REFUND).collect()} == before


def test_staged_partitions_are_swapped_in_without_a_shuffle(spark, tmp_path):
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    tables.write_new(spark.range(100).selectExpr("id", "cast(id % 3 as string) AS m"), staged, "m")
    spark.sparkContext.setJobGroup("swap", "swap")
    tables.overwrite_partitions(tables.read_stored(spark, staged), live, "m")
    status = spark.sparkContext.statusTracker()
    assert [len(status.getJobInfo(job).stageIds) for job in status.getJobIdsForGroup("swap")] == [1]
    assert tables.read_stored(spark, live).count() == 100
