"""Row estimates from sketches stay close to the exact counts, also when rows come again."""

from __future__ import annotations

from railmart import jobs
from railmart.plans import estimates, ingest, upload


def test_estimates_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = {r.table_name: r.estimated_rows for r in jobs.estimated_table_rows(spark, folder).collect()}
    assert abs(found["sales"] / ingest.current_sales(spark, folder, ()).count() - 1) < 0.02
    assert abs(found["refund"] / ingest.current_refunds(spark, folder, ()).count() - 1) < 0.02
    assert found["occupancy"] == ingest.current_occupancy(spark, folder, ()).count()


def test_loads_keep_the_sketches_of_stored_tables(spark, small, tmp_path):
    store = str(tmp_path / "store")
    assert estimates.estimated_rows(spark, f"{store}/refund_sketches") == 0
    rows = spark.read.parquet(f"{small}/ticket_refunds.parquet")
    upload.ingest_new_rows(spark, store, {"refund": rows})
    once = estimates.estimated_rows(spark, f"{store}/refund_sketches")
    upload.ingest_new_rows(spark, store, {"refund": rows})
    assert estimates.estimated_rows(spark, f"{store}/refund_sketches") == once
    assert abs(once / upload.current_view(spark, store, ingest.REFUND).count() - 1) < 0.02
