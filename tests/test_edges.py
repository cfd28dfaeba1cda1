"""Jobs on tables without rows and on files that hold next to nothing or very long cells."""

from __future__ import annotations

import datetime as dt

import pytest

from railmart import jobs
from railmart.plans import ingest, upload
from railmart.schemas import DECLARED_LANDING_SCHEMAS


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    """A folder with every landed table, none of which has a row."""
    folder = str(tmp_path_factory.mktemp("nothing"))
    for name, layout in DECLARED_LANDING_SCHEMAS.items():
        spark.createDataFrame([], layout).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.backfill_sales_history, jobs.backfill_refund_history, jobs.backfill_occupancy_history, jobs.backfill_insert_if_absent,
    jobs.reload_single_month, jobs.reconcile_batch, jobs.close_reconciliation_months, jobs.export_dispute_files, jobs.archive_old_months,
    jobs.delta_sync_copy, jobs.ingest_audit_log, jobs.ingest_result_rollup])
def test_no_rows_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0


def test_log_files_without_a_record_are_audited(spark, tmp_path):
    day = dt.datetime(2026, 1, 1)
    lines = [("a", 1, "Business Serial||x"), ("b", 1, "  "), ("b", 2, ""), ("c", 1, " "), ("c", 2, "Serial||x"), ("c", 3, "R1||x"),
             ("c", 3, "R1||x"), ("c", 4, "||x"), ("d", 1, "R2||x"), ("d", 2, "Serial no||x")]
    raw = spark.createDataFrame([(f, day, n, line) for f, n, line in lines], "source_file string, file_time timestamp_ntz, line_no int, line string")
    audit = upload.ingest_new_rows(spark, str(tmp_path / "store"), {"middleware": raw}).collect()
    assert {(r.source_file, r.rows_read, r.rows_accepted, r.rows_rejected, r.file_time) for r in audit} == {
        ("a", 0, 0, 0, day), ("b", 0, 0, 0, day), ("c", 2, 1, 1, day), ("d", 2, 2, 0, day)}
    assert len(audit) == 4
    assert {r.business_serial_number for r in upload.current_view(spark, str(tmp_path / "store"), ingest.MIDDLEWARE).collect()} == {
        "R1", "R2", "Serial no"}
