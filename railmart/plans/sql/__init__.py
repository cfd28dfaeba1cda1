"""Reference SQL (DuckDB dialect) stating what some queries return; used to test them.

Each ``<query>.sql`` file is one statement over the landed tables registered as views
under their own names. ``{{name}}`` inserts the CTE fragment ``<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _fragment(m.group(1)), text)


def _fragment(name: str) -> str:
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


# Queries stated by a reference statement in this folder.
QUERIES_WITH_SQL = [
    "ingest_sales_reports", "ingest_refund_reports", "ingest_occupancy_reports", "ingest_middleware_log",
    "ingest_xendit_settlements", "ingest_finnet_settlements", "ingest_doku_qr_settlements",
    "ingest_doku_all_settlements", "parse_middleware_lines", "daily_sales_mart", "daily_refund_mart",
    "daily_occupancy_mart", "daily_trend", "default_window_trend", "station_top6", "payment_top6", "occupancy_trend",
    "gateway_summary", "gateway_totals", "latest_day_snapshot", "recent_daily_counts", "single_day_check",
    "monthly_checksum", "overlap_pair_counts", "reference_semi_join", "latest_seq_per_ticket", "resolution_state",
    "recon_ticket_layer", "recon_middleware_layer", "recon_gateway_layer", "recon_batch_totals",
    "recon_status_breakdown", "recon_provider_breakdown", "recon_kpis", "backfill_sales_history",
    "backfill_insert_if_absent", "backfill_refund_history", "backfill_occupancy_history", "old_new_comparison",
    "delta_sync_copy", "reload_single_month", "archive_old_months", "switch_live_table", "add_column_with_default",
    "table_row_counts", "verify_fact_aggregates", "partition_inventory",
    "partition_coverage_check", "month_calendar", "schema_contract_check", "quarantine_rejected_rows",
    "ingest_audit_log", "stream_ingest_arrivals", "ingest_result_rollup", "upload_history_page",
    "stream_middleware_upsert", "stream_xendit_upsert", "stream_sales_marts", "stream_resolution_state",
    "dashboard_kpis", "recon_items_page", "recon_search", "recon_item_detail", "recon_csv_export",
    "classify_report_sheets", "preview_report_sheets", "parse_report_cells", "route_upload_files",
    "refresh_marts_for_dates", "recent_batches", "latest_batch_summary", "legacy_sales_view", "legacy_refund_view",
    "recon_resolution_join",
]
