"""Runnable jobs and reports, one function per job, each taking ``(spark, folder)``.

``folder`` holds the landed tables as ``<name>.parquet``. Every job derives what it needs
from them (the current keyed tables, the marts) as lazy DataFrame plans and returns the
result DataFrame; jobs that change stored tables write under the session's shared
storage folder (``spark.checkpoint.dir``) and return what they wrote or verified.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.functions.parse import parse_compact_date
from railmart.operators import hashed_tables, marts, tables
from railmart.operators.upsert import ARRIVAL_ORDER
from railmart.plans import (audits, backfill, dashboard, estimates, ingest, journeys, legacy_views, maintenance, recon, releases, resolution,
                            upload, upload_files, verify)
from railmart.plans import recon_items as recon_items_store
from railmart.session import run_folder
from railmart.sources import sheets
from railmart.sources.landing import read_landing
from railmart.streaming import ingest_stream, resolution_stream


# ---------------------------------------------------------------- ingest (stored tables)

def stored_ingest(spark: SparkSession, folder: str, *kinds: ingest.Kind) -> str:
    """Ingest every landed row of ``kinds`` into a fresh store and return the store folder.

    Rejected rows go to the store's quarantine, accepted rows are folded into the stored
    tables (month partitions or key buckets, only touched ones rewritten), the daily marts
    are refreshed for the affected dates and one audit row per source file is appended.
    """
    store = run_folder(spark, "ingest")
    upload.ingest_new_rows(spark, store, {k.name: read_landing(spark, folder, k.table) for k in kinds})
    return store


def _ingest_one(spark: SparkSession, folder: str, kind: ingest.Kind) -> DataFrame:
    return upload.current_view(spark, stored_ingest(spark, folder, kind), kind)


def ingest_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Sales table: cleaned rows, rejects quarantined, folded per ticket key in arrival order, stored
    by purchase month with its mart and audit rows; returns the stored table."""
    return _ingest_one(spark, folder, ingest.SALES)


def ingest_refund_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Refund table: parsed text dates, rejects quarantined, folded per refund key, stored by refund month."""
    return _ingest_one(spark, folder, ingest.REFUND)


def ingest_occupancy_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy table: normalised rates and fares, folded per train/date/segment/class, stored by month."""
    return _ingest_one(spark, folder, ingest.OCCUPANCY)


def ingest_middleware_log(spark: SparkSession, folder: str) -> DataFrame:
    """Middleware table: parsed log lines folded per business serial number, stored in key buckets."""
    return _ingest_one(spark, folder, ingest.MIDDLEWARE)


def ingest_xendit_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Xendit settlements folded per transaction id, stored in key buckets."""
    return _ingest_one(spark, folder, ingest.XENDIT)


def ingest_finnet_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Finnet settlements folded per invoice, stored in key buckets."""
    return _ingest_one(spark, folder, ingest.FINNET)


def ingest_doku_qr_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Doku QR settlements folded per transaction id, stored in key buckets."""
    return _ingest_one(spark, folder, ingest.DOKU_QR)


def ingest_doku_all_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Doku all-channel settlements folded per invoice number, stored in key buckets."""
    return _ingest_one(spark, folder, ingest.DOKU_ALL)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed row the ingest rejects, with the first rule it breaks."""
    return ingest.rejected_rows(spark, folder)


def ingest_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per landed source file: kind, provider, rows read/accepted/rejected, first date.

    All eight kinds are ingested into a fresh store; the audit table there is append-only.
    """
    return upload.audit_table(spark, stored_ingest(spark, folder, *ingest.KINDS))


def ingest_result_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per report kind: files, accepted rows and distinct business dates touched."""
    return ingest.ingest_rollup(spark, folder)


def parse_middleware_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log lines without folding, one per distinct (source_file, line_no)."""
    return ingest.parsed_middleware_lines(spark, folder)


# ---------------------------------------------------------------- marts

def _sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_mart(ingest.current_sales(spark, folder, marts.SALES_MART_INPUT))


def _refund_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.refund_mart(ingest.current_refunds(spark, folder, marts.REFUND_MART_INPUT))


def _occupancy_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.occupancy_mart(ingest.current_occupancy(spark, folder, marts.OCCUPANCY_MART_INPUT))


def _stored_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Write ``mart`` partitioned by summary month into a fresh folder and return the stored rows."""
    path = run_folder(spark, name)
    tables.overwrite_partitions(marts.with_summary_month(mart), path, "summary_month", True)
    return tables.read_stored(spark, path).select(*mart.columns)


def daily_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales mart of the current sales table, written partitioned by summary month."""
    return _stored_mart(spark, "sales-mart", _sales_mart(spark, folder))


def daily_refund_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refund mart of the current refund table, written partitioned by summary month."""
    return _stored_mart(spark, "refund-mart", _refund_mart(spark, folder))


def daily_occupancy_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily occupancy mart of the current occupancy table, written partitioned by summary month."""
    return _stored_mart(spark, "occupancy-mart", _occupancy_mart(spark, folder))


# ---------------------------------------------------------------- dashboard

def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tickets, gross and net revenue over the default chosen range."""
    return dashboard.daily_trend(_sales_mart(spark, folder))


def default_window_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trend over the last 60 days back from the newest sales date."""
    return dashboard.default_window_trend(_sales_mart(spark, folder))


def station_top6(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.station_top6(_sales_mart(spark, folder))


def payment_top6(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.payment_top6(_sales_mart(spark, folder))


def occupancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.occupancy_trend(_occupancy_mart(spark, folder), _sales_mart(spark, folder))


def gateway_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement summary per gateway and for the middleware, over whole tables."""
    return dashboard.gateway_summary(
        ingest.current_xendit(spark, folder, ("amount", "total_fee", "total_vat", "net_amount", "settlement_status")),
        ingest.current_finnet(spark, folder, ("trx_amount", "trx_amount_settle", "payment_status")),
        ingest.current_doku_qr(spark, folder, ("amount", "status")),
        ingest.current_doku_all(spark, folder, ("amount", "status")),
        ingest.current_middleware(spark, folder, ("transaction_amount", "processing_fee", "additional_vat",
                                                  "settlement_amount")))


def gateway_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gateway_totals(gateway_summary(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(spark, _sales_mart(spark, folder), _occupancy_mart(spark, folder),
                                    gateway_totals(spark, folder))


# ---------------------------------------------------------------- reconciliation

def _recon_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.current_sales(spark, folder, recon.TICKET_INPUT)


def _recon_middleware(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.current_middleware(spark, folder, recon.MIDDLEWARE_INPUT)


def _settlements(spark: SparkSession, folder: str) -> DataFrame:
    return recon.unified_settlements(ingest.current_xendit(spark, folder, recon.XENDIT_INPUT),
                                     ingest.current_finnet(spark, folder, recon.FINNET_INPUT),
                                     ingest.current_doku_qr(spark, folder, recon.DOKU_QR_INPUT),
                                     ingest.current_doku_all(spark, folder, recon.DOKU_ALL_INPUT))


def recon_ticket_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket layer of the default window: one row per golden reference."""
    return recon.ticket_layer(_recon_sales(spark, folder))


def recon_middleware_layer(spark: SparkSession, folder: str) -> DataFrame:
    return recon.middleware_layer(_recon_middleware(spark, folder))


def recon_gateway_layer(spark: SparkSession, folder: str) -> DataFrame:
    return recon.gateway_layer(_settlements(spark, folder))


def recon_items(spark: SparkSession, folder: str, provider: str | None = None,
                batch_no: str | None = None) -> DataFrame:
    """Items of one reconciliation over the default window (lazy, nothing written)."""
    return recon.reconcile(_recon_sales(spark, folder), _recon_middleware(spark, folder),
                           _settlements(spark, folder), provider=provider, batch_no=batch_no)


def reconcile_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run a reconciliation of the default window: items written, then the batch record; returns the items."""
    store = run_folder(spark, "reconciliation")
    batch_no = recon_items_store.run_batch(spark, store, _recon_sales(spark, folder), _recon_middleware(spark, folder),
                                           _settlements(spark, folder))
    return recon_items_store.visible_items(spark, store, batch_no).select(*recon.ITEM_COLUMNS)


def recon_provider_filter(spark: SparkSession, folder: str, provider: str = "finnet") -> DataFrame:
    """Reconciliation where only one provider's settlements take part."""
    return recon_items(spark, folder, provider=provider)


def recon_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return recon.batch_totals(recon_items(spark, folder))


def recon_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return recon.status_breakdown(recon_items(spark, folder))


def recon_provider_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return recon.provider_breakdown(recon_items(spark, folder))


def recon_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return recon.batch_kpis(recon.batch_totals(recon_items(spark, folder)))


def recon_items_page(spark: SparkSession, folder: str) -> DataFrame:
    """Second page of 50 items, default filters and sort."""
    return recon_items_store.items_page(recon_items(spark, folder))


def recon_search(spark: SparkSession, folder: str, text: str = "xnd_00") -> DataFrame:
    return recon_items_store.search_items(recon_items(spark, folder), text)


def recon_item_detail(spark: SparkSession, folder: str) -> DataFrame:
    return recon_items_store.item_detail(recon_items(spark, folder))


def recon_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Finance export of the default run: the CSV file is written, its 23 text fields returned."""
    store = run_folder(spark, "recon-export")
    tables.write_new(recon_items_store.export_rows(recon_items(spark, folder)), f"{store}/rows")
    rows = tables.read_stored(spark, f"{store}/rows")
    recon_items_store.write_export(spark, rows, f"{store}/items_csv")
    return rows


def export_dispute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Close every month, then write a CSV file per provider with all disputed items and their decisions."""
    store = _closed_months(spark, folder)
    disputed = recon_items_store.visible_items(spark, store).filter(F.col("recon_status").startswith("DISPUTE"))
    rows = recon_items_store.export_rows(disputed, keep=(F.col("period_start").alias("start_date"),))
    tables.write_new(rows, f"{store}/disputed")
    rows = tables.read_stored(spark, f"{store}/disputed")
    recon_items_store.write_provider_exports(rows, f"{store}/dispute_files")
    return rows


def _batches_of_year(spark: SparkSession, folder: str, year: int = 2026) -> str:
    """Reconcile each month of ``year`` and store a batch for it, also where nothing happened."""
    store = run_folder(spark, "monthly-batches")
    months = [(dt.date(year, m, 1), dt.date(year + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)) for m in range(1, 13)]
    items = recon.reconcile_months(_recon_sales(spark, folder), _recon_middleware(spark, folder),
                                   _settlements(spark, folder), months[0][0], months[-1][1])
    recon_items_store.close_months(spark, store, items, periods=months)
    return store


def recent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent stored batches, newest first, after reconciling each month of 2026."""
    return recon_items_store.newest_batches(spark, _batches_of_year(spark, folder)).select(
        "start_date", "end_date", F.col("total_refs").alias("total_transactions"), F.col("match_clean").alias("total_matched_clean"), "status")


def latest_batch_summary(spark: SparkSession, folder: str, day: str = "2026-08-15") -> DataFrame:
    """Totals of the latest completed batch whose period contains ``day``, from the stored batches."""
    batch = recon_items_store.latest_batch(spark, _batches_of_year(spark, folder), dt.date.fromisoformat(day))
    return batch.select("start_date", "end_date", "total_refs", "match_clean", "match_pending", "dispute_amount_mismatch",
                        "dispute_unsettled", "dispute_orphan_paid", "mw_orphan", "sum_hrts", "sum_pg_gross")


def resolution_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current resolution per (batch, reference): events are appended to a stored log (unknown
    statuses quarantined), and the state is the latest valid event of each pair in that log."""
    store = run_folder(spark, "resolutions")
    return resolution.current_state(
        resolution.append_events(spark, store, read_landing(spark, folder, "dispute_resolutions")))


def recon_resolution_join(spark: SparkSession, folder: str) -> DataFrame:
    """Dispute worklist of the default run: every item that is not a clean match, with the latest
    human decision on its reference from any earlier batch and whether it is still open."""
    return resolution.dispute_worklist(recon_items(spark, folder), read_landing(spark, folder, "dispute_resolutions"))


def _closed_months(spark: SparkSession, folder: str) -> str:
    """Reconcile every month and store it with its decisions."""
    store = run_folder(spark, "month-close")
    items = recon.reconcile_months(_recon_sales(spark, folder), _recon_middleware(spark, folder),
                                   _settlements(spark, folder))
    recon_items_store.close_months(spark, store, items, read_landing(spark, folder, "dispute_resolutions"))
    return store


def close_reconciliation_months(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end close: every month reconciled and stored with its decisions; returns what is settled and open."""
    return recon_items_store.closing_report(recon_items_store.visible_items(spark, _closed_months(spark, folder)))


def rerun_closed_months(spark: SparkSession, folder: str, close_day: int = 4) -> DataFrame:
    """Close every month with the files it had then, run all months again with all files, and list what changed."""
    def known(kind: ingest.Kind, columns: tuple[str, ...]) -> DataFrame:
        return ingest.known_at_close(kind, ingest.accepted(ingest.prepared(spark, folder, kind)), columns, close_day)

    store, events = run_folder(spark, "rerun"), read_landing(spark, folder, "dispute_resolutions")
    settled = recon.unified_settlements(known(ingest.XENDIT, recon.XENDIT_INPUT), known(ingest.FINNET, recon.FINNET_INPUT),
                                        known(ingest.DOKU_QR, recon.DOKU_QR_INPUT), known(ingest.DOKU_ALL, recon.DOKU_ALL_INPUT))
    closed = recon.reconcile_months(known(ingest.SALES, recon.TICKET_INPUT), known(ingest.MIDDLEWARE, recon.MIDDLEWARE_INPUT), settled)
    first = recon_items_store.close_months(spark, store, closed, events)
    again = recon.reconcile_months(_recon_sales(spark, folder), _recon_middleware(spark, folder), _settlements(spark, folder))
    second = recon_items_store.close_months(spark, store, again, events, periods=recon_items_store.stored_periods(spark, store))
    return recon_items_store.changed_statuses(*(recon_items_store.items_of_run(spark, store, run) for run in (first, second)))


def find_double_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """References for which money came in more than once, beside the tickets sold under them."""
    xendit = audits.incoming_payments(ingest.current_xendit(spark, folder, recon.XENDIT_INPUT + ("type",)))
    settlements = recon.unified_settlements(xendit, ingest.current_finnet(spark, folder, recon.FINNET_INPUT),
                                            ingest.current_doku_qr(spark, folder, recon.DOKU_QR_INPUT),
                                            ingest.current_doku_all(spark, folder, recon.DOKU_ALL_INPUT))
    return audits.double_settlements(settlements, ingest.current_sales(spark, folder, ("plat_trade_no", "after_tax_price")))


def match_refunds_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund beside the ticket it pays back: missing sales, early refunds and refunds above the price."""
    refunds = ingest.current_refunds(spark, folder, ("order_no", "ticket_no", "refund_date", "purchase_date",
                                                     "actual_refund_amount"))
    return audits.refund_audit(refunds, ingest.current_sales(spark, folder, (*audits.TICKET_KEY, "after_tax_price")))


def _sales_and_refunds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ingest.current_sales(spark, folder, journeys.SALES_INPUT), ingest.current_refunds(spark, folder, journeys.REFUND_INPUT)


def deferred_revenue_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement of money received for journeys that are still to be made."""
    return journeys.deferred_revenue(*_sales_and_refunds(spark, folder))


def match_tickets_to_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers and fares of the occupancy reports beside the valid tickets sold."""
    return journeys.tickets_beside_occupancy(*_sales_and_refunds(spark, folder), ingest.current_occupancy(spark, folder, ("sum_passengers", "total_fare")))


def unique_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, orders and travellers per month, quarter, year and in total, answered from stored monthly summaries."""
    path = run_folder(spark, "travellers") + "/months"
    estimates.summarise_months(ingest.current_sales(spark, folder, ("purchase_month", "nik_passport_no")), path)
    return estimates.travellers_by_period(spark, path)


# ---------------------------------------------------------------- probes on the current tables

def latest_day_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest sales day of the mart with its tickets and net revenue (one row, also when empty)."""
    mart = _sales_mart(spark, folder)
    newest = mart.agg(F.max("summary_date")).scalar()
    day = mart.filter(F.col("summary_date") == newest)
    return day.agg(F.max("summary_date").alias("latest_date"),
                   F.coalesce(F.sum("total_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
                   F.coalesce(F.sum("total_net_amount"), F.lit(0)).cast("decimal(24,2)").alias("net_revenue"))


def recent_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the ten newest purchase dates, newest first."""
    per_day = ingest.current_sales(spark, folder, ()).groupBy("purchase_date").agg(F.count(F.lit(1)).alias("rows"))
    return per_day.orderBy(F.col("purchase_date").desc()).limit(10)


def single_day_check(spark: SparkSession, folder: str, day: str = "2026-06-15") -> DataFrame:
    """Tickets and net revenue of one purchase day; no row when the day has no sales."""
    d = F.lit(day).cast("date")
    return (ingest.current_sales(spark, folder, ("after_tax_price",)).filter(F.col("purchase_date") == d).groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("after_tax_price").cast("decimal(22,2)").alias("net_revenue")))


def _current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"sales": ingest.current_sales(spark, folder, ()), "refund": ingest.current_refunds(spark, folder, ()),
            "occupancy": ingest.current_occupancy(spark, folder, ()),
            "middleware": ingest.current_middleware(spark, folder, ()),
            "pg_xendit": ingest.current_xendit(spark, folder, ()), "pg_finnet": ingest.current_finnet(spark, folder, ()),
            "pg_doku_qr": ingest.current_doku_qr(spark, folder, ()),
            "pg_doku_all": ingest.current_doku_all(spark, folder, ())}


def legacy_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """The current sales table under the legacy spreadsheet captions (40 columns)."""
    return legacy_views.legacy_sales_view(ingest.current_sales(spark, folder))


def legacy_refund_view(spark: SparkSession, folder: str) -> DataFrame:
    """The current refund table under the legacy spreadsheet captions (45 columns), dates as text."""
    return legacy_views.legacy_refund_view(ingest.current_refunds(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows of the eight current tables and the three marts."""
    tables = _current_tables(spark, folder)
    tables.update({"sales_mart": _sales_mart(spark, folder), "refund_mart": _refund_mart(spark, folder),
                   "occupancy_mart": _occupancy_mart(spark, folder)})
    return verify.row_counts(tables)


def estimated_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the fact tables for the statistics panel: sales and refunds from key sketches, occupancy exact."""
    store, found = run_folder(spark, "estimates"), []
    for kind in (ingest.SALES, ingest.REFUND):
        rows = ingest.accepted(ingest.prepared(spark, folder, kind))
        estimates.add_sketches(rows, kind.keys, kind.partition_col, f"{store}/{kind.name}")
        found.append((kind.name, estimates.estimated_rows(spark, f"{store}/{kind.name}")))
    exact = verify.row_counts({"occupancy": ingest.current_occupancy(spark, folder, ())})
    return spark.createDataFrame(found, "table_name string, estimated_rows double").unionByName(
        exact.select("table_name", F.col("rows").cast("double").alias("estimated_rows")))


def overlap_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Middleware x Xendit and middleware x Finnet join pairs on the golden reference."""
    mw = ingest.current_middleware(spark, folder, ())
    x = verify.pair_count(mw, "business_serial_number", ingest.current_xendit(spark, folder, ("reference",)),
                          "reference")
    f = verify.pair_count(mw, "business_serial_number", ingest.current_finnet(spark, folder, ()), "trx_invoice")
    return (x.select(F.lit("middleware_xendit").alias("pair"), "pairs")
            .unionByName(f.select(F.lit("middleware_finnet").alias("pair"), "pairs")))


def reference_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    return verify.tickets_per_serial(ingest.current_middleware(spark, folder, ()),
                                     ingest.current_sales(spark, folder, ("plat_trade_no",)))


def verify_fact_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distinct dates, date range and amount sum of each fact table and its mart."""
    return verify.union_all([
        verify.fact_aggregates("sales", ingest.current_sales(spark, folder, ("after_tax_price",)), "purchase_date",
                               "after_tax_price"),
        verify.fact_aggregates("sales_mart", _sales_mart(spark, folder), "summary_date", "total_net_amount"),
        verify.fact_aggregates("refund", ingest.current_refunds(spark, folder, ("refund_amount",)), "refund_date",
                               "refund_amount"),
        verify.fact_aggregates("refund_mart", _refund_mart(spark, folder), "summary_date", "total_refund_amount"),
        verify.fact_aggregates("occupancy", ingest.current_occupancy(spark, folder, ("total_fare",)), "train_date",
                               "total_fare"),
        verify.fact_aggregates("occupancy_mart", _occupancy_mart(spark, folder), "summary_date", "total_fare"),
    ])


def monthly_checksum(spark: SparkSession, folder: str) -> DataFrame:
    return verify.monthly_checksum([
        ("sales", ingest.current_sales(spark, folder, ("purchase_month", "after_tax_price")), "purchase_month",
         "after_tax_price"),
        ("refund", ingest.current_refunds(spark, folder, ("refund_month", "refund_amount")), "refund_month",
         "refund_amount"),
        ("occupancy", ingest.current_occupancy(spark, folder, ("train_month", "total_fare")), "train_month",
         "total_fare")])


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    month = F.date_format("summary_date", "yyyy-MM")
    return verify.partition_inventory([
        ("sales", ingest.current_sales(spark, folder, ("purchase_month",)), F.col("purchase_month")),
        ("refund", ingest.current_refunds(spark, folder, ("refund_month",)), F.col("refund_month")),
        ("occupancy", ingest.current_occupancy(spark, folder, ("train_month",)), F.col("train_month")),
        ("sales_mart", _sales_mart(spark, folder), month),
        ("refund_mart", _refund_mart(spark, folder), month),
        ("occupancy_mart", _occupancy_mart(spark, folder), month)])


def partition_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per fact table against the provisioned months 2023-10 .. 2027-12."""
    return verify.union_all([
        verify.coverage("sales", read_landing(spark, folder, "ticket_sales"), F.col("purchase_date")),
        verify.coverage("refund", read_landing(spark, folder, "ticket_refunds"),
                        parse_compact_date(F.col("refund_date"))),
        verify.coverage("occupancy", read_landing(spark, folder, "train_occupancy"), F.col("train_date"))])


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return verify.month_calendar(ingest.current_sales(spark, folder, ()), "purchase_date")


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.schema_differences(spark, folder)


def sample_references(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """An arbitrary sample of ``n`` distinct middleware serials (the limit is the feature)."""
    return ingest.current_middleware(spark, folder, ()).select("business_serial_number").limit(n)


# ---------------------------------------------------------------- backfill and copies

def latest_seq_per_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.latest_seq_per_ticket(read_landing(spark, folder, "ticket_sales"))


def backfill_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.backfill_sales(read_landing(spark, folder, "ticket_sales"))


def backfill_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the sales table one purchase month at a time, regenerating the daily sales mart per
    month, then verify fact against mart; returns the written table."""
    work = run_folder(spark, "backfill-sales")
    table = backfill.run_sliced_backfill(
        spark, backfill.staged_sales(read_landing(spark, folder, "ticket_sales")), "purchase_month",
        backfill.fold_staged_sales, f"{work}/sales", marts.sales_mart, f"{work}/sales_mart", work, 1)
    verify.check_fact_against_mart(table, "purchase_date", "after_tax_price", tables.read_stored(spark, f"{work}/sales_mart"),
                                   "total_tickets", "total_net_amount")
    return table.select(*ingest.SALES.columns)


def backfill_refund_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the refund table in half-year slices of refund date, upserting the daily refund mart per
    slice, then verify fact against mart; returns the written table."""
    work = run_folder(spark, "backfill-refund")
    table = backfill.run_sliced_backfill(
        spark, backfill.staged_refunds(read_landing(spark, folder, "ticket_refunds")), "refund_month",
        backfill.fold_staged_refunds, f"{work}/refund", marts.refund_mart, f"{work}/refund_mart", work, 6)
    verify.check_fact_against_mart(table, "refund_date", "refund_amount", tables.read_stored(spark, f"{work}/refund_mart"),
                                   "total_refund_tickets", "total_refund_amount")
    return table.select(*ingest.REFUND.columns)


def backfill_occupancy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the occupancy table by train month and upsert the daily occupancy mart, then verify."""
    work = run_folder(spark, "backfill-occupancy")
    table = backfill.run_sliced_backfill(
        spark, backfill.staged_occupancy(read_landing(spark, folder, "train_occupancy")), "train_month",
        backfill.fold_staged_occupancy, f"{work}/occupancy", marts.occupancy_mart, f"{work}/occupancy_mart",
        work, 12)
    verify.check_fact_against_mart(table, "train_date", "total_fare", tables.read_stored(spark, f"{work}/occupancy_mart"),
                                   None, "total_fare")
    return table.select(*ingest.OCCUPANCY.columns)


def backfill_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only copy of the historical sales into a new month-partitioned table in date slices,
    then compare counts and net sums of the staged keys (old) and the copy (new) per month."""
    work = run_folder(spark, "insert-if-absent")
    staged = backfill.staged_sales(read_landing(spark, folder, "ticket_sales"))
    table = backfill.insert_if_absent_in_slices(spark, staged, f"{work}/sales", work)
    compared = [*ingest.SALES.keys, "purchase_month", "after_tax_price"]
    old = backfill.keep_first(staged, ingest.SALES.keys, compared, list(ARRIVAL_ORDER))
    diff = verify.old_new(old, table, "purchase_month", "after_tax_price")
    verify.require_no_difference(diff)
    return table.select(*ingest.SALES.columns)


def delta_sync_copy(spark: SparkSession, folder: str, cutoff: str = "2026-12-15 00:00:00",
                    month: str = "2026-12") -> DataFrame:
    """Actions that bring month ``month`` of a copy (rows landed before ``cutoff``) up to the source."""
    raw, store = read_landing(spark, folder, "ticket_sales"), run_folder(spark, "delta-sync")
    copy = backfill.backfill_sales(raw.filter(F.col("file_time") < F.lit(cutoff).cast("timestamp_ntz")))
    hashed_tables.write_leaves(copy, f"{store}/copy", ingest.SALES.keys, "purchase_month")
    hashed_tables.write_leaves(backfill.backfill_sales(raw, months=[month]), f"{store}/source", ingest.SALES.keys, "purchase_month")
    return maintenance.sync_month(spark, f"{store}/source", f"{store}/copy", ingest.SALES.keys, "purchase_month", month,
                                  f"{store}/actions")


def reload_single_month(spark: SparkSession, folder: str, month: str = "2025-06") -> DataFrame:
    """Reload one month of the live sales table from staging; other months stay as they were."""
    store = run_folder(spark, "reload-month")
    tables.write_new(ingest.current_sales(spark, folder), f"{store}/sales", "purchase_month")
    staged = backfill.backfill_sales(read_landing(spark, folder, "ticket_sales"), months=[month])
    maintenance.reload_month(spark, f"{store}/sales", staged, "purchase_month", month)
    return tables.read_stored(spark, f"{store}/sales").select(*ingest.SALES.columns)


def archive_old_months(spark: SparkSession, folder: str, cutoff: str = "2025-01") -> DataFrame:
    """Archive sales months before ``cutoff`` after verifying counts; live keeps the rest."""
    store = run_folder(spark, "archive")
    tables.write_new(ingest.current_sales(spark, folder), f"{store}/sales_v1", "purchase_month")
    moved = maintenance.archive_months(spark, f"{store}/sales_v1", f"{store}/sales_archive", f"{store}/sales_v2",
                                       "purchase_month", "after_tax_price", cutoff)
    releases.set_tables(spark, f"{store}/names", {"sales": (f"{store}/sales_v2", "live"), "sales_archive": (f"{store}/sales_archive", "archive")})
    return moved.select("purchase_month", "archived_rows", "archived_net")


def switch_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Switch 'live' to the backfilled version and keep the ingested one as 'legacy'."""
    store = run_folder(spark, "switch")
    tables.write_new(ingest.current_sales(spark, folder), f"{store}/sales_old", "purchase_month")
    tables.write_new(backfill_sales_table(spark, folder), f"{store}/sales_new", "purchase_month")
    names = f"{store}/names"
    releases.set_tables(spark, names, {"live": (f"{store}/sales_old", "old"), "live_p": (f"{store}/sales_new", "new")})
    releases.switch_names(spark, names, {"live": "live_p", "legacy": "live", "live_p": None})
    amounts = dict.fromkeys(("live", "legacy"), "after_tax_price")
    return releases.live_summary(spark, names, amounts).select("table_name", "version", "row_count")


def atomic_version_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Release rebuilt sales and refund tables together and roll back, as a second session sees each stage."""
    store = run_folder(spark, "release")
    refunds = backfill.backfill_refunds(read_landing(spark, folder, "ticket_refunds"))
    for name, month, old, new in (("sales", "purchase_month", ingest.current_sales(spark, folder), backfill_sales_table(spark, folder)),
                                  ("refund", "refund_month", ingest.current_refunds(spark, folder), refunds)):
        tables.write_new(old, f"{store}/{name}-old", month)
        tables.write_new(new, f"{store}/{name}-new", month)
    names, other = f"{store}/names", spark.newSession()
    releases.set_tables(spark, names, {f"{n}{end}": (f"{store}/{n}-{v}", v) for n in ("sales", "refund") for end, v in (("", "old"), ("_p", "new"))})
    amounts = {f"{n}{end}": column for n, column in (("sales", "after_tax_price"), ("refund", "actual_refund_amount"))
               for end in ("", "_p", "_legacy")}

    def seen(stage: str) -> str:
        """The second session reads every name now and writes down what it finds."""
        path = f"{store}/seen/{stage}"
        releases.live_summary(other, names, amounts).select(F.lit(stage).alias("stage"), "*").write.parquet(path)
        return path

    stages = [seen("before")]
    releases.switch_names(spark, names, {
        "sales": "sales_p", "refund": "refund_p", "sales_legacy": "sales", "refund_legacy": "refund", "sales_p": None, "refund_p": None})
    stages.append(seen("switched"))
    releases.roll_back(spark, names)
    stages.append(seen("rolled_back"))
    return spark.read.parquet(*stages)


def add_column_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Middleware table stored partly in the layout without source_file, read back with the default ''."""
    store = run_folder(spark, "schema-evolution")
    mw = ingest.current_middleware(spark, folder)
    old = (F.col("middleware_transaction_time") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")) | \
        F.col("middleware_transaction_time").isNull()
    mw.filter(old).drop("source_file").write.parquet(f"{store}/middleware/layout=1")
    mw.filter(~old).write.parquet(f"{store}/middleware/layout=2")
    return maintenance.read_evolving(spark, f"{store}/middleware", {"source_file": ""}).select(
        *ingest.MIDDLEWARE.columns)


# ---------------------------------------------------------------- uploaded sheets and files

def _heads(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder, "report_heads")


def classify_report_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, header row and first data row of every uploaded sheet.

    Sheets of no known kind are in the result as such; their number, and that of the files
    without any usable sheet, is logged.
    """
    classified = sheets.classify_sheets(_heads(spark, folder))
    log = logging.getLogger("railmart.upload")
    unknown = classified.filter(F.col("sheet_type") == "unknown")
    log.warning("sheets of no known kind skipped: %d", unknown.count())
    failed = classified.groupBy("source_file").agg(
        F.count_if(F.col("sheet_type") != "unknown").alias("usable")).filter(F.col("usable") == 0)
    log.warning("uploaded files without a usable sheet: %d", failed.count())
    return classified


def preview_report_sheets(spark: SparkSession, folder: str) -> DataFrame:
    heads = _heads(spark, folder)
    return sheets.preview_sheets(heads, sheets.classify_sheets(heads))


def parse_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    heads = _heads(spark, folder)
    return sheets.parse_cells(heads, sheets.classify_sheets(heads))


def route_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.route_files(read_landing(spark, folder, "mw_log_lines"), _heads(spark, folder))


def ingest_uploaded_files(spark: SparkSession, folder: str, sheet_names: list[str] | None = None) -> DataFrame:
    """Load every uploaded workbook, CSV report and log into a fresh store; returns its records."""
    store = run_folder(spark, "uploads")
    upload_files.ingest_uploads(spark, store, read_landing(spark, folder, "uploaded_files"), sheet_names)
    return upload_files.stored_records(spark, store)


def audit_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upload history: per file its status, error, source, usable sheets and accepted rows."""
    return upload_files.audit_uploads(spark, run_folder(spark, "upload-audit"),
                                      read_landing(spark, folder, "uploaded_files"))


TABULAR_KINDS = ("sales", "refund", "occupancy", "pg_xendit", "pg_finnet", "pg_doku_qr", "pg_doku_all")


def ingest_report_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Whole spreadsheet upload job: classify sheets, map headers, ingest every tabular kind into
    stored tables (marts refreshed, audit appended) and report each uploaded file's outcome."""
    log = logging.getLogger("railmart.upload")
    heads = _heads(spark, folder)
    classified = sheets.classify_sheets(heads)
    columns = {k.name: k.columns for k in ingest.KINDS}
    mapped = sheets.header_columns(heads, classified, columns)
    unknown = classified.filter(F.col("sheet_type") == "unknown")
    log.warning("sheets of no known kind skipped: %d", unknown.count())
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("sheets"), F.count_if(F.col("sheet_type") != "unknown").alias("usable_sheets"),
        F.array_sort(F.collect_set(F.when(F.col("sheet_type") != "unknown", F.col("sheet_type")))).alias("kinds"))
    mapped_per_file = mapped.filter(F.col("column_name").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("mapped_columns"))
    store = run_folder(spark, "upload")
    upload.ingest_new_rows(spark, store, {k: read_landing(spark, folder, ingest.KIND_BY_NAME[k].table)
                                          for k in TABULAR_KINDS})
    return (per_file.join(mapped_per_file, "source_file", "left")
            .select("source_file", "sheets", "usable_sheets", "kinds",
                    F.coalesce("mapped_columns", F.lit(0)).alias("mapped_columns"),
                    F.when(F.col("usable_sheets") > 0, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
                    F.when(F.col("usable_sheets") == 0, F.lit("no usable sheet in file")).alias("error")))


def refresh_marts_for_dates(spark: SparkSession, folder: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Load files that arrived before ``cutoff``, then ingest the later ones; report the refreshed dates."""
    store = run_folder(spark, "refresh")
    c = F.lit(cutoff).cast("timestamp_ntz")
    facts = ("sales", "refund", "occupancy")
    landed = {k: read_landing(spark, folder, ingest.KIND_BY_NAME[k].table) for k in facts}
    upload.ingest_new_rows(spark, store, {k: df.filter(F.col("file_time") < c) for k, df in landed.items()})
    later = {k: df.filter(F.col("file_time") >= c) for k, df in landed.items()}
    upload.ingest_new_rows(spark, store, later)
    affected = None
    for k, df in later.items():
        kind = ingest.KIND_BY_NAME[k]
        d = ingest.accepted(ingest.PREPARE[k](df)).select(F.to_date(F.col(kind.business_date)).alias("summary_date"))
        affected = d if affected is None else affected.unionByName(d)
    affected = affected.filter(F.col("summary_date").isNotNull()).distinct()
    parts = []
    for mart_label, mart_name in (("sales", "sales_mart"), ("refund", "refund_mart"), ("occupancy", "occupancy_mart")):
        counts = upload.mart_table(spark, store, mart_name).groupBy("summary_date").agg(
            F.count(F.lit(1)).alias("group_rows"))
        parts.append(affected.join(counts, "summary_date", "left").select(
            F.lit(mart_label).alias("mart"), "summary_date",
            F.coalesce("group_rows", F.lit(0)).cast("bigint").alias("group_rows")))
    return verify.union_all(parts)


def stored_refresh_idempotence(spark: SparkSession, folder: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Refresh the stored marts twice for the dates of the files from ``cutoff`` on, and compare them after each."""
    store = run_folder(spark, "refresh-twice")
    c = F.lit(cutoff).cast("timestamp_ntz")
    landed = {k: read_landing(spark, folder, ingest.KIND_BY_NAME[k].table) for k in upload.FACT_KINDS}
    upload.ingest_new_rows(spark, store, {k: df.filter(F.col("file_time") < c) for k, df in landed.items()})
    dates = []
    for k, df in landed.items():
        kind = ingest.KIND_BY_NAME[k]
        later = ingest.accepted(ingest.PREPARE[k](df.filter(F.col("file_time") >= c)))
        upload.merge_kind(spark, store, kind, later)
        dates.append(later.select(F.to_date(kind.business_date).alias("d")))
    tables.write_new(verify.union_all(dates).dropna().distinct(), f"{store}/affected")
    affected = tables.read_stored(spark, f"{store}/affected")

    def copy_marts(state: str) -> dict[str, DataFrame]:
        for k in upload.FACT_KINDS:
            tables.write_new(upload.mart_table(spark, store, f"{k}_mart"), f"{store}/{state}/{k}")
        return {k: tables.read_stored(spark, f"{store}/{state}/{k}") for k in upload.FACT_KINDS}

    before = copy_marts("before")
    upload.refresh_marts(spark, store, affected)
    once = copy_marts("once")
    upload.refresh_marts(spark, store, affected)
    twice = copy_marts("twice")
    amounts = {"sales": "total_net_amount", "refund": "total_actual_refund", "occupancy": "total_fare"}
    return verify.union_all([
        audits.refresh_comparison(before[k], once[k], twice[k], affected.withColumnRenamed("d", "summary_date"), amount)
        .select(F.lit(k).alias("mart"), "*") for k, amount in amounts.items()])


def upload_history_page(spark: SparkSession, folder: str, f: str | None = "xendit", page_no: int = 1,
                        size: int = 20) -> DataFrame:
    """A page of the ingest history, newest first, filtered by source type or provider."""
    audit = ingest.audit_log(spark, folder)
    if f:
        source_types = [k.name for k in ingest.KINDS]
        audit = audit.filter(F.col("source_type") == f) if f in source_types else audit.filter(F.col("provider") == f)
    size = min(100, max(1, int(size)))
    order = [F.col("file_time").desc(), F.col("source_file").desc()]
    p = recon_items_store.page(audit, order, page_no, size)
    return p.select("position", "source_file", "source_type", "provider", "file_time", "rows_accepted", "total_rows",
                    "total_pages")


def dashboard_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard in one long table: section, item, metric, value."""
    sales_mart = _sales_mart(spark, folder)
    occ_mart = _occupancy_mart(spark, folder)
    summary = gateway_summary(spark, folder)

    def long(df: DataFrame, section: str, item: str) -> DataFrame:
        metrics = [c for c in df.columns if c != item]
        casted = df.select(F.col(item).cast("string").alias("item"),
                           *[F.col(m).cast("decimal(24,2)").alias(m) for m in metrics])
        return casted.unpivot("item", metrics, "metric", "value").select(
            F.lit(section).alias("section"), "item", "metric", "value")

    return verify.union_all([
        long(dashboard.default_window_trend(sales_mart), "sales_trend", "summary_date"),
        long(dashboard.station_top6(sales_mart), "station_top6", "station"),
        long(dashboard.payment_top6(sales_mart), "payment_top6", "channel"),
        long(dashboard.occupancy_trend(occ_mart, sales_mart), "occupancy_trend", "summary_date"),
        long(summary, "gateway_summary", "provider"),
        long(dashboard.gateway_totals(summary).withColumn("item", F.lit("ALL")), "gateway_totals", "item"),
    ])


# ---------------------------------------------------------------- streaming

def _stream_store(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> str:
    store = run_folder(spark, "stream")
    ingest_stream.run_ingest_stream(spark, folder, store, f"{store}/_checkpoints", kinds)
    return store


def stream_ingest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all eight landed kinds into stored tables; returns the audit rows written."""
    store = _stream_store(spark, folder, tuple(k.name for k in ingest.KINDS))
    return upload.audit_table(spark, store).select(
        "source_file", "file_time", "source_type", "provider", "rows_read", "rows_accepted", "rows_rejected",
        "first_affected_date")


def stream_middleware_upsert(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, ("middleware",))
    return upload.current_view(spark, store, ingest.MIDDLEWARE)


def stream_xendit_upsert(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, ("pg_xendit",))
    return upload.current_view(spark, store, ingest.XENDIT).select(
        "transaction_id", "reference", "status", "type", "amount", "net_amount", "payment_date", "settlement_status",
        "actual_settlement_time", "total_fee", "total_vat", "source_file")


def stream_sales_marts(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, ("sales",))
    return upload.mart_table(spark, store, "sales_mart")


def stream_resolution_state(spark: SparkSession, folder: str) -> DataFrame:
    store = run_folder(spark, "resolution-stream")
    resolution_stream.run_resolution_stream(spark, folder, store, f"{store}/_checkpoints/resolutions")
    return resolution_stream.state_table(spark, store)


def old_new_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rows and net amount of the ingested (old) and backfilled (new) sales tables, with differences."""
    return verify.old_new(ingest.current_sales(spark, folder, ("purchase_month", "after_tax_price")),
                          backfill_sales_table(spark, folder), "purchase_month",
                          "after_tax_price")
