"""Reconciliation batches on storage, and the views finance staff use on their items.

A run reconciles one or more periods and stores a batch for each. It logs that it is RUNNING, writes its items
(partitioned by ``batch_no``) and batch records, and then logs COMPLETED, or FAILED with the error. Readers
only see batches of completed runs, so a run that fails or dies leaves the batches before it in place. Listing,
search, export and detail are plain filters and sorts over the items.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmart.operators.tables import append_rows, path_exists, read_stored
from railmart.plans import recon
from railmart.plans.resolution import latest_per_reference

RUNS_TABLE = "reconciliation_runs"
ITEMS_TABLE = "reconciliation_items"
BATCHES_TABLE = "reconciliation_batches"

# Sortable item columns; any other requested column sorts by golden_reference.
SORTABLE = ["golden_reference", "recon_status", "transaction_date", "provider", "hrts_amount", "pg_gross_amount",
            "pg_net_amount"]

# Export header labels, in column order.
EXPORT_LABELS = ["Golden Reference ID", "Recon Status", "Date", "Provider", "Channel", "Has HRTS", "HRTS Order No",
                 "HRTS Station", "HRTS Fare Amount (IDR)", "Has Middleware", "MW Order ID", "MW Gross Amount (IDR)",
                 "MW Fee (IDR)", "MW Settlement (IDR)", "Has PG", "PG Trx ID", "PG Gross Amount (IDR)",
                 "PG Fee Amount (IDR)", "PG Net Settled (IDR)", "PG Status", "Variance Amount (IDR)",
                 "Resolution Status", "Resolution Notes"]
EXPORT_COLUMNS = ["golden_reference_id", "recon_status", "date", "provider", "channel", "has_hrts", "hrts_order_no",
                  "hrts_station", "hrts_fare_amount", "has_middleware", "mw_order_id", "mw_gross_amount", "mw_fee",
                  "mw_settlement", "has_pg", "pg_trx_id", "pg_gross_amount", "pg_fee_amount", "pg_net_settled",
                  "pg_status", "variance_amount", "resolution_status", "resolution_notes"]


RUNNING, COMPLETED, FAILED = "RUNNING", "COMPLETED", "FAILED"
RUN_LAYOUT = "run_no string, status string, error string, logged_at timestamp"
BATCH_LAYOUT = ("batch_no string, start_date date, end_date date, total_refs long, match_clean long, match_pending long, "
                "dispute_amount_mismatch long, dispute_unsettled long, dispute_orphan_paid long, mw_orphan long, "
                "sum_hrts decimal(24,2), sum_mw decimal(24,2), sum_pg_gross decimal(24,2), sum_pg_net decimal(24,2), "
                "sum_fee decimal(24,2), sum_abs_variance decimal(24,2), run_no string, provider_filter string, "
                "created_at timestamp_ntz, completed_at timestamp")


def _stored(spark: SparkSession, path: str, layout: str) -> DataFrame:
    return read_stored(spark, path) if path_exists(spark, path) else spark.createDataFrame([], layout)


def _log_state(spark: SparkSession, store: str, run_no: str, state: str, error: str | None = None) -> None:
    row = spark.createDataFrame([(run_no, state, error)], "run_no string, status string, error string")
    append_rows(row.withColumn("logged_at", F.current_timestamp()), f"{store}/{RUNS_TABLE}")


@contextmanager
def logged_run(spark: SparkSession, store: str, run_no: str) -> Iterator[None]:
    """Log that a run has started and how it ended."""
    _log_state(spark, store, run_no, RUNNING)
    try:
        yield
    except BaseException as error:
        _log_state(spark, store, run_no, FAILED, f"{type(error).__name__}: {error}"[:1000])
        raise
    _log_state(spark, store, run_no, COMPLETED)


def run_states(spark: SparkSession, store: str) -> DataFrame:
    """The state of every run: run_no, status, error and when it was logged. A run that died stays RUNNING."""
    ended = F.col("status") != RUNNING
    last = F.max_by(F.struct("status", "error", "logged_at"), ended)
    return _stored(spark, f"{store}/{RUNS_TABLE}", RUN_LAYOUT).groupBy("run_no").agg(last.alias("s")).select("run_no", "s.*")


def store_batches(spark: SparkSession, store: str, run_no: str, items: DataFrame, events: DataFrame | None = None,
                  periods: list[tuple[dt.date, dt.date]] | None = None, provider: str | None = None,
                  run_time: dt.datetime | None = None, one_batch: bool = False) -> None:
    """Store one batch per period of ``items``, which carry ``period_start`` and ``period_end``.

    Items get the latest decision on their reference from ``events``. Periods with items get a batch, and so do
    those of ``periods``, with zero totals if they have none.
    A batch is numbered by run and month, or by its run alone if it is the only one.
    """
    if events is None:
        events = spark.createDataFrame([], "resolution_id long, batch_no string, golden_reference string, resolution_status string, "
                                           "resolution_notes string, resolved_by string, resolved_at timestamp_ntz")
    number = F.lit(run_no) if one_batch else F.concat(F.lit(f"{run_no}-"), F.date_format("period_start", "yyyyMM"))
    with logged_run(spark, store, run_no):
        decisions = latest_per_reference(events).drop("resolved_in_batch", "events")
        decided = items.drop("resolution_status", "batch_no").join(decisions, "golden_reference", "left").select("*", number.alias("batch_no"))
        decided = decided.withColumn("resolution_status", F.coalesce("resolution_status", F.lit("UNRESOLVED")))
        append_rows(decided.hint("rebalance", "batch_no"), f"{store}/{ITEMS_TABLE}", "batch_no")
        written = read_stored(spark, f"{store}/{ITEMS_TABLE}").filter(F.col("batch_no").startswith(run_no))
        totals = recon.batch_totals(written, "batch_no", "period_start", "period_end")
        wanted = spark.createDataFrame(periods or [], "period_start date, period_end date")
        wanted = wanted.union(totals.select("period_start", "period_end")).distinct()
        wanted = wanted.select(number.alias("batch_no"), "*")
        counts = [c for c in totals.columns if c not in wanted.columns]
        totals = wanted.join(totals.drop("period_start", "period_end"), "batch_no", "left").fillna(0, counts)
        records = totals.withColumnsRenamed({"period_start": "start_date", "period_end": "end_date"}).withColumns({
            "run_no": F.lit(run_no), "provider_filter": F.lit(provider or "ALL"),
            "created_at": F.lit(run_time or dt.datetime.now()).cast("timestamp_ntz"), "completed_at": F.current_timestamp()})
        append_rows(records, f"{store}/{BATCHES_TABLE}")


def run_batch(spark: SparkSession, store: str, sales: DataFrame, middleware: DataFrame, settlements: DataFrame,
              lo: dt.date = recon.DEFAULT_FROM, hi: dt.date = recon.DEFAULT_TO, provider: str | None = None,
              run_time: dt.datetime | None = None, events: DataFrame | None = None) -> str:
    """Reconcile one period and store it as a batch; returns its number."""
    run_time = run_time or dt.datetime.now()
    batch_no = recon.batch_number(run_time, salt=f"{lo}|{hi}|{provider}")
    items = recon.reconcile(sales, middleware, settlements, lo, hi, provider, batch_no)
    items = items.withColumns({"period_start": F.lit(lo), "period_end": F.lit(hi)})
    store_batches(spark, store, batch_no, items, events, [(lo, hi)], provider, run_time, one_batch=True)
    return batch_no


def close_months(spark: SparkSession, store: str, items: DataFrame, events: DataFrame | None = None,
                 run_time: dt.datetime | None = None, periods: list[tuple[dt.date, dt.date]] | None = None) -> str:
    """Store one batch per month of ``items`` from ``recon.reconcile_months``; returns the run's number."""
    run_time = run_time or dt.datetime.now()
    run_no = recon.batch_number(run_time, salt="months")
    store_batches(spark, store, run_no, items, events, periods, None, run_time)
    return run_no


def closing_report(items: DataFrame) -> DataFrame:
    """Per month and status of stored items: how many are decided or open, and the amounts at stake."""
    decision = F.col("resolution_status")
    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(24,2)")
    return items.groupBy(F.col("period_start").alias("start_date"), F.col("period_end").alias("end_date"),
                         "recon_status").agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(decision == s).alias(s.lower()) for s in ("RESOLVED", "IGNORED", "UNRESOLVED")],
        total("hrts_amount").alias("hrts_amount"), total("pg_gross_amount").alias("pg_gross_amount"),
        total(F.when(decision == "UNRESOLVED", F.abs("amount_variance"))).alias("open_variance"))


def completed_batches(spark: SparkSession, store: str) -> DataFrame:
    """Batch records of completed runs, with their status; none before the first run."""
    done = run_states(spark, store).filter(F.col("status") == COMPLETED).select("run_no", "status")
    return _stored(spark, f"{store}/{BATCHES_TABLE}", BATCH_LAYOUT).join(done, "run_no")


def newest_batches(spark: SparkSession, store: str, most: int = 10) -> DataFrame:
    """The ``most`` batches created last, newest first; of one run, the latest period comes first."""
    return completed_batches(spark, store).orderBy(F.col("created_at").desc(), F.col("start_date").desc()).limit(most)


def latest_batch(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """The batch created last whose period contains ``day``; no row if none does."""
    holding = completed_batches(spark, store).filter(F.lit(day).between(F.col("start_date"), F.col("end_date")))
    return holding.orderBy(F.col("created_at").desc(), F.col("start_date").desc()).limit(1)


def stored_periods(spark: SparkSession, store: str) -> list[tuple[dt.date, dt.date]]:
    """The periods of all completed runs, for a rerun that also covers those where nothing is left."""
    return sorted(map(tuple, completed_batches(spark, store).select("start_date", "end_date").distinct().collect()))


def latest_per_period(spark: SparkSession, store: str) -> DataFrame:
    """batch_no of the batch created last for each period."""
    return completed_batches(spark, store).groupBy("start_date", "end_date", "provider_filter").agg(
        F.max_by("batch_no", F.struct("created_at", "batch_no")).alias("batch_no")).select("batch_no")


def visible_items(spark: SparkSession, store: str, batch_no: str | None = None) -> DataFrame:
    """Items of completed runs only; without ``batch_no``, of each period's latest batch."""
    items = read_stored(spark, f"{store}/{ITEMS_TABLE}")
    if batch_no is not None:
        return items.filter(F.col("batch_no") == batch_no).join(completed_batches(spark, store).select("batch_no"), "batch_no", "left_semi")
    return items.join(latest_per_period(spark, store), "batch_no", "left_semi")


def items_of_run(spark: SparkSession, store: str, run_no: str) -> DataFrame:
    """All items of one completed run."""
    batches = completed_batches(spark, store).where(F.col("run_no") == run_no).select("batch_no")
    return read_stored(spark, f"{store}/{ITEMS_TABLE}").join(batches, "batch_no", "left_semi")


def changed_statuses(before: DataFrame, after: DataFrame) -> DataFrame:
    """References whose status differs between two runs over the same periods, or that only one of them has."""
    def side(items: DataFrame, name: str) -> DataFrame:
        return items.select(F.col("period_start").alias("start_date"), "golden_reference", F.col("recon_status").alias(f"{name}_status"),
                            F.col("amount_variance").alias(f"{name}_variance"), F.col("resolution_status").alias(f"{name}_decision"))

    both = side(before, "old").join(side(after, "new"), ["start_date", "golden_reference"], "full")
    return both.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "start_date", "golden_reference", "old_status", "new_status", "old_variance", "new_variance",
        F.coalesce("new_decision", "old_decision").alias("resolution_status"))


def filter_items(items: DataFrame, recon_status: str | None = None, provider: str | None = "ALL",
                 resolution_status: str | None = None) -> DataFrame:
    """Optional exact filters; provider 'ALL' (or None) does not filter."""
    if recon_status:
        items = items.filter(F.col("recon_status") == recon_status)
    if provider and provider != "ALL":
        items = items.filter(F.col("provider") == provider)
    if resolution_status:
        items = items.filter(F.col("resolution_status") == resolution_status)
    return items


def sort_order(sort_by: str | None, direction: str | None) -> list[Column]:
    """Whitelisted sort column; ascending only when asked; NULLs last ascending, first descending."""
    col = sort_by if sort_by in SORTABLE else "golden_reference"
    asc = (direction or "").strip().upper() == "ASC"
    first = F.col(col).asc_nulls_last() if asc else F.col(col).desc_nulls_first()
    return [first, F.col("golden_reference").asc()]


def page(df: DataFrame, order: list[Column], page_no: int, size: int, skipped: int = 0, total: int | None = None) -> DataFrame:
    """Rows (page_no-1)*size+1 .. page_no*size of ``df`` in ``order``, with position and totals.

    The sort keeps only the top ``page_no*size`` rows per task (TakeOrderedAndProject with an
    offset), so a page never sorts the whole table in one task. If ``df`` lacks the first ``skipped`` rows
    or others behind the page, ``total`` is the number of all rows.
    """
    page_no, size = max(1, int(page_no)), max(1, int(size))
    offset = (page_no - 1) * size
    rows_in_all = df.agg(F.count(F.lit(1))).scalar() if total is None else F.lit(total).cast("long")
    rows = df.orderBy(*order).offset(offset - skipped).limit(size)
    pos = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(pos) + F.lit(offset)).cast("bigint").alias("position"), "*",
        rows_in_all.alias("total_rows"),
        F.greatest(F.lit(1), F.ceil(rows_in_all / F.lit(size))).cast("bigint").alias("total_pages"))


def items_page(items: DataFrame, recon_status: str | None = None, provider: str | None = "ALL",
               resolution_status: str | None = None, sort_by: str | None = None, direction: str | None = None,
               page_no: int = 2, size: int = 50) -> DataFrame:
    filtered = filter_items(items, recon_status, provider, resolution_status)
    p = page(filtered, sort_order(sort_by, direction), page_no, size)
    return p.select("position", "golden_reference", "recon_status", "provider", "transaction_date", "hrts_amount",
                    "pg_gross_amount", "total_rows", "total_pages")


SEARCHED = ["golden_reference", "hrts_order_no", "mw_order_id", "pg_trx_id"]


def matches_text(text: str) -> Column:
    """Whether ``text`` occurs (ignoring case; '%' and '_' act as wildcards) in one of the searched ids."""
    escaped = text.replace("\\", "\\\\")
    found = F.lit(False)
    for c in SEARCHED:
        found = found | F.coalesce(F.col(c).ilike(f"%{escaped}%"), F.lit(False))
    return found


def search_items(items: DataFrame, text: str) -> DataFrame:
    """Items with ``text`` in one of their ids, by ``matches_text``."""
    return items.filter(matches_text(text)).select("golden_reference", "recon_status", "provider", "hrts_order_no", "mw_order_id",
                                                   "pg_trx_id")


def item_detail(items: DataFrame, ref: str | None = None) -> DataFrame:
    """One item by exact golden reference; default the least reference with an amount mismatch."""
    if ref is None:
        target = items.filter(F.col("recon_status") == "DISPUTE_AMOUNT_MISMATCH").agg(
            F.min("golden_reference")).scalar()
    else:
        target = F.lit(ref)
    return items.filter(F.col("golden_reference") == target).select(
        "golden_reference", "recon_status", "provider", "amount_variance", "has_hrts", "has_mw", "has_pg")


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit("TRUE")).otherwise(F.lit("FALSE"))


def _amount(c: str) -> Column:
    return F.coalesce(F.col(c).cast("decimal(38,2)").cast("string"), F.lit("0.00"))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def export_rows(items: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """``keep`` and the 23 text fields of the finance export for every item, ordered by golden reference.

    Stored items carry the decision and notes of their reference; items without notes have ''.
    """
    if "resolution_notes" not in items.columns:
        items = items.withColumn("resolution_notes", F.lit(None).cast("string"))
    t = _text
    fields = [t("golden_reference"), t("recon_status"), F.coalesce(F.date_format("transaction_date", "yyyy-MM-dd"),
                                                                  F.lit("")),
              t("provider"), t("payment_channel"), _flag("has_hrts"), t("hrts_order_no"), t("hrts_station"),
              _amount("hrts_amount"), _flag("has_mw"), t("mw_order_id"), _amount("mw_amount"), _amount("mw_fee"),
              _amount("mw_settlement_amount"), _flag("has_pg"), t("pg_trx_id"), _amount("pg_gross_amount"),
              _amount("pg_fee_amount"), _amount("pg_net_amount"), t("pg_settlement_status"),
              _amount("amount_variance"), t("resolution_status"), t("resolution_notes")]
    return items.select(*keep, *[f.alias(n) for f, n in zip(fields, EXPORT_COLUMNS, strict=True)]).orderBy("golden_reference_id")


# Export fields written without quotes (flags and amounts); all other fields are quoted.
UNQUOTED = {"has_hrts", "has_middleware", "has_pg", "hrts_fare_amount", "mw_gross_amount", "mw_fee", "mw_settlement",
            "pg_gross_amount", "pg_fee_amount", "pg_net_settled", "variance_amount"}


def csv_line(rows: DataFrame) -> Column:
    parts = []
    for c in EXPORT_COLUMNS:
        v = F.col(c)
        if c not in UNQUOTED:
            v = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        parts.append(v)
    return F.concat_ws(",", *parts)


def write_export(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write the export as one CSV file: header, then records in golden-reference order, CRLF line ends."""
    header = spark.createDataFrame([(0, ",".join(EXPORT_LABELS), "")], "k int, line string, ref string")
    body = rows.select(F.lit(1).alias("k"), csv_line(rows).alias("line"), F.col("golden_reference_id").alias("ref"))
    (header.unionByName(body).orderBy("k", "ref").coalesce(1).select("line")
     .write.mode("overwrite").option("lineSep", "\r\n").text(path))


def write_provider_exports(rows: DataFrame, path: str) -> None:
    """Write one CSV file per provider under ``path``, in order of start_date and reference.

    A provider's file is sorted and streamed by one task, which needs no more memory for more records.
    """
    header = rows.select("provider").distinct().select("provider", F.lit(",".join(EXPORT_LABELS)).alias("line"), F.lit(None).cast("date").alias("month"),
                                                       F.lit("").alias("ref"))
    body = rows.select("provider", csv_line(rows).alias("line"), F.col("start_date").alias("month"), F.col("golden_reference_id").alias("ref"))
    # A value's own folder name may not tell "a" from "A" on every storage, so the folder is named by its code points.
    named = header.unionByName(body).withColumn("file", F.hex("provider"))
    (named.repartition("file").sortWithinPartitions("file", F.col("month").asc_nulls_first(), "ref").select("file", "line")
     .write.partitionBy("file").option("lineSep", "\r\n").text(path))
