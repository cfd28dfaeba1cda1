"""Three-way reconciliation of tickets, middleware and gateway settlements.

The three layers are each reduced to one row per golden reference (the 30-character
trade reference shared by all systems). Instead of two chained full outer joins, the
layers are unioned and grouped once by reference: every reference has at most three
rows there, so a hot reference cannot overload a task, and the whole match costs one
shuffle of already-aggregated rows. Classification is a single projection.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmart.functions.text import first_non_empty

DEFAULT_FROM = dt.date(2026, 10, 1)
DEFAULT_TO = dt.date(2026, 11, 9)

# Gateway providers in priority order, with the filter words that select each one.
PROVIDERS = ["Xendit", "Finnet", "Doku QR", "Doku All"]
PROVIDER_FILTER_WORDS = {"xendit": "Xendit", "finnet": "Finnet", "doku_qr": "Doku QR", "doku qr": "Doku QR",
                         "doku_all": "Doku All", "doku all": "Doku All"}

# Gateway status words (compared upper-cased) that count as settled in reconciliation.
RECON_SETTLED = ["SETTLED", "CAPTURED", "PAID", "SUCCESS"]

# Largest ticket-minus-gateway difference that still counts as a clean match (inclusive).
AMOUNT_TOLERANCE = 100

STATUSES = ["MATCH_CLEAN", "MATCH_PENDING", "DISPUTE_AMOUNT_MISMATCH", "DISPUTE_UNSETTLED", "DISPUTE_ORPHAN_PAID",
            "MW_ORPHAN"]

ITEM_COLUMNS = ["golden_reference", "recon_status", "transaction_date", "provider", "payment_channel", "has_hrts",
                "hrts_order_no", "hrts_ticket_count", "hrts_station", "hrts_amount", "hrts_trade_time", "has_mw",
                "mw_order_id", "mw_channel", "mw_amount", "mw_fee", "mw_settlement_amount", "mw_transaction_time",
                "has_pg", "pg_trx_id", "pg_gross_amount", "pg_fee_amount", "pg_net_amount", "pg_settlement_status",
                "pg_payment_time", "amount_variance", "resolution_status", "batch_no"]


def day_start(d: dt.date) -> Column:
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_end(d: dt.date) -> Column:
    """d 23:59:59 exactly; a fraction of a second later is outside the day range."""
    return F.lit(f"{d.isoformat()} 23:59:59").cast("timestamp_ntz")


def in_day_range(ts: Column, lo: dt.date, hi: dt.date) -> Column:
    return (ts >= day_start(lo)) & (ts <= day_end(hi))


def trade_time(date_col: Column, time_text: Column) -> Column:
    """Timestamp of a date and an 'HH:MM:SS' text ('00:00:00' when the text is NULL)."""
    t = F.coalesce(time_text, F.lit("00:00:00"))
    p = r"^(\d{2}):(\d{2}):(\d{2})$"
    return F.try_make_timestamp_ntz(
        years=F.year(date_col), months=F.month(date_col), days=F.dayofmonth(date_col),
        hours=F.regexp_extract(t, p, 1).try_cast("int"), mins=F.regexp_extract(t, p, 2).try_cast("int"),
        secs=F.regexp_extract(t, p, 3).try_cast("decimal(16,6)"))


def ticket_layer(sales: DataFrame, lo: dt.date = DEFAULT_FROM, hi: dt.date = DEFAULT_TO,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per golden reference of the sales in [lo, hi]: ticket count, amount, least values, trade time."""
    first, last = (F.lit(d.isoformat()).cast("date") for d in (lo, hi))
    s = sales.filter(F.col("purchase_date").between(first, last) & (F.col("plat_trade_no") != ""))
    return s.groupBy(*extra_keys, F.col("plat_trade_no").alias("ref_id")).agg(
        F.min("order_no").alias("hrts_order_no"),
        F.count(F.lit(1)).cast("int").alias("hrts_ticket_count"),
        F.min("ticketing_station").alias("hrts_station"),
        F.min("payment_gateway").alias("hrts_gateway"),
        F.min("ticketing_channel").alias("hrts_channel"),
        F.sum("after_tax_price").cast("decimal(22,2)").alias("hrts_amount"),
        F.min("purchase_date").alias("hrts_purchase_date"),
        F.min(trade_time(F.col("purchase_date"), F.col("purchase_time"))).alias("hrts_trade_time"))


def middleware_layer(middleware: DataFrame, lo: dt.date = DEFAULT_FROM, hi: dt.date = DEFAULT_TO) -> DataFrame:
    """Middleware rows in the whole-day range, one per business serial."""
    m = middleware.filter(in_day_range(F.col("middleware_transaction_time"), lo, hi)
                          & (F.col("business_serial_number") != ""))
    return m.select(
        F.col("business_serial_number").alias("ref_id"),
        F.col("middleware_serial_number").alias("mw_order_id"),
        F.when(F.coalesce(F.col("payment_gateway"), F.lit("")) == "", F.col("payment_channel"))
        .otherwise(F.col("payment_gateway")).alias("mw_channel"),
        F.col("transaction_amount").alias("mw_amount"),
        (F.col("processing_fee") + F.col("additional_vat")).cast("decimal(15,2)").alias("mw_fee"),
        F.col("settlement_amount").alias("mw_settlement_amount"),
        F.col("middleware_transaction_time").alias("mw_transaction_time"),
        F.to_date("middleware_transaction_time").alias("mw_date"))


def unified_settlements(xendit: DataFrame, finnet: DataFrame, doku_qr: DataFrame, doku_all: DataFrame) -> DataFrame:
    """The four settlement layouts in one schema (ref_id, provider, channel, trx id, amounts, status, time)."""
    def shape(df, provider, ref, channel, trx, gross, fee, net, status, time):
        return df.select(ref.alias("ref_id"), F.lit(provider).alias("provider"), channel.alias("payment_channel"),
                         trx.alias("pg_trx_id"), gross.cast("decimal(15,2)").alias("pg_gross_amount"),
                         fee.cast("decimal(15,2)").alias("pg_fee_amount"),
                         net.cast("decimal(15,2)").alias("pg_net_amount"), status.alias("pg_settlement_status"),
                         time.alias("pg_payment_time"))
    c = F.col
    parts = [
        shape(xendit, "Xendit", c("reference"), first_non_empty("channel_name", "channel", default="Virtual Account"),
              c("transaction_id"), c("amount"), c("total_fee") + c("total_vat"), c("net_amount"),
              c("settlement_status"), c("payment_date")),
        shape(finnet, "Finnet", c("trx_invoice"), first_non_empty("payment_channel", "sof_desc", default="Finpay"),
              c("trx_invoice"), c("trx_amount"), c("trx_amount") - c("trx_amount_settle"), c("trx_amount_settle"),
              c("payment_status"), c("payment_at_dt")),
        shape(doku_qr, "Doku QR", first_non_empty("qris_transaction_id", "transaction_id"),
              first_non_empty("issuer_name", default="QRIS"), c("transaction_id"), c("amount"), F.lit(0), c("amount"),
              c("status"), c("transaction_date")),
        shape(doku_all, "Doku All", c("invoice_number"),
              first_non_empty("payment_method", "payment_type", default="All Channels"), c("invoice_number"),
              c("amount"), F.lit(0), c("amount"), c("status"), c("transaction_date")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def provider_choice(provider: str | None) -> list[str]:
    """Providers kept by a provider filter word ('ALL' or None keeps all); unknown words raise."""
    if provider is None or provider.strip().upper() == "ALL":
        return list(PROVIDERS)
    word = provider.strip().lower()
    if word not in PROVIDER_FILTER_WORDS:
        raise ValueError(f"unknown provider filter: {provider!r}")
    return [PROVIDER_FILTER_WORDS[word]]


def priority(provider: Column) -> Column:
    expr = None
    for i, name in enumerate(PROVIDERS):
        expr = F.when(provider == name, F.lit(i)) if expr is None else expr.when(provider == name, F.lit(i))
    return expr


def gateway_layer(settlements: DataFrame, lo: dt.date = DEFAULT_FROM, hi: dt.date = DEFAULT_TO,
                  provider: str | None = None, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One winning settlement per reference: provider priority, then earliest time, then least trx id."""
    s = settlements.filter(in_day_range(F.col("pg_payment_time"), lo, hi) & (F.col("ref_id") != "")
                           & F.col("provider").isin(provider_choice(provider)))
    value_cols = ["provider", "payment_channel", "pg_trx_id", "pg_gross_amount", "pg_fee_amount", "pg_net_amount",
                  "pg_settlement_status", "pg_payment_time"]
    win = s.groupBy(*extra_keys, "ref_id").agg(F.min_by(F.struct(*value_cols), F.struct(
        priority(F.col("provider")).alias("p"), F.col("pg_payment_time"), F.col("pg_trx_id"))).alias("w"))
    return win.select(*extra_keys, "ref_id", *[F.col(f"w.{c}").alias(c) for c in value_cols]).withColumn(
        "pg_date", F.to_date("pg_payment_time"))


# Columns each layer reads from the current tables.
TICKET_INPUT = ("purchase_date", "purchase_time", "plat_trade_no", "order_no", "ticketing_station", "payment_gateway",
                "ticketing_channel", "after_tax_price")
MIDDLEWARE_INPUT = ("business_serial_number", "middleware_serial_number", "payment_gateway", "payment_channel",
                    "transaction_amount", "processing_fee", "additional_vat", "settlement_amount",
                    "middleware_transaction_time")
XENDIT_INPUT = ("reference", "channel_name", "channel", "transaction_id", "amount", "total_fee", "total_vat",
                "net_amount", "settlement_status", "payment_date")
FINNET_INPUT = ("trx_invoice", "payment_channel", "sof_desc", "trx_amount", "trx_amount_settle", "payment_status",
                "payment_at_dt")
DOKU_QR_INPUT = ("qris_transaction_id", "transaction_id", "issuer_name", "amount", "status", "transaction_date")
DOKU_ALL_INPUT = ("invoice_number", "payment_method", "payment_type", "amount", "status", "transaction_date")

H_COLS = ["hrts_order_no", "hrts_ticket_count", "hrts_station", "hrts_gateway", "hrts_channel", "hrts_amount",
          "hrts_purchase_date", "hrts_trade_time"]
M_COLS = ["mw_order_id", "mw_channel", "mw_amount", "mw_fee", "mw_settlement_amount", "mw_transaction_time", "mw_date"]
P_COLS = ["provider", "payment_channel", "pg_trx_id", "pg_gross_amount", "pg_fee_amount", "pg_net_amount",
          "pg_settlement_status", "pg_payment_time", "pg_date"]


def match_layers(h: DataFrame, m: DataFrame, p: DataFrame, keys: tuple[str, ...] = ("ref_id",)) -> DataFrame:
    """Union the three layers and group once by reference: one row per reference present anywhere."""
    def widen(df, own, tag):
        sel = [F.col(k) for k in keys] + [F.lit(tag).alias("_layer")]
        for group in (H_COLS, M_COLS, P_COLS):
            for c in group:
                sel.append(F.col(c) if group is own else F.lit(None).alias(c))
        return df.select(*sel)
    both = widen(h, H_COLS, "H").unionByName(widen(m, M_COLS, "M"), allowMissingColumns=False)
    both = both.unionByName(widen(p, P_COLS, "P"))
    # Casting the NULL placeholders happens through union type coercion; each layer has one row per key,
    # so taking the first non-NULL value per column is exact.
    aggs = [F.max(F.col("_layer") == "H").alias("has_hrts"), F.max(F.col("_layer") == "M").alias("has_mw"),
            F.max(F.col("_layer") == "P").alias("has_pg")]
    for c in H_COLS + M_COLS + P_COLS:
        aggs.append(F.first(c, ignorenulls=True).alias(c))
    return both.groupBy(*keys).agg(*aggs)


def classify(matched: DataFrame, lo: dt.date | Column, batch_no: str | None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Status, variance, provider/channel/date fallbacks of every matched reference."""
    c = F.col
    lo_col = lo if isinstance(lo, Column) else F.lit(lo)
    hrts = F.coalesce(c("hrts_amount"), F.lit(0)).cast("decimal(22,2)")
    gross = F.coalesce(c("pg_gross_amount"), F.lit(0)).cast("decimal(22,2)")
    settled = F.upper(c("pg_settlement_status")).isin(RECON_SETTLED)
    h, p = c("has_hrts"), c("has_pg")
    diff = hrts - gross
    status = (F.when(h & p & settled & (F.abs(diff) <= AMOUNT_TOLERANCE), F.lit("MATCH_CLEAN"))
              .when(h & p & settled, F.lit("DISPUTE_AMOUNT_MISMATCH"))
              .when(h & p, F.lit("MATCH_PENDING"))
              .when(h, F.lit("DISPUTE_UNSETTLED"))
              .when(p, F.lit("DISPUTE_ORPHAN_PAID"))
              .otherwise(F.lit("MW_ORPHAN")))
    variance = (F.when(h & p, diff).when(h, hrts).when(p, -gross).otherwise(F.lit(0))).cast("decimal(15,2)")
    return matched.select(
        c("ref_id").alias("golden_reference"), status.alias("recon_status"),
        F.coalesce(c("pg_date"), c("mw_date"), c("hrts_purchase_date"), lo_col).alias("transaction_date"),
        first_non_empty("provider", "mw_channel", "hrts_gateway", default="Unknown").alias("provider"),
        first_non_empty("payment_channel", "mw_channel", "hrts_channel", default="-").alias("payment_channel"),
        h.alias("has_hrts"), c("hrts_order_no"), F.coalesce(c("hrts_ticket_count"), F.lit(0)).alias("hrts_ticket_count"),
        c("hrts_station"), hrts.cast("decimal(15,2)").alias("hrts_amount"), c("hrts_trade_time"),
        c("has_mw"), c("mw_order_id"), c("mw_channel"),
        F.coalesce(c("mw_amount"), F.lit(0)).cast("decimal(15,2)").alias("mw_amount"),
        F.coalesce(c("mw_fee"), F.lit(0)).cast("decimal(15,2)").alias("mw_fee"),
        F.coalesce(c("mw_settlement_amount"), F.lit(0)).cast("decimal(15,2)").alias("mw_settlement_amount"),
        c("mw_transaction_time"), p.alias("has_pg"), c("pg_trx_id"),
        gross.cast("decimal(15,2)").alias("pg_gross_amount"),
        F.coalesce(c("pg_fee_amount"), F.lit(0)).cast("decimal(15,2)").alias("pg_fee_amount"),
        F.coalesce(c("pg_net_amount"), F.lit(0)).cast("decimal(15,2)").alias("pg_net_amount"),
        c("pg_settlement_status"), c("pg_payment_time"), variance.alias("amount_variance"),
        F.lit("UNRESOLVED").alias("resolution_status"), F.lit(batch_no).cast("string").alias("batch_no"),
        *[c(k) for k in keep])


def batch_number(run_time: dt.datetime | None = None, salt: str = "") -> str:
    """'REC-' + run time yyyyMMddHHmmss + '-' + four digits derived from the run time and ``salt``."""
    run_time = run_time or dt.datetime.now()
    stamp = run_time.strftime("%Y%m%d%H%M%S")
    digits = int(hashlib.sha256(f"{stamp}|{run_time.microsecond}|{salt}".encode()).hexdigest(), 16) % 10000
    return f"REC-{stamp}-{digits:04d}"


def reconcile(sales: DataFrame, middleware: DataFrame, settlements: DataFrame, lo: dt.date = DEFAULT_FROM,
              hi: dt.date = DEFAULT_TO, provider: str | None = None, batch_no: str | None = None) -> DataFrame:
    """Reconciliation items of one run: one classified row per golden reference in any layer."""
    batch_no = batch_no or batch_number(salt=f"{lo}|{hi}|{provider}")
    matched = match_layers(ticket_layer(sales, lo, hi), middleware_layer(middleware, lo, hi),
                           gateway_layer(settlements, lo, hi, provider))
    return classify(matched, lo, batch_no)


# ------------------------------------------------------------------ batch reports

def _dec24(e: Column) -> Column:
    return F.coalesce(e, F.lit(0)).cast("decimal(24,2)")

def batch_totals(items: DataFrame, *batch: str) -> DataFrame:
    """One row, or one per value of the ``batch`` columns: reference and status counts, amount sums, fee (gateway fee else middleware fee), |variance|."""
    c = F.col
    z = _dec24
    return items.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("total_refs"),
        *[F.count_if(c("recon_status") == s).alias(s.lower()) for s in STATUSES],
        z(F.sum("hrts_amount")).alias("sum_hrts"), z(F.sum("mw_amount")).alias("sum_mw"),
        z(F.sum("pg_gross_amount")).alias("sum_pg_gross"), z(F.sum("pg_net_amount")).alias("sum_pg_net"),
        z(F.sum(F.when(c("pg_fee_amount") > 0, c("pg_fee_amount")).otherwise(c("mw_fee")))).alias("sum_fee"),
        z(F.sum(F.abs(c("amount_variance")))).alias("sum_abs_variance"),
    ).select(*batch, "total_refs", "match_clean", "match_pending", "dispute_amount_mismatch", "dispute_unsettled",
             "dispute_orphan_paid", "mw_orphan", "sum_hrts", "sum_mw", "sum_pg_gross", "sum_pg_net", "sum_fee",
             "sum_abs_variance")


def status_breakdown(items: DataFrame) -> DataFrame:
    z = _dec24
    return (items.groupBy("recon_status").agg(
        F.count(F.lit(1)).alias("count"), z(F.sum("hrts_amount")).alias("hrts_amount"),
        z(F.sum("pg_gross_amount")).alias("pg_gross_amount"), z(F.sum("pg_net_amount")).alias("pg_net_amount"))
        .orderBy(F.col("count").desc(), F.col("recon_status")))


def provider_breakdown(items: DataFrame) -> DataFrame:
    c = F.col
    z = _dec24
    g = items.groupBy("provider").agg(
        F.count(F.lit(1)).alias("total_trx"), F.count_if(c("recon_status") == "MATCH_CLEAN").alias("clean_trx"),
        F.count_if(c("recon_status") == "MATCH_PENDING").alias("pending_trx"),
        F.count_if(c("recon_status").startswith("DISPUTE")).alias("dispute_trx"),
        z(F.sum("pg_gross_amount")).alias("gross_amount"), z(F.sum("pg_fee_amount")).alias("fee_amount"),
        z(F.sum("pg_net_amount")).alias("net_amount"))
    pct = F.when(c("gross_amount") <= 0, F.lit(0)).otherwise(
        F.round(c("fee_amount").cast("decimal(38,6)") * 100 / c("gross_amount"), 2)).cast("decimal(10,2)")
    return g.withColumn("effective_fee_pct", pct).orderBy(c("total_trx").desc(), c("provider"))


def batch_kpis(totals: DataFrame) -> DataFrame:
    c = F.col
    clean = F.when(c("total_refs") == 0, F.lit(0.0)).otherwise(
        F.round(c("match_clean").cast("decimal(38,6)") * 100 / c("total_refs"), 1)).cast("decimal(5,1)")
    mdr = F.when(c("sum_pg_gross") == 0, F.lit(0)).otherwise(
        F.round(c("sum_fee").cast("decimal(38,6)") * 100 / c("sum_pg_gross"), 2)).cast("decimal(10,2)")
    return totals.select(clean.alias("clean_pct"), mdr.alias("effective_mdr_pct"))



# ------------------------------------------------------------------ one job for many periods

def month_window_start(ts: Column) -> Column:
    """First day of the month whose whole-day window [first 00:00:00, last 23:59:59] holds ``ts``, or NULL.

    A time later than 23:59:59 on the last day of its month lies in no monthly window,
    exactly as for one run per month with ``in_day_range``.
    """
    d = F.to_date(ts)
    late = (d == F.last_day(d)) & (ts > F.timestamp_add("SECOND", F.lit(86399), d.cast("timestamp_ntz")))
    return F.when(~late, F.trunc(d, "month"))


def reconcile_months(sales: DataFrame, middleware: DataFrame, settlements: DataFrame, lo: dt.date = dt.date(1, 1, 1),
                     hi: dt.date = dt.date(9999, 12, 31)) -> DataFrame:
    """Items of one run per calendar month from ``lo`` to ``hi`` (all providers), computed in one job.

    Each layer row is tagged with the month window it falls in and the match groups by
    (month, reference), so any number of runs costs one pass over the inputs. The items carry
    ``period_start`` and ``period_end``; ``batch_no`` is left NULL for the caller to assign.
    """
    h = ticket_layer(sales.withColumn("period_start", F.trunc("purchase_date", "month")), lo, hi, ("period_start",))
    m = (middleware_layer(middleware, lo, hi)
         .withColumn("period_start", month_window_start(F.col("mw_transaction_time")))
         .filter(F.col("period_start").isNotNull()))
    s = settlements.withColumn("period_start", month_window_start(F.col("pg_payment_time"))).filter(
        F.col("period_start").isNotNull())
    p = gateway_layer(s, lo, hi, None, ("period_start",))
    matched = match_layers(h, m, p, keys=("period_start", "ref_id"))
    items = classify(matched, F.col("period_start"), None, keep=("period_start",))
    return items.withColumn("period_end", F.last_day("period_start"))
