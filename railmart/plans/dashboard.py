"""Dashboard figures served from the daily marts and the settlement tables.

All window logic follows the dashboard: a chosen closed date range, or by default the
last 60 days counted back from the newest summary date of the *sales* mart (also used
for occupancy). The newest date is an uncorrelated scalar subquery, so it is computed
once and inlined into the filter instead of being joined to every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TREND_FROM = dt.date(2026, 1, 1)
DEFAULT_TREND_TO = dt.date(2026, 3, 31)
DEFAULT_WINDOW_DAYS = 60
ONLINE_STATION_LABEL = "Online/Lainnya"
OTHER_PAYMENT_LABEL = "Lainnya"


def _z(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(dtype)


def trend(mart: DataFrame) -> DataFrame:
    """Tickets, gross and net revenue per summary date, ascending."""
    return (mart.groupBy("summary_date").agg(
        F.sum("total_tickets").cast("bigint").alias("tickets"),
        F.sum("total_gross_amount").cast("decimal(24,2)").alias("gross_revenue"),
        F.sum("total_net_amount").cast("decimal(24,2)").alias("net_revenue"))
        .orderBy("summary_date"))


def daily_trend(mart: DataFrame, lo: dt.date = DEFAULT_TREND_FROM, hi: dt.date = DEFAULT_TREND_TO) -> DataFrame:
    """Daily trend over the closed range [lo, hi]."""
    return trend(mart.filter(F.col("summary_date").between(F.lit(lo), F.lit(hi))))


def window_start(sales_mart: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> Column:
    """First day of the default window: newest sales summary date minus ``days`` (scalar subquery)."""
    newest = sales_mart.agg(F.max("summary_date").alias("x")).scalar()
    return F.date_sub(newest, days)


def in_default_window(mart: DataFrame, sales_mart: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Rows of ``mart`` from the default window start on (no upper bound; empty sales mart keeps none)."""
    return mart.filter(F.col("summary_date") >= window_start(sales_mart, days))


def default_window_trend(sales_mart: DataFrame) -> DataFrame:
    return trend(in_default_window(sales_mart, sales_mart))


def station_top6(sales_mart: DataFrame) -> DataFrame:
    """Six stations of highest net revenue in the default window; '' is labelled as online sales."""
    g = (in_default_window(sales_mart, sales_mart).groupBy("ticketing_station").agg(
        F.sum("total_tickets").cast("bigint").alias("tickets"),
        F.sum("total_net_amount").cast("decimal(24,2)").alias("revenue")))
    top = g.orderBy(F.col("revenue").desc(), F.col("ticketing_station").asc()).limit(6)
    label = F.when(F.col("ticketing_station") == "", F.lit(ONLINE_STATION_LABEL)).otherwise(F.col("ticketing_station"))
    return top.select(label.alias("station"), "tickets", "revenue").orderBy(F.col("revenue").desc(),
                                                                            F.col("station").asc())


def payment_label() -> Column:
    """Gateway, else sales channel, else the catch-all label."""
    return (F.when(F.col("payment_gateway") != "", F.col("payment_gateway"))
            .when(F.col("ticketing_channel") != "", F.col("ticketing_channel"))
            .otherwise(F.lit(OTHER_PAYMENT_LABEL)))


def payment_top6(sales_mart: DataFrame) -> DataFrame:
    """Six payment labels of highest net revenue in the default window."""
    g = (in_default_window(sales_mart, sales_mart).select(payment_label().alias("channel"), "total_tickets",
                                                          "total_net_amount")
         .groupBy("channel").agg(F.sum("total_tickets").cast("bigint").alias("tickets"),
                                 F.sum("total_net_amount").cast("decimal(24,2)").alias("revenue")))
    return g.orderBy(F.col("revenue").desc(), F.col("channel").asc()).limit(6)


def occupancy_trend(occupancy_mart: DataFrame, sales_mart: DataFrame) -> DataFrame:
    """Per day in the default window: capacity, passengers, unweighted mean occupancy % and fare."""
    return (in_default_window(occupancy_mart, sales_mart).groupBy("summary_date").agg(
        F.sum("total_capacity").cast("bigint").alias("total_capacity"),
        F.sum("total_passengers").cast("bigint").alias("total_passengers"),
        F.round(F.avg("avg_occupancy_rate") * 100, 1).cast("decimal(5,1)").alias("avg_occupancy_pct"),
        F.sum("total_fare").cast("decimal(24,2)").alias("total_fare"))
        .orderBy("summary_date"))


def _settled(c: str, values: list[str]) -> Column:
    return F.count_if(F.col(c).isin(values))


def _provider_row(df: DataFrame, provider: str, gross: Column, fee: Column, net: Column, settled: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"), _z(F.sum(gross), "decimal(24,2)").alias("gross_amount"),
                  _z(F.sum(fee), "decimal(24,2)").alias("fee_amount"),
                  _z(F.sum(net), "decimal(24,2)").alias("net_amount"),
                  settled.alias("settled_count")).select(
        F.lit(provider).alias("provider"), "count", "gross_amount", "fee_amount", "net_amount",
        F.col("settled_count").cast("bigint"), (F.col("count") - F.col("settled_count")).alias("pending_count"))


# Settled status words per provider for the dashboard (exact, case-sensitive).
DASHBOARD_SETTLED = {"Xendit": ["SETTLED"], "Finnet": ["CAPTURED", "PAID"], "Doku QR": ["Success"],
                     "Doku All": ["SUCCESS", "Payment"]}


def gateway_summary(xendit: DataFrame, finnet: DataFrame, doku_qr: DataFrame, doku_all: DataFrame,
                    middleware: DataFrame) -> DataFrame:
    """One row per provider (four gateways and the middleware): counts, gross, fee, net, settled, pending."""
    rows = [
        _provider_row(xendit, "Xendit", F.col("amount"), F.col("total_fee") + F.col("total_vat"), F.col("net_amount"),
                      _settled("settlement_status", DASHBOARD_SETTLED["Xendit"])),
        _provider_row(finnet, "Finnet", F.col("trx_amount"), F.col("trx_amount") - F.col("trx_amount_settle"),
                      F.col("trx_amount_settle"), _settled("payment_status", DASHBOARD_SETTLED["Finnet"])),
        _provider_row(doku_qr, "Doku QR", F.col("amount"), F.lit(0), F.col("amount"),
                      _settled("status", DASHBOARD_SETTLED["Doku QR"])),
        _provider_row(doku_all, "Doku All", F.col("amount"), F.lit(0), F.col("amount"),
                      _settled("status", DASHBOARD_SETTLED["Doku All"])),
        _provider_row(middleware, "Middleware", F.col("transaction_amount"),
                      F.col("processing_fee") + F.col("additional_vat"), F.col("settlement_amount"),
                      F.count(F.lit(1))),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def gateway_totals(summary: DataFrame) -> DataFrame:
    """Grand totals over the four gateway rows of ``gateway_summary`` (middleware excluded)."""
    gw = summary.filter(F.col("provider") != "Middleware")
    return gw.agg(_z(F.sum("count"), "bigint").alias("total_transactions"),
                  _z(F.sum("gross_amount"), "decimal(24,2)").alias("total_gross_amount"),
                  _z(F.sum("fee_amount"), "decimal(24,2)").alias("total_fee_amount"),
                  _z(F.sum("net_amount"), "decimal(24,2)").alias("total_net_amount"),
                  _z(F.sum("settled_count"), "bigint").alias("total_settled"),
                  _z(F.sum("pending_count"), "bigint").alias("total_pending"))


def percent(part: Column, whole: Column, places: int, dtype: str, when_zero: float) -> Column:
    """100 x part / whole rounded half-up, computed in decimal; ``when_zero`` if whole is 0."""
    ratio = part.cast("decimal(38,4)") * 100 / whole.cast("decimal(38,4)")
    return F.when(whole == 0, F.lit(when_zero)).otherwise(F.round(ratio, places)).cast(dtype)


def dashboard_kpis(spark: SparkSession, sales_mart: DataFrame, occupancy_mart: DataFrame,
                   totals: DataFrame) -> DataFrame:
    """One-row headline: tickets, net, gross, their difference, weighted occupancy, settled share."""
    window = trend(in_default_window(sales_mart, sales_mart))
    occ = occupancy_trend(occupancy_mart, sales_mart)
    s = window.agg(_z(F.sum("tickets"), "bigint").alias("t"), _z(F.sum("net_revenue"), "decimal(24,2)").alias("n"),
                   _z(F.sum("gross_revenue"), "decimal(24,2)").alias("g"))
    o = occ.agg(_z(F.sum("total_passengers"), "bigint").alias("p"), _z(F.sum("total_capacity"), "bigint").alias("c"))
    g = totals.select(F.col("total_settled").alias("s"), F.col("total_transactions").alias("n"))
    tickets, net, gross = (s.select("t").scalar(), s.select("n").scalar(), s.select("g").scalar())
    pax, cap = o.select("p").scalar(), o.select("c").scalar()
    settled, count = g.select("s").scalar(), g.select("n").scalar()
    return spark.range(1).select(
        tickets.alias("total_tickets"), net.alias("net_revenue"), gross.alias("gross_revenue"),
        (gross - net).cast("decimal(24,2)").alias("gross_minus_net"),
        percent(pax, cap, 1, "decimal(5,1)", 0.0).alias("occupancy_pct"),
        percent(settled, count, 1, "decimal(5,1)", 100.0).alias("settled_pct"))
