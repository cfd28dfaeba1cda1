"""Money audits over the current tables: double settlements, refunds against sales, mart refreshes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.plans.recon import RECON_SETTLED

TICKET_KEY = ["order_no", "ticket_no", "purchase_date"]


def incoming_payments(xendit: DataFrame) -> DataFrame:
    """Xendit rows that bring money in; disbursements pay it out."""
    return xendit.filter(F.coalesce(F.upper("type") != "DISBURSEMENT", F.lit(True)))


def double_settlements(settlements: DataFrame, sales: DataFrame) -> DataFrame:
    """References settled more than once, with the money received and the tickets sold for it.

    ``settlements`` has the columns of ``recon.unified_settlements``. Both sides are summed per reference
    before they meet, so a reference with very many rows is combined before the shuffle.
    """
    paid = settlements.filter((F.col("ref_id") != "") & F.upper("pg_settlement_status").isin(RECON_SETTLED))
    doubled = paid.groupBy("ref_id").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.array_sort(F.collect_set("provider")).alias("providers"),
        F.coalesce(F.sum("pg_gross_amount"), F.lit(0)).cast("decimal(24,2)").alias("received_amount"),
    ).filter("settlements >= 2")
    sold = sales.filter(F.col("plat_trade_no") != "").groupBy(F.col("plat_trade_no").alias("ref_id")).agg(
        F.sum("after_tax_price").alias("sold"))
    sold_amount = F.coalesce(F.col("sold"), F.lit(0)).cast("decimal(24,2)")
    return doubled.join(sold, "ref_id", "left").select(
        "ref_id", "settlements", "providers", "received_amount", sold_amount.alias("sold_amount"),
        (F.col("received_amount") - sold_amount).cast("decimal(24,2)").alias("excess_amount"))


def refund_audit(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """Every refund beside the sale it pays back, with the first problem found.

    NO_SALE: no such ticket was sold. BEFORE_PURCHASE: refunded before it was bought. OVER_REFUND: all
    refunds of the ticket together exceed the price paid.
    """
    totals = refunds.groupBy(*TICKET_KEY).agg(F.sum("actual_refund_amount").cast("decimal(24,2)").alias("refunded_total"))
    sold = sales.select(*TICKET_KEY, F.col("after_tax_price").alias("paid_amount"), F.lit(True).alias("sold"))
    r, t = refunds.alias("r"), totals.alias("t")
    same_ticket = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in TICKET_KEY])
    audited = r.join(t, same_ticket).select("r.*", "refunded_total").join(sold, TICKET_KEY, "left")
    finding = (F.when(F.col("sold").isNull(), "NO_SALE")
               .when(F.col("refund_date") < F.col("purchase_date"), "BEFORE_PURCHASE")
               .when(F.col("refunded_total") > F.col("paid_amount"), "OVER_REFUND")
               .otherwise("OK"))
    return audited.select("order_no", "ticket_no", "refund_date", "purchase_date",
                          F.col("actual_refund_amount").cast("decimal(12,2)").alias("actual_refund_amount"),
                          F.col("paid_amount").cast("decimal(12,2)").alias("paid_amount"), "refunded_total",
                          finding.alias("finding"))


def refresh_comparison(before: DataFrame, once: DataFrame, twice: DataFrame, dates: DataFrame,
                       amount: str) -> DataFrame:
    """Per summary date, a mart before, after one and after two refreshes of ``dates``.

    ``unchanged`` compares whole rows with their number of repeats, not only counts and sums.
    """
    columns = before.columns
    states = [df.select(*columns, F.lit(i).alias("state")) for i, df in enumerate((before, once, twice))]
    rows = states[0].unionByName(states[1]).unionByName(states[2]).groupBy(*columns).agg(
        *[F.count_if(F.col("state") == i).alias(n) for i, n in enumerate(("n_before", "n_once", "n_twice"))])
    per_date = rows.groupBy("summary_date").agg(
        F.sum("n_before").alias("rows_before"), F.sum("n_once").alias("rows_once"), F.sum("n_twice").alias("rows_twice"),
        F.sum(F.col(amount) * F.col("n_once")).alias("amount_once"),
        F.sum(F.col(amount) * F.col("n_twice")).alias("amount_twice"),
        F.every(F.col("n_once") == F.col("n_twice")).alias("unchanged"))
    marked = dates.select("summary_date", F.lit(True).alias("affected"))
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_once", "rows_twice")]
    zero += [F.coalesce(F.col(c), F.lit(0)).cast("decimal(24,2)").alias(c) for c in ("amount_once", "amount_twice")]
    return per_date.join(marked, "summary_date", "full").select(
        "summary_date", F.coalesce("affected", F.lit(False)).alias("affected"), *zero,
        F.coalesce("unchanged", F.lit(True)).alias("unchanged"))
