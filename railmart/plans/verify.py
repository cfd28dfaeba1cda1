"""Verification and coverage probes over the fact tables and marts.

Each probe is a small aggregate: counts, distinct dates, ranges and sums per table or
per month, combined with ``unionByName``. Join-overlap counts are computed from per-key
counts on each side (sum of products), so a repeated reference never materialises its
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.plans.ingest import PARTITION_FIRST_DAY, PARTITION_LAST_DAY


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                      for name, df in tables.items()])


def fact_aggregates(name: str, df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(date_col).alias("distinct_dates"),
                  F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"),
                  F.coalesce(F.sum(amount_col), F.lit(0)).cast("decimal(24,2)").alias("amount_sum")).select(
        F.lit(name).alias("table_name"), "rows", "distinct_dates", "min_date", "max_date", "amount_sum")


def check_fact_against_mart(fact: DataFrame, date_col: str, amount_col: str, mart: DataFrame,
                            count_col: str | None, mart_amount_col: str) -> None:
    """Raise unless fact and mart agree on rows, distinct dates, date range and amount sum.

    ``count_col`` is the mart's row-count measure; None when a mart row stands for one fact row.
    """
    def summary(df, rows, date, amount):
        return df.agg(rows.cast("bigint").alias("rows"), F.count_distinct(date).alias("distinct_dates"),
                      F.min(date).alias("min_date"), F.max(date).alias("max_date"),
                      F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(24,2)").alias("amount_sum")).first()
    got = summary(fact, F.count(F.lit(1)), date_col, amount_col)
    mart_rows = F.count(F.lit(1)) if count_col is None else F.coalesce(F.sum(count_col), F.lit(0))
    want = summary(mart, mart_rows, "summary_date", mart_amount_col)
    if tuple(got) != tuple(want):
        raise RuntimeError(f"backfill verification failed: fact {tuple(got)} != mart {tuple(want)}")


def monthly_checksum(parts: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """(table, month column, amount column) -> rows and amount sum per month, sorted."""
    out = union_all([df.groupBy(F.col(month).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(24,2)").alias("amount_sum"))
        .select(F.lit(name).alias("table_name"), "month", "rows", "amount_sum") for name, df, month, amount in parts])
    return out.orderBy("table_name", "month")


def partition_inventory(parts: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    return union_all([df.groupBy(month.alias("partition_month")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "partition_month", "rows") for name, df, month in parts])


def coverage(name: str, df: DataFrame, date: Column) -> DataFrame:
    """Staged date range and rows outside the provisioned partitions."""
    lo, hi = F.lit(PARTITION_FIRST_DAY).cast("date"), F.lit(PARTITION_LAST_DAY).cast("date")
    d = df.select(date.alias("d"))
    return d.agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"), F.count(F.lit(1)).alias("rows"),
                 F.count_if((F.col("d") < lo) | (F.col("d") > hi)).alias("out_of_range_rows")).select(
        F.lit(name).alias("table_name"), "min_date", "max_date", "rows", "out_of_range_rows",
        (F.col("out_of_range_rows") == 0).alias("load_ok"))


def month_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """Every month from the least to the greatest date: month, first day, first day of the next month."""
    bounds = dates.agg(F.trunc(F.min(date_col), "month").alias("a"), F.trunc(F.max(date_col), "month").alias("b"))
    months = bounds.filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("start_date"))
    return months.select(F.date_format("start_date", "yyyy-MM").alias("month"), "start_date",
                         F.add_months("start_date", 1).alias("next_start")).orderBy("month")


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype)


def old_new(old: DataFrame, new: DataFrame, month_col: str, amount_col: str) -> DataFrame:
    def per(df, tag):
        return df.groupBy(F.col(month_col).alias("month")).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.coalesce(F.sum(amount_col), F.lit(0)).cast("decimal(24,2)").alias(f"{tag}_amount"))
    j = per(old, "old").join(per(new, "new"), "month", "full")
    z = _zero
    return j.select("month", z("old_rows", "bigint").alias("old_rows"), z("new_rows", "bigint").alias("new_rows"),
                    z("old_amount", "decimal(24,2)").alias("old_amount"),
                    z("new_amount", "decimal(24,2)").alias("new_amount")).select(
        "*", (F.col("new_rows") - F.col("old_rows")).alias("diff_rows"),
        (F.col("new_amount") - F.col("old_amount")).cast("decimal(24,2)").alias("diff_amount")).orderBy("month")


def require_no_difference(comparison: DataFrame) -> None:
    """Raise when an ``old_new`` comparison shows any month with a row or amount difference."""
    bad = comparison.filter((F.col("diff_rows") != 0) | (F.col("diff_amount") != 0)).select("month").limit(5)
    months = [r.month for r in bad.collect()]
    if months:
        raise RuntimeError(f"copy differs from its source in months {months}")


def pair_count(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Number of (left row, right row) pairs with equal non-empty keys, from per-key counts."""
    lc = left.filter(F.col(left_key) != "").groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.filter(F.col(right_key) != "").groupBy(F.col(right_key).alias("k")).agg(F.count(F.lit(1)).alias("nr"))
    return lc.join(rc, "k").agg(F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)).cast("bigint").alias("pairs"))


def tickets_per_serial(middleware: DataFrame, sales: DataFrame) -> DataFrame:
    """Serials that equal some ticket's plat_trade_no, with ticket count and first purchase date."""
    per_ref = (sales.filter(F.col("plat_trade_no") != "").groupBy(F.col("plat_trade_no").alias("business_serial_number"))
               .agg(F.count(F.lit(1)).alias("tickets"), F.min("purchase_date").alias("first_purchase_date")))
    serials = middleware.filter(F.col("business_serial_number") != "").select("business_serial_number").distinct()
    return per_ref.join(serials, "business_serial_number", "left_semi")
