"""Row counts of keyed tables from small sketches that are kept beside them.

Each load adds a distinct-count sketch of its keys for every month it touches. Sketches of the same keys, from
repeated or corrected rows, merge into one, so an estimate reads a few kilobytes a month and never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.tables import append_rows, overwrite_partitions, path_exists, read_stored

#: Logarithm of a sketch's registers; 2**14 of them err by less than 1 % typically.
REGISTERS = 14


def add_sketches(rows: DataFrame, keys: Sequence[str], month_col: str, path: str) -> None:
    """Add a sketch of the keys of ``rows`` for each of their months. Adding the same rows again changes no estimate."""
    key = F.xxhash64(*keys)
    append_rows(rows.groupBy(F.col(month_col).alias("month")).agg(F.hll_sketch_agg(key, F.lit(REGISTERS)).alias("sketch")), path)


def estimated_rows(spark: SparkSession, path: str) -> float:
    """Rows of the table whose sketches are in ``path``: the sum over its months, 0 before the first load."""
    if not path_exists(spark, path):
        return 0.0
    months = read_stored(spark, path).groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return float(months.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def summarise_months(sales: DataFrame, path: str) -> None:
    """Renew the stored summary of every month in ``sales``, which must hold all sales of these months.

    A summary is the number of tickets and sketches of the orders and of the travellers with a known id.
    """
    traveller = F.when(F.col("nik_passport_no") != "", F.col("nik_passport_no"))
    summary = sales.groupBy(F.col("purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("order_no", F.lit(REGISTERS)).alias("orders"),
        F.hll_sketch_agg(traveller, F.lit(REGISTERS)).alias("travellers"))
    overwrite_partitions(summary, path, "month", True)


def travellers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Tickets, distinct orders and distinct travellers by month, quarter, year and in total, from the summaries only.

    Sketches merge, so someone who travels in several months counts once in a longer period.
    """
    year, month = F.substring("month", 1, 4), F.substring("month", 6, 2).cast("int")
    periods = {"month": F.col("month"), "quarter": F.concat(year, F.lit("-Q"), F.ceil(month / 3)), "year": year, "all": F.lit("all")}
    period = F.explode(F.array(*[F.struct(F.lit(k).alias("period_type"), v.cast("string").alias("period")) for k, v in periods.items()]))
    return (read_stored(spark, path).select(period.alias("p"), "tickets", "orders", "travellers").groupBy("p.period_type", "p.period")
            .agg(F.sum("tickets").alias("tickets"), *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("orders", "travellers")]))
