"""Daily data marts computed from the current fact tables.

Each mart is one ``groupBy`` over coalesced dimensions with partial (map-side)
aggregation, so its shuffle carries at most one row per group and map task. Dimensions
are grouped exactly as stored: case and inner spacing are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_MART_DIMS = ("summary_date", "departure_date", "ticketing_station", "origin_code", "destination_code",
                   "train_no", "seat_class", "ticketing_channel", "payment_gateway", "b2b_partner")
REFUND_MART_DIMS = ("summary_date", "departure_date", "refund_type", "ticketing_station", "refund_method",
                    "refund_state")
OCCUPANCY_MART_DIMS = ("summary_date", "train_no", "origin", "destination", "seat_class")


# Columns of the fact tables each mart reads.
SALES_MART_INPUT = ("purchase_date", "departure_date", "ticketing_station", "origin_code", "destination_code",
                    "train_no", "seat_class", "ticketing_channel", "payment_gateway", "b2b_partner",
                    "original_ticket_price", "before_tax_price", "after_tax_price")
REFUND_MART_INPUT = ("refund_date", "departure_date", "refund_type", "ticketing_station", "refund_method",
                     "refund_state", "refund_amount", "refund_charge", "actual_refund_amount")
OCCUPANCY_MART_INPUT = ("train_date", "train_no", "origin", "destination", "seat_class", "capacity_per_class",
                        "sum_passengers", "occupancy_rate", "total_fare")


def _z(c) -> F.Column:
    return F.coalesce(c, F.lit(0))


def _txt(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def sales_mart(sales: DataFrame) -> DataFrame:
    """Tickets and gross, discount, tax and net amounts per purchase date and nine dimensions."""
    dims = [F.col("purchase_date").alias("summary_date"),
            F.coalesce(F.col("departure_date"), F.col("purchase_date")).alias("departure_date"),
            *[_txt(c) for c in SALES_MART_DIMS[2:]]]
    measures = [F.col("original_ticket_price").alias("gross"),
                (F.col("original_ticket_price") - F.col("before_tax_price")).alias("discount"),
                (F.col("after_tax_price") - F.col("before_tax_price")).alias("tax"),
                F.col("after_tax_price").alias("net")]
    return (sales.select(*dims, *measures).groupBy(*SALES_MART_DIMS).agg(
        F.count(F.lit(1)).cast("int").alias("total_tickets"),
        _z(F.sum("gross")).cast("decimal(14,2)").alias("total_gross_amount"),
        _z(F.sum("discount")).cast("decimal(14,2)").alias("total_discount_amount"),
        _z(F.sum("tax")).cast("decimal(14,2)").alias("total_tax_amount"),
        _z(F.sum("net")).cast("decimal(14,2)").alias("total_net_amount")))


def refund_mart(refunds: DataFrame) -> DataFrame:
    """Refund count and refund, charge and actual refund sums per refund date and five dimensions."""
    dims = [F.col("refund_date").alias("summary_date"),
            F.coalesce(F.col("departure_date"), F.col("refund_date")).alias("departure_date"),
            *[_txt(c) for c in REFUND_MART_DIMS[2:]]]
    return (refunds.select(*dims, "refund_amount", "refund_charge", "actual_refund_amount")
            .groupBy(*REFUND_MART_DIMS).agg(
                F.count(F.lit(1)).cast("int").alias("total_refund_tickets"),
                _z(F.sum("refund_amount")).cast("decimal(14,2)").alias("total_refund_amount"),
                _z(F.sum("refund_charge")).cast("decimal(14,2)").alias("total_refund_charge"),
                _z(F.sum("actual_refund_amount")).cast("decimal(14,2)").alias("total_actual_refund")))


def occupancy_mart(occupancy: DataFrame) -> DataFrame:
    """Capacity, passengers, mean occupancy rate and fare per train date, train, segment and class."""
    return (occupancy.select(F.col("train_date").alias("summary_date"), "train_no", "origin", "destination",
                             "seat_class", "capacity_per_class", "sum_passengers", "occupancy_rate", "total_fare")
            .groupBy(*OCCUPANCY_MART_DIMS).agg(
                _z(F.sum("capacity_per_class")).cast("int").alias("total_capacity"),
                _z(F.sum("sum_passengers")).cast("int").alias("total_passengers"),
                _z(F.round(F.avg("occupancy_rate"), 4)).cast("decimal(6,4)").alias("avg_occupancy_rate"),
                _z(F.sum("total_fare")).cast("decimal(14,2)").alias("total_fare")))


def with_summary_month(mart: DataFrame) -> DataFrame:
    """The mart with its partition column ``summary_month`` ('yyyy-MM' of summary_date)."""
    return mart.withColumn("summary_month", F.date_format("summary_date", "yyyy-MM"))
