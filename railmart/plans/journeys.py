"""Sales seen from the journey: what is owed until it is made, and who was to be on the train.

A ticket's price is owed from its purchase until its travel day, or until it is refunded before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TICKET = ["order_no", "ticket_no", "purchase_date"]
SALES_INPUT = ("departure_date", "after_tax_price", "train_no", "origin", "destination", "seat_class")
REFUND_INPUT = ("purchase_date",)
TRAIN = ["train_no", "train_date", "origin", "destination", "seat_class"]


def ticket_ends(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """``sales`` with travel_day and refund_day, the first day on which the ticket was refunded before its journey.

    The travel day is the purchase date if the departure date is missing or earlier. Refunds count whatever their state.
    """
    travel = F.when(F.col("departure_date") >= F.col("purchase_date"), F.col("departure_date")).otherwise(F.col("purchase_date"))
    # With refunds before the purchase left out, the first one is in time or none is.
    first = refunds.where("refund_date >= purchase_date").groupBy(*TICKET).agg(F.min("refund_date").alias("refund_day"))
    return (sales.withColumn("travel_day", travel).join(first, TICKET, "left")
            .withColumn("refund_day", F.when(F.col("refund_day") <= F.col("travel_day"), F.col("refund_day"))))


def deferred_revenue(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per month in which a ticket is sold, travelled or cancelled, with the balance owed before and after."""
    price, none = F.col("after_tax_price"), F.lit(0)
    cancelled = F.col("refund_day").isNotNull()
    moves = F.explode(F.array(
        F.struct(F.trunc("purchase_date", "month").alias("month_start"), price.alias("sold"), none.alias("travelled"), none.alias("cancelled")),
        F.struct(F.trunc(F.coalesce("refund_day", "travel_day"), "month").alias("month_start"), none.alias("sold"),
                 F.when(~cancelled, price).otherwise(0).alias("travelled"), F.when(cancelled, price).otherwise(0).alias("cancelled"))))
    amounts = ("sold", "travelled", "cancelled")
    months = ticket_ends(sales, refunds).select(moves.alias("m")).select("m.*").groupBy("month_start").agg(
        *[F.sum(a).cast("decimal(24,2)").alias(a) for a in amounts])
    # One row a month is left, so the running balance needs no partitions.
    change = F.col("sold") - F.col("travelled") - F.col("cancelled")
    closing = F.sum(change).over(Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(24,2)")
    return months.withColumn("closing", closing).select(
        "month_start", (F.col("closing") - change).cast("decimal(24,2)").alias("opening"), *amounts, "closing")


def tickets_beside_occupancy(sales: DataFrame, refunds: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per train, day, section and class: reported passengers and fares beside the tickets that were travelled on."""
    sold = (ticket_ends(sales, refunds).where("refund_day is null").withColumnRenamed("travel_day", "train_date").groupBy(*TRAIN)
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("after_tax_price").cast("decimal(24,2)").alias("ticket_amount")))
    reported = occupancy.select(*TRAIN, F.col("sum_passengers").alias("reported_passengers"), F.col("total_fare").alias("reported_fare"))
    return (reported.join(sold, TRAIN, "full").fillna(0, ["tickets"])
            .select(*TRAIN, "reported_passengers", "reported_fare", "tickets",
                    F.coalesce("ticket_amount", F.lit(0)).cast("decimal(24,2)").alias("ticket_amount"),
                    (F.col("reported_passengers") - F.col("tickets")).alias("passenger_gap")))
