"""Human resolutions of disputed reconciliation items, kept as an append-only event log.

The current state of an item is never updated in place: it is the latest valid event of
its (batch_no, golden_reference) pair, found with one ``max_by`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.tables import path_exists

# Resolution states an event may set (after trimming and upper-casing).
RESOLUTION_STATES = ["RESOLVED", "UNRESOLVED", "IGNORED"]

STATE_COLUMNS = ["batch_no", "golden_reference", "resolution_status", "resolution_notes", "resolved_by",
                 "resolved_at", "events"]


def normalised_events(events: DataFrame) -> DataFrame:
    """Events with the status trimmed and upper-cased, and ``valid`` telling whether it is a known state."""
    status = F.upper(F.trim(F.col("resolution_status")))
    return events.withColumn("resolution_status", status).withColumn(
        "valid", F.coalesce(status.isin(RESOLUTION_STATES), F.lit(False)))


def rejected_events(events: DataFrame) -> DataFrame:
    """Events whose status is not a known state (NULL included): the quarantine of the log."""
    return normalised_events(events).filter(~F.col("valid")).drop("valid")


def current_state(events: DataFrame) -> DataFrame:
    """Latest valid event per (batch_no, golden_reference); ties on time go to the larger id."""
    ok = normalised_events(events).filter(F.col("valid"))
    latest = F.max_by(F.struct("resolution_status", "resolution_notes", "resolved_by", "resolved_at"),
                      F.struct("resolved_at", "resolution_id"))
    g = ok.groupBy("batch_no", "golden_reference").agg(latest.alias("s"), F.count(F.lit(1)).alias("events"))
    return g.select("batch_no", "golden_reference", "s.resolution_status", "s.resolution_notes", "s.resolved_by",
                    "s.resolved_at", "events")



def append_events(spark: SparkSession, store: str, events: DataFrame) -> DataFrame:
    """Append new events to the store's log and return the whole stored log.

    Events with a known status go to ``<store>/resolution_events`` as they were given;
    the others go to ``<store>/resolution_quarantine``. Nothing stored is ever rewritten,
    and an event already stored (same ``resolution_id``) is not appended again, so
    delivering the same events twice leaves the log unchanged.
    """
    cols = events.columns
    status = F.upper(F.trim(F.col("resolution_status")))
    marked = events.withColumn("_valid", F.coalesce(status.isin(RESOLUTION_STATES), F.lit(False)))
    for path, keep in ((f"{store}/resolution_events", F.col("_valid")),
                       (f"{store}/resolution_quarantine", ~F.col("_valid"))):
        new = marked.filter(keep).select(*cols).dropDuplicates(["resolution_id"])
        if path_exists(spark, path):
            new = new.join(spark.read.parquet(path).select("resolution_id"), "resolution_id", "left_anti")
        new.select(*cols).write.mode("append").parquet(path)
    return spark.read.parquet(f"{store}/resolution_events")


WORKLIST_COLUMNS = ["golden_reference", "recon_status", "transaction_date", "provider", "payment_channel", "hrts_amount",
                    "pg_gross_amount", "amount_variance", "resolution_status", "resolution_notes", "resolved_by",
                    "resolved_at", "resolved_in_batch", "events", "open"]

# Decisions that close an item on the worklist.
CLOSING_STATES = ["RESOLVED", "IGNORED"]


def latest_per_reference(events: DataFrame) -> DataFrame:
    """Latest valid decision per reference over all batches, with the batch it was taken in.

    A new reconciliation run gets a new batch number, so a decision taken on a reference in an
    earlier batch is what still holds for it. One partially aggregated ``max_by`` per reference:
    a reference with very many events is combined map-side before the shuffle.
    """
    ok = normalised_events(events).filter(F.col("valid"))
    latest = F.max_by(F.struct("batch_no", "resolution_status", "resolution_notes", "resolved_by", "resolved_at"),
                      F.struct("resolved_at", "resolution_id"))
    g = ok.groupBy("golden_reference").agg(latest.alias("s"), F.count(F.lit(1)).alias("events"))
    return g.select("golden_reference", F.col("s.batch_no").alias("resolved_in_batch"), "s.resolution_status",
                    "s.resolution_notes", "s.resolved_by", "s.resolved_at", "events")


def dispute_worklist(items: DataFrame, events: DataFrame) -> DataFrame:
    """Items of a reconciliation that are not a clean match, with the latest decision on their reference.

    Items without any decision count as UNRESOLVED with zero events; ``open`` is true until a
    decision resolves or ignores the item. Both sides hold one row per reference, so the join
    has no repeated keys and shuffles each side once on ``golden_reference``.
    """
    todo = items.filter(F.col("recon_status") != "MATCH_CLEAN").drop("resolution_status", "batch_no")
    joined = todo.join(latest_per_reference(events), "golden_reference", "left")
    status = F.coalesce(F.col("resolution_status"), F.lit("UNRESOLVED"))
    return joined.select(
        "golden_reference", "recon_status", "transaction_date", "provider", "payment_channel", "hrts_amount",
        "pg_gross_amount", "amount_variance", status.alias("resolution_status"), "resolution_notes", "resolved_by",
        "resolved_at", "resolved_in_batch", F.coalesce(F.col("events"), F.lit(0)).alias("events"),
        (~status.isin(CLOSING_STATES)).alias("open"))
