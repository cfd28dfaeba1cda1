"""Streaming current state of dispute resolutions.

The latest decision on each (batch, reference) pair is kept as keyed state of the stream, with the ids of the events
seen. So a batch reads its own events only, an event that comes twice counts once, and one that comes after a
later-timed event doesn't override it. Pairs that changed are appended to a table with the current states.
Events of unknown status go to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from railmart.operators.change_tables import append_changes, compact, read_changed
from railmart.operators.upsert import merge_ordered
from railmart.plans import resolution
from railmart.streaming.sources import landed_stream

PAIR = ("batch_no", "golden_reference")
STATE_LAYOUT = ("batch_no string, golden_reference string, resolution_status string, resolution_notes string, "
                "resolved_by string, resolved_at timestamp_ntz, events bigint")
_COLUMNS = tuple(resolution.STATE_COLUMNS)
_UPDATED = tuple(c for c in _COLUMNS if c not in PAIR)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class LatestDecision(StatefulProcessor):
    """Keeps a pair's latest valid event; of equal times the larger id is the later one."""

    def init(self, handle) -> None:
        self.latest = handle.getValueState(
            "latest", "resolution_status string, resolution_notes string, resolved_by string, resolved_at timestamp_ntz, resolution_id long, events long")
        self.seen = handle.getMapState("seen", "resolution_id long", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        latest, events, changed = None, 0, False
        if self.latest.exists():
            *latest, events = self.latest.get()
        for row in rows:
            if self.seen.containsKey((row.resolution_id,)):
                continue
            self.seen.updateValue((row.resolution_id,), (True,))
            event = [row.resolution_status, row.resolution_notes, row.resolved_by, row.resolved_at, row.resolution_id]
            if latest is None or self._order(event) > self._order(latest):
                latest = event
            events, changed = events + 1, True
        if changed:
            self.latest.update((*latest, events))
            yield Row(**dict(zip(_COLUMNS, (*key, *latest[:4], events), strict=True)))

    @staticmethod
    def _order(event: list) -> tuple:
        """Events without a time come first."""
        return (event[3] is not None, event[3] or datetime.min, event[4])

    def close(self) -> None:
        pass


def run_resolution_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Process all events that have arrived. A run with the same ``checkpoint`` goes on where the last one ended."""
    events = resolution.normalised_events(landed_stream(spark, folder, "dispute_resolutions", max_files))

    def keep(changed: DataFrame, batch_id: int) -> None:
        # A pair's number of events grows with each change, so it tells which row is newer.
        append_changes(merge_ordered(None, changed, PAIR, _COLUMNS, _UPDATED, ["events"]), f"{store}/resolution_state", PAIR)

    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        states = (events.where("valid").groupBy(*PAIR).transformWithState(LatestDecision(), STATE_LAYOUT, "Update", "None")
                  .writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{checkpoint}/states")
                  .trigger(availableNow=True).start())
        states.awaitTermination()
        rejected = (events.where("not valid").drop("valid").dropDuplicates(["resolution_id"]).writeStream.format("parquet")
                    .option("path", f"{store}/resolution_quarantine").option("checkpointLocation", f"{checkpoint}/rejected")
                    .trigger(availableNow=True).start())
        rejected.awaitTermination()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    compact(spark, f"{store}/resolution_state", PAIR, _COLUMNS, _UPDATED)


def state_table(spark: SparkSession, store: str) -> DataFrame:
    """The current state of every pair with a valid event."""
    states = read_changed(spark, f"{store}/resolution_state", PAIR, _COLUMNS, _UPDATED)
    return spark.createDataFrame([], STATE_LAYOUT) if states is None else states.select(*_COLUMNS)
