"""Sheet classification, preview and routing on sheet heads built here; resolution state laws."""

from __future__ import annotations

import datetime as dt

from railmart.plans.resolution import current_state, rejected_events

HEADS = "source_file string, sheet_name string, row_idx int, cells array<string>"


def heads(spark):
    rows = [
        ("a.xlsx", "S1", 0, ["Report title"]), ("a.xlsx", "S1", 1, []),
        ("a.xlsx", "S1", 2, ["Order No.", "Ticket No", "Purchase Date"]), ("a.xlsx", "S1", 3, ["O1", "T1", "46285"]),
        ("a.xlsx", "S2", 0, ["Nothing", "here"]),
        # one row satisfies two rules: the earlier rule (Doku QR) wins
        ("b.csv", None, 0, ["QRIS Transaction ID", "Purchase Date", "Ticket No"]), ("b.csv", None, 1, ["x", "5.5%"]),
        ("c.xlsx", "S", 0, ["Train Number", "Sum PSG"]), ("c.xlsx", "S", 20, ["Refund Date", "Refund Amount"]),
    ]
    return spark.createDataFrame(rows, HEADS)


EVENTS = ("resolution_id bigint, batch_no string, golden_reference string, resolution_status string, "
          "resolution_notes string, resolved_by string, resolved_at timestamp_ntz")


def test_resolution_state(spark):
    t = dt.datetime(2026, 1, 1, 10)
    events = spark.createDataFrame([
        (1, "B", "R1", " resolved ", "ok", "u1", t),
        (2, "B", "R1", "IGNORED", None, "u2", t),          # same time, larger id wins
        (3, "B", "R1", "UNRESOLVED", "old", "u3", t - dt.timedelta(hours=1)),
        (4, "B", "R2", "maybe", "x", "u4", t),             # unknown word: rejected
        (5, "B", "R2", None, "x", "u5", t),                # missing status: rejected
        (6, "B", "r1", "Resolved", "lower-case ref is another item", "u6", t),
    ], EVENTS)
    state = {(r.batch_no, r.golden_reference): r for r in current_state(events).collect()}
    assert set(state) == {("B", "R1"), ("B", "r1")}
    assert state[("B", "R1")].resolution_status == "IGNORED" and state[("B", "R1")].events == 3
    assert state[("B", "R1")].resolution_notes is None
    assert state[("B", "r1")].resolution_status == "RESOLVED"
    assert sorted(r.resolution_id for r in rejected_events(events).collect()) == [4, 5]


def test_event_log_is_append_only_and_replay_safe(spark, tmp_path):
    from railmart.plans.resolution import append_events, current_state
    # made-up resolution events for the test
    events = spark.createDataFrame([
        (1, "REC-20260101000000-0001", "R1", " resolved ", "paid late", "ana", dt.datetime(2026, 1, 2, 9, 0)),
        (2, "REC-20260101000000-0001", "R1", "Ignored", None, "ben", dt.datetime(2026, 1, 2, 9, 0)),
        (3, "REC-20260101000000-0001", "R2", "maybe", "unknown word", "ana", dt.datetime(2026, 1, 3, 9, 0)),
        (4, "REC-20260101000000-0001", "R2", None, None, "ana", dt.datetime(2026, 1, 3, 9, 0)),
    ], "resolution_id bigint, batch_no string, golden_reference string, resolution_status string, "
       "resolution_notes string, resolved_by string, resolved_at timestamp_ntz")
    store = str(tmp_path / "store")
    log = append_events(spark, store, events)
    assert sorted(r.resolution_id for r in log.collect()) == [1, 2]
    quarantine = spark.read.parquet(f"{store}/resolution_quarantine")
    assert sorted(r.resolution_id for r in quarantine.collect()) == [3, 4]
    again = append_events(spark, store, events.unionByName(events))
    assert sorted(r.resolution_id for r in again.collect()) == [1, 2]
    assert spark.read.parquet(f"{store}/resolution_quarantine").count() == 2
    state = current_state(again).collect()
    assert [(r.golden_reference, r.resolution_status, r.events) for r in state] == [("R1", "IGNORED", 2)]
