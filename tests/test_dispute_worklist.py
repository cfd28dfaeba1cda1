"""Dispute worklist: reconciliation items joined with the latest decision on their reference."""

from __future__ import annotations

import datetime as dt

from railmart.plans.resolution import CLOSING_STATES, RESOLUTION_STATES, WORKLIST_COLUMNS, dispute_worklist

ITEMS = ("golden_reference string, recon_status string, transaction_date date, provider string, "
         "payment_channel string, hrts_amount decimal(22,2), pg_gross_amount decimal(18,2), "
         "amount_variance decimal(15,2), resolution_status string, batch_no string")
EVENTS = ("resolution_id bigint, batch_no string, golden_reference string, resolution_status string, "
          "resolution_notes string, resolved_by string, resolved_at timestamp_ntz")


def brute_force(items, events):
    """The worklist computed row by row in plain Python."""
    out = []
    for it in items:
        if it[1] == "MATCH_CLEAN":
            continue
        mine = [e for e in events if e[2] is not None and e[2] == it[0] and e[3] is not None
                and e[3].strip().upper() in RESOLUTION_STATES]
        best = max(mine, key=lambda e: (e[6] is not None, e[6] or dt.datetime.min, e[0]), default=None)
        status = best[3].strip().upper() if best else "UNRESOLVED"
        out.append((it[0], it[1], it[2], it[3], it[4], it[5], it[6], it[7], status,
                    best[4] if best else None, best[5] if best else None, best[6] if best else None,
                    best[1] if best else None, len(mine), status not in CLOSING_STATES))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or ""))


def test_worklist_matches_brute_force(spark):
    from decimal import Decimal
    day = dt.date(2026, 10, 5)
    t = dt.datetime(2026, 10, 6, 9, 0, 0)
    # made-up reconciliation items and resolution events for the test
    items = [
        ("R1", "DISPUTE_AMOUNT_MISMATCH", day, "xendit", "QRIS", Decimal("10.00"), Decimal("9.00"), Decimal("1.00"),
         "UNRESOLVED", "RUN"),
        ("R2", "DISPUTE_UNSETTLED", day, "finnet", None, Decimal("5.00"), None, Decimal("5.00"), "UNRESOLVED", "RUN"),
        ("R3", "MATCH_CLEAN", day, "doku", "VA", Decimal("7.00"), Decimal("7.00"), Decimal("0.00"), "UNRESOLVED",
         "RUN"),
        ("R4", "MW_ORPHAN", None, None, None, None, None, Decimal("0.00"), "UNRESOLVED", "RUN"),
        ("R5", "DISPUTE_ORPHAN_PAID", day, "xendit", "EWALLET", None, Decimal("3.00"), Decimal("-3.00"),
         "UNRESOLVED", "RUN"),
        ("R6", "MATCH_PENDING", day, "xendit", "QRIS", Decimal("4.00"), Decimal("4.00"), Decimal("0.00"),
         "UNRESOLVED", "RUN"),
    ]
    events = [
        # R1: decisions in two batches; the later one wins even though it is in the older batch number
        (1, "REC-B", "R1", "UNRESOLVED", "checking", "ops.a", t, ),
        (2, "REC-A", "R1", " resolved ", "fee, \"admin\"\nsecond line", "ops.b", t + dt.timedelta(hours=2)),
        (3, "REC-B", "R1", "bogus", "ignored word", "ops.c", t + dt.timedelta(hours=5)),
        # R2: equal times; the larger id decides
        (4, "REC-A", "R2", "IGNORED", None, "ops.a", t),
        (5, "REC-A", "R2", "unresolved", "reopened", "ops.d", t),
        # R3 is a clean match and stays off the list whatever its decisions
        (6, "REC-A", "R3", "RESOLVED", None, "ops.a", t),
        # R4: only an unknown status and a NULL status, so no valid decision
        (7, "REC-A", "R4", None, None, "ops.a", t),
        (8, "REC-A", "R4", "DONE", None, "ops.a", t),
        # R6: a NULL time loses to any real time
        (9, "REC-A", "R6", "IGNORED", "late", "ops.e", None),
        (10, "REC-A", "R6", "Resolved", "ok", "ops.e", t),
        # an event without a reference matches no item
        (11, "REC-A", None, "RESOLVED", None, "ops.a", t),
    ]
    got = dispute_worklist(spark.createDataFrame(items, ITEMS), spark.createDataFrame(events, EVENTS))
    assert got.columns == WORKLIST_COLUMNS
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    assert rows == brute_force(items, events)
    by_ref = {r[0]: r for r in rows}
    assert by_ref["R1"][8] == "RESOLVED" and by_ref["R1"][12] == "REC-A" and by_ref["R1"][13] == 2
    assert by_ref["R2"][8] == "UNRESOLVED" and by_ref["R2"][14] is True
    assert "R3" not in by_ref
    assert by_ref["R4"][8] == "UNRESOLVED" and by_ref["R4"][13] == 0
    assert by_ref["R6"][8] == "RESOLVED" and by_ref["R6"][14] is False
