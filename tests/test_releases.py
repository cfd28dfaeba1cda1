"""Live names: switched together, seen by a second session, rolled back without moving rows."""

from __future__ import annotations

import glob

import pytest

from railmart import jobs
from railmart.operators import pointer, tables
from railmart.plans import releases


@pytest.fixture
def store(spark, tmp_path):
    for n, name in enumerate(("sales-old", "sales-new", "refund-old", "refund-new"), 1):
        tables.write_new(spark.range(n).selectExpr("id", "'x' m"), f"{tmp_path}/{name}", "m")
    releases.set_tables(spark, f"{tmp_path}/names", {
        "sales": (f"{tmp_path}/sales-old", "old"), "sales_p": (f"{tmp_path}/sales-new", "new"),
        "refund": (f"{tmp_path}/refund-old", "old"), "refund_p": (f"{tmp_path}/refund-new", "new")})
    return str(tmp_path)


def seen(spark, store):
    """What another session reads behind every name: version and number of rows."""
    return {n: (v, rows.count()) for n, (v, rows) in releases.live_tables(spark.newSession(), f"{store}/names").items()}


CHANGE = {"sales": "sales_p", "sales_legacy": "sales", "sales_p": None, "refund": "refund_p", "refund_legacy": "refund", "refund_p": None}
BEFORE = {"sales": ("old", 1), "sales_p": ("new", 2), "refund": ("old", 3), "refund_p": ("new", 4)}
AFTER = {"sales": ("new", 2), "sales_legacy": ("old", 1), "refund": ("new", 4), "refund_legacy": ("old", 3)}


def test_switch_and_rollback(spark, store):
    rows = set(glob.glob(f"{store}/**/*.parquet", recursive=True))
    assert seen(spark, store) == BEFORE
    releases.switch_names(spark, f"{store}/names", CHANGE)
    assert seen(spark, store) == AFTER
    releases.roll_back(spark, f"{store}/names")
    assert seen(spark, store) == BEFORE
    assert set(glob.glob(f"{store}/**/*.parquet", recursive=True)) == rows


def test_a_switch_that_fails_changes_no_name(spark, store, monkeypatch):
    with pytest.raises(KeyError):
        releases.switch_names(spark, f"{store}/names", {"sales": "sales_p", "refund": "nothing"})
    assert seen(spark, store) == BEFORE

    def stopped(*args):
        raise OSError("stopped before the record was in place")

    with monkeypatch.context() as m:
        m.setattr(pointer, "add_record", stopped)
        with pytest.raises(OSError):
            releases.switch_names(spark, f"{store}/names", CHANGE)
    assert seen(spark, store) == BEFORE


def test_two_changes_at_once_both_hold(spark, store, monkeypatch):
    add = pointer.add_record

    def overtaken(session, folder, version, content):
        monkeypatch.setattr(pointer, "add_record", add)
        releases.set_tables(session, folder, {"extra": (f"{store}/sales-old", "old")})
        return add(session, folder, version, content)

    monkeypatch.setattr(pointer, "add_record", overtaken)
    releases.switch_names(spark, f"{store}/names", CHANGE)
    assert seen(spark, store) == AFTER | {"extra": ("old", 1)}


def test_release_of_rebuilt_tables(spark, small):
    found = {(r.stage, r.table_name): (r.version, r.row_count, r.amount) for r in jobs.atomic_version_switch(spark, small).collect()}
    assert len(found) == 12
    for name in ("sales", "refund"):
        assert found["before", name] == found["switched", f"{name}_legacy"] == found["rolled_back", name]
        assert found["before", f"{name}_p"] == found["switched", name] == found["rolled_back", f"{name}_p"]
        assert found["before", name][0] == "old" and found["switched", name][0] == "new"
    sales = jobs.backfill_sales_table(spark, small).selectExpr("count(*)", "sum(after_tax_price)").first()
    assert found["switched", "sales"][1:] == tuple(sales)
