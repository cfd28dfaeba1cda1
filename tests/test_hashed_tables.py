"""Copies compared by digests: only ranges that differ are found and read, and a sync makes them equal."""

from __future__ import annotations

import pytest

from railmart.operators import hashed_tables, tables
from railmart.plans import maintenance

LAYOUT = "m string, k int, v string, w string"


def table(spark, path, rows):
    hashed_tables.write_leaves(spark.createDataFrame(rows, LAYOUT), path, ["k"], "m")
    return path


def contents(spark, path):
    return sorted((r.m, r.k, r.v, r.w) for r in tables.read_stored(spark, f"{path}/rows").collect())


@pytest.fixture
def rows():
    return [(f"2026-{m:02}", k, f"v{k}", None) for m in (1, 2) for k in range(300)]


def test_one_changed_row_is_found_and_read_alone(spark, tmp_path, rows):
    source = table(spark, f"{tmp_path}/source", rows)
    copy = table(spark, f"{tmp_path}/copy", rows[::-1])
    assert hashed_tables.differing_leaves(spark, source, copy) == []
    copy = table(spark, f"{tmp_path}/old", [(*r[:2], "old", None) if r[:2] == ("2026-02", 7) else r for r in rows])
    found = hashed_tables.differing_leaves(spark, source, copy)
    assert len(found) == 1 and found[0][0] == "2026-02"
    read = hashed_tables.read_leaves(spark, source, "m", found)
    assert all(f"leaf={found[0][1]}/" in f for f in read.inputFiles()) and 0 < read.count() < 30
    actions = maintenance.sync_month(spark, source, copy, ("k",), "m", "2026-02", f"{tmp_path}/actions")
    assert [tuple(r) for r in actions.collect()] == [(7, "update")]
    assert contents(spark, copy) == contents(spark, source)
    assert hashed_tables.differing_leaves(spark, source, copy) == []


@pytest.mark.parametrize("change", [("2026-01", 3, None, "v3"), ("2026-01", 3, "v3", ""), ("2026-01", 3, "", None)])
def test_moved_and_empty_values_differ(spark, tmp_path, rows, change):
    source, copy = (table(spark, f"{tmp_path}/{n}", r) for n, r in (("a", rows), ("b", [change if r[:2] == change[:2] else r for r in rows])))
    assert len(hashed_tables.differing_leaves(spark, source, copy)) == 1


def test_missing_ranges_and_own_keys(spark, tmp_path):
    source = table(spark, f"{tmp_path}/source", [("2026-01", 1, "a", None), ("2026-01", 2, "b", None), ("2026-03", 9, "c", None)])
    copy = table(spark, f"{tmp_path}/copy", [("2026-01", 1, "a", None), ("2026-01", 50, "own", None)])
    actions = maintenance.sync_month(spark, source, copy, ("k",), "m", "2026-01", f"{tmp_path}/actions")
    assert [tuple(r) for r in actions.collect()] == [(2, "insert")]
    assert [r[1] for r in contents(spark, copy)] == [1, 2, 50]
    empty = table(spark, f"{tmp_path}/empty", [])
    assert len(hashed_tables.differing_leaves(spark, source, empty)) == 3


def test_a_stopped_write_is_compared_again(spark, tmp_path, rows, monkeypatch):
    source, copy = (table(spark, f"{tmp_path}/{n}", rows) for n in ("a", "b"))

    def stopped(*args):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(hashed_tables, "overwrite_partitions", stopped)
        with pytest.raises(OSError):
            table(spark, copy, [("2026-01", 1, "new", None)])
    assert len(hashed_tables.differing_leaves(spark, source, copy)) == 1
