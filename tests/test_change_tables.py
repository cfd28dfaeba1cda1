"""Keyed tables with appended changes: what is written, read and compacted, also by several writers."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from railmart.operators import change_tables, pointer, tables
from railmart.operators.upsert import merge_ordered
from railmart.plans import ingest, upload

KEYS, COLUMNS, UPDATED = ("k",), ("k", "made", "state"), ("state",)


def load(spark, *rows):
    """(key, first-loaded value, updated value, day of arrival) as one folded load."""
    df = spark.createDataFrame([(*r[:3], dt.datetime(2026, 1, r[3]), f"f{r[3]}", 1) for r in rows],
                               "k string, made int, state int, file_time timestamp_ntz, source_file string, row_no int")
    return merge_ordered(None, df, KEYS, COLUMNS, UPDATED)


def contents(spark, path):
    return {tuple(r) for r in change_tables.read_changed(spark, path, KEYS, COLUMNS, UPDATED).select(*COLUMNS).collect()}


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def files(path):
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_a_small_load_writes_only_its_own_rows(spark, path):
    assert change_tables.read_changed(spark, path, KEYS, COLUMNS, UPDATED) is None
    change_tables.append_changes(load(spark, *[(f"k{i}", i, i, 2) for i in range(200)]), path, KEYS)
    before = files(path)
    change_tables.append_changes(load(spark, ("k1", 9, 90, 3), ("new", 1, 1, 3)), path, KEYS)
    assert before < files(path)
    assert sum(spark.read.parquet(f).count() for f in files(path) - before) == 2
    expected = {(f"k{i}", i, 90 if i == 1 else i) for i in range(200)} | {("new", 1, 1)}
    assert contents(spark, path) == expected


def test_reads_are_equal_before_and_after_compaction(spark, path):
    for rows in ([("a", 1, 1, 5), ("b", 1, 1, 5)], [("a", 2, 2, 3), ("c", 2, 2, 3)], [("a", 3, 3, 9)], [("a", 3, 3, 9)]):
        change_tables.append_changes(load(spark, *rows), path, KEYS)
    expected = {("a", 2, 3), ("b", 1, 1), ("c", 2, 2)}
    assert contents(spark, path) == expected
    _, old = pointer.read_record(spark, f"{path}/_sets")
    assert change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    _, new = pointer.read_record(spark, f"{path}/_sets")
    untouched = {b for b in old["base"] if new["base"][b] == old["base"][b]}
    assert len(old["base"]) - len(untouched) == 1
    assert contents(spark, path) == expected
    assert not change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    assert len(change_tables.unused_folders(spark, path)) == 3
    change_tables.append_changes(load(spark, ("b", 0, 7, 10)), path, KEYS)
    assert contents(spark, path) == {("a", 2, 3), ("b", 1, 7), ("c", 2, 2)}


def test_buckets_grow_with_the_table(spark, path, monkeypatch):
    monkeypatch.setattr(change_tables, "ROWS_PER_BUCKET", 1)
    change_tables.append_changes(load(spark, *[(f"k{i}", i, i, 2) for i in range(90)]), path, KEYS)
    expected = contents(spark, path)
    change_tables.append_changes(load(spark, ("k1", 1, 1, 2)), path, KEYS)
    assert change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    assert pointer.read_record(spark, f"{path}/_sets")[1]["buckets"] == 128
    assert contents(spark, path) == expected


def test_a_load_during_a_compaction_is_kept(spark, path, monkeypatch):
    change_tables.append_changes(load(spark, ("a", 1, 1, 1)), path, KEYS)
    change_tables.append_changes(load(spark, ("a", 1, 2, 2)), path, KEYS)
    write = change_tables._write_base

    def interrupted(*args):
        with monkeypatch.context() as m:
            m.setattr(change_tables, "_write_base", write)
            change_tables.append_changes(load(spark, ("a", 1, 3, 3), ("b", 1, 1, 3)), path, KEYS)
        return write(*args)

    monkeypatch.setattr(change_tables, "_write_base", interrupted)
    assert change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    assert contents(spark, path) == {("a", 1, 3), ("b", 1, 1)}


def test_of_two_compactions_the_later_one_gives_way(spark, path, monkeypatch):
    change_tables.append_changes(load(spark, ("a", 1, 1, 1)), path, KEYS)
    change_tables.append_changes(load(spark, ("a", 1, 2, 2)), path, KEYS)
    write = change_tables._write_base

    def overtaken(*args):
        monkeypatch.setattr(change_tables, "_write_base", write)
        change_tables.append_changes(load(spark, ("a", 1, 3, 3)), path, KEYS)
        assert change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
        return write(*args)

    monkeypatch.setattr(change_tables, "_write_base", overtaken)
    assert not change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    assert contents(spark, path) == {("a", 1, 3)}


def test_a_plain_folder_of_key_buckets_is_taken_over(spark, path):
    rows = load(spark, ("a", 1, 1, 1), ("b", 1, 1, 1)).withColumn("key_bucket", tables.key_bucket("k"))
    tables.overwrite_partitions(rows, path, "key_bucket")
    change_tables.append_changes(load(spark, ("a", 1, 2, 2)), path, KEYS)
    assert contents(spark, path) == {("a", 1, 2), ("b", 1, 1)}
    assert change_tables.compact(spark, path, KEYS, COLUMNS, UPDATED)
    assert contents(spark, path) == {("a", 1, 2), ("b", 1, 1)}


def test_a_table_without_rows(spark, path):
    change_tables.append_changes(load(spark, ("a", 1, 1, 1)).limit(0), path, KEYS)
    assert contents(spark, path) == set()
    change_tables.append_changes(load(spark, ("a", 1, 1, 1)), path, KEYS)
    assert contents(spark, path) == {("a", 1, 1)}


def test_only_one_of_two_writers_takes_a_number(spark, path):
    assert pointer.read_record(spark, path) == (0, None)
    assert pointer.add_record(spark, path, 1, {"by": "first"})
    assert not pointer.add_record(spark, path, 1, {"by": "second"})
    assert pointer.read_record(spark, path) == (1, {"by": "first"})
    assert [n for n in os.listdir(path) if not n.endswith(".crc")] == ["000000000001.json"]


def test_stored_gateway_files_compact_to_one_clean_load(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/gw_xendit.parquet")
    days = sorted(r[0] for r in rows.select("file_time").distinct().collect())
    store, cut = str(tmp_path / "store"), days[len(days) // 2]
    upload.ingest_new_rows(spark, store, {"pg_xendit": rows.where(rows.file_time >= cut)})
    upload.ingest_new_rows(spark, store, {"pg_xendit": rows.where(rows.file_time < cut)})
    expected = {tuple(r) for r in ingest.current_xendit(spark, small).collect()}
    assert {tuple(r) for r in upload.current_view(spark, store, ingest.XENDIT).collect()} == expected
    assert upload.compact_tables(spark, store) == ["pg_xendit"]
    assert {tuple(r) for r in upload.current_view(spark, store, ingest.XENDIT).collect()} == expected
