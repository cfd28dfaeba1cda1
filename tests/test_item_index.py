"""Indexed pages and searches give what a sort or scan of all items gives, and read little."""

from __future__ import annotations

import os
import random

import pytest

from railmart.plans import item_index, recon_items

LAYOUT = ("golden_reference string, recon_status string, provider string, resolution_status string, transaction_date date, "
          "hrts_amount int, pg_gross_amount int, hrts_order_no string, mw_order_id string, pg_trx_id string")


@pytest.fixture(scope="module")
def items(spark, tmp_path_factory):
    # made-up items; most have the same provider, and some amounts are missing
    rng = random.Random(3)
    rows = [(f"Ref_{i:04}%x" if i % 9 == 0 else f"ref{i:04}", rng.choice(["MATCH_CLEAN", "MW_ORPHAN"]), rng.choice(["A", "A", "A", "b", None]),
             rng.choice(["RESOLVED", "UNRESOLVED"]), None, rng.choice([None, 1, 2, 3]), i, rng.choice([None, "", "Örd-77", f"O{i}"]), None, f"tx\\{i % 50}")
            for i in range(1000)]
    path = str(tmp_path_factory.mktemp("items"))
    spark.createDataFrame(rows, LAYOUT).repartition(4).write.mode("overwrite").parquet(path)
    return spark.read.schema(LAYOUT).parquet(path)


@pytest.mark.parametrize(("sort_by", "direction"), [("hrts_amount", "ASC"), ("provider", "desc"), (None, None)])
def test_indexed_pages_equal_sorted_pages(spark, items, tmp_path, monkeypatch, sort_by, direction):
    monkeypatch.setattr(item_index, "ROWS_PER_RANGE", 100)
    path = str(tmp_path / "index")
    item_index.write_page_index(items, path, sort_by, direction)
    order = recon_items.sort_order(sort_by, direction)
    for page_no, size, filters in ((1, 50, {}), (18, 50, {}), (20, 50, {}), (21, 50, {}), (3, 70, {"provider": "A", "recon_status": "MW_ORPHAN"}),
                                   (2, 10, {"resolution_status": "RESOLVED"}), (1, 5, {"provider": "none"})):
        found = item_index.indexed_page(spark, path, sort_by, direction, page_no, size, **filters)
        wanted = recon_items.page(recon_items.filter_items(items, **filters), order, page_no, size)
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in wanted.select(*found.columns).collect()]


def test_a_page_reads_only_its_ranges(spark, items, tmp_path, monkeypatch):
    monkeypatch.setattr(item_index, "ROWS_PER_RANGE", 100)
    item_index.write_page_index(items, str(tmp_path / "index"))
    read = []
    real = item_index.page
    monkeypatch.setattr(item_index, "page", lambda rows, *rest: read.append(rows.count()) or real(rows, *rest))
    for page_no in (1, 10, 20):
        item_index.indexed_page(spark, str(tmp_path / "index"), page_no=page_no, size=50)
    assert max(read) <= 400


@pytest.mark.parametrize("text", ["ref00", "REF_0", "f%9", "örd", "ö", "x\\1", "nothing", "%", "", "_0%x", "O12", "ef_000_x"])
def test_indexed_search_equals_a_scan(spark, items, tmp_path_factory, text):
    path = str(tmp_path_factory.getbasetemp() / "search-index")
    if not os.path.isdir(path):
        item_index.write_search_index(items, path)
    found = item_index.indexed_search(spark, path, items, text).select("golden_reference")
    assert sorted(found.collect()) == sorted(recon_items.search_items(items, text).select("golden_reference").collect())
