"""Indexes over stored reconciliation items: deep pages and text search without a scan of all items.

Page index: items in the order of a list, cut into ranges, with the number of items of each range by status, provider
and resolution. These numbers tell which ranges hold a page, so page 10,000 reads about as much as page 1.

Search index: every run of three characters of the four searchable ids, with the items it occurs in, sorted. A search
reads the items of its rarest run only and checks them one by one, so it finds what a full scan finds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.tables import read_stored, write_new
from railmart.plans.recon_items import SEARCHED, filter_items, matches_text, page, sort_order

ROWS_PER_RANGE = 50_000
FILTERS = ["recon_status", "provider", "resolution_status"]
GRAM = 3
GRAM_BUCKETS = 64


def write_page_index(items: DataFrame, path: str, sort_by: str | None = None, direction: str | None = None) -> None:
    """Write ``items`` in the given order for ``indexed_page``. Ties are broken by reference, so a frequent value is split too."""
    order = sort_order(sort_by, direction)
    ranges = max(1, -(-items.count() // ROWS_PER_RANGE))
    dealt = items.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id())
    write_new(dealt.sortWithinPartitions(*order), f"{path}/items", "range")
    counts = read_stored(items.sparkSession, f"{path}/items").groupBy("range", *FILTERS).agg(F.count(F.lit(1)).alias("items"))
    write_new(counts, f"{path}/counts")


def indexed_page(spark: SparkSession, path: str, sort_by: str | None = None, direction: str | None = None, page_no: int = 1,
                 size: int = 50, **filters: str | None) -> DataFrame:
    """The rows that ``recon_items.page`` gives for the filtered items, read from the ranges that hold them.

    ``sort_by`` and ``direction`` are those of the index; ``filters`` are those of ``filter_items``.
    """
    page_no, size = max(1, int(page_no)), max(1, int(size))
    counts = filter_items(read_stored(spark, f"{path}/counts"), **filters).groupBy("range").agg(F.sum("items").alias("items"))
    # One number for every ROWS_PER_RANGE items.
    numbers = sorted(map(tuple, counts.collect()))
    first, total, skipped, wanted = (page_no - 1) * size, sum(n for _, n in numbers), 0, []
    passed = 0
    for number, n in numbers:
        if passed + n <= first:
            skipped += n
        elif passed < first + size:
            wanted.append(number)
        passed += n
    rows = filter_items(read_stored(spark, f"{path}/items").where(F.col("range").isin(wanted)).drop("range"), **filters)
    return page(rows, sort_order(sort_by, direction), page_no, size, skipped, total)


def _grams(text: Column) -> Column:
    text = F.lower(text)
    starts = F.sequence(F.lit(1), F.length(text) - GRAM + 1)
    return F.when(F.length(text) >= GRAM, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM)))))


def write_search_index(items: DataFrame, path: str) -> None:
    """Write the runs of three characters of all searchable ids for ``indexed_search``."""
    found = F.array_distinct(F.flatten(F.array_compact(F.array(*[_grams(F.col(c)) for c in SEARCHED]))))
    grams = items.select("golden_reference", F.explode(found).alias("gram"))
    bucket = F.pmod(F.xxhash64("gram"), F.lit(GRAM_BUCKETS)).cast("int")
    # Runs that occur in very many items are spread by reference as well.
    write_new(grams.withColumn("bucket", bucket).repartitionByRange("bucket", "gram", "golden_reference")
              .sortWithinPartitions("bucket", "gram", "golden_reference"), f"{path}/grams", "bucket")
    write_new(read_stored(items.sparkSession, f"{path}/grams").groupBy("gram").agg(F.count(F.lit(1)).alias("items")), f"{path}/gram_counts")


def rarest_gram(spark: SparkSession, path: str, text: str) -> tuple[str | None, int]:
    """(run, items with it) of the rarest run in the parts of ``text`` between wildcards; (None, 0) if all are too short."""
    plain = re.split("[%_]", text.lower())
    grams = {p[i:i + GRAM] for p in plain for i in range(len(p) - GRAM + 1)}
    if not grams:
        return None, 0
    counted = {r.gram: r["items"] for r in read_stored(spark, f"{path}/gram_counts").where(F.col("gram").isin(sorted(grams))).collect()}
    return min(((g, counted.get(g, 0)) for g in grams), key=lambda x: (x[1], x[0]))


def indexed_search(spark: SparkSession, path: str, items: DataFrame, text: str) -> DataFrame:
    """The rows of ``items`` that ``recon_items.search_items`` finds. Texts with no run of three characters scan all."""
    gram, _ = rarest_gram(spark, path, text)
    if gram is not None:
        grams = read_stored(spark, f"{path}/grams")
        bucket = F.pmod(F.xxhash64(F.lit(gram)), F.lit(GRAM_BUCKETS)).cast("int")
        number = spark.range(1).select(bucket).first()[0]
        held = grams.where((F.col("bucket") == number) & (F.col("gram") == gram)).select("golden_reference")
        items = items.join(held, "golden_reference", "left_semi")
    return items.where(matches_text(text))
