"""Find benchmark items inside documents by MinHash containment, and verify them by exact shingles.

An item counts as contained if at least ``CONTAINMENT`` of its distinct five-word shingles occur in
the document. A signature of the long document would hardly ever hold the few shingles of a short
item, so the sketch is taken from the item, and the document's whole shingle set is searched for it.

Items are partitioned by size. The MinHash sketch of an item is its smallest shingle hashes, so
many of them per size class that a contained item must show at least ``SURE_HITS``: no contained
item is missed. Only documents with enough hits are compared shingle by shingle, as text.

Everything runs as DataFrame expressions. Documents are not shuffled: their shingles are screened
against a bitmap of fixed size, whatever the number of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmart.llm.staging import bitmap_of, only_listed, screen, staged, without_listed

CONTAINMENT = 0.8
SHINGLE_WORDS = 5
SURE_HITS = 4


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(rows: DataFrame, length: int, *keys: str) -> DataFrame:
    """keys, words -> one row (keys, word_1, ..) per run of ``length`` words, repeats included."""
    at = rows.where(F.size("words") >= length).select(
        *keys, "words", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    return at.select(*keys, *[F.get("words", F.col("at") + k).alias(f"word_{k}") for k in range(length)])


def _joined(length: int) -> Column:
    return F.concat_ws(" ", *[f"word_{k}" for k in range(length)])


def _hashed(length: int) -> Column:
    return F.xxhash64(*[f"word_{k}" for k in range(length)])


def _search(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared_shingles) for items whose shingles have ``length`` words."""
    parts = _shingles(items, length, "item", "item_id").select(
        "item", "item_id", _joined(length).alias("shingle"), _hashed(length).alias("hash")).distinct()
    sizes = parts.groupBy("item").agg(F.count("*").alias("n"))
    parts = staged(parts.join(sizes, "item"), "item-shingles")
    # Contained items lack at most this many shingles; the sketch of a size class is longer than that.
    lacking = lambda n: F.floor(n * F.lit(1 - CONTAINMENT) + F.lit(1e-9))
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    ranked = parts.groupBy("item", "item_id", "n").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    sketches = staged(ranked.select(
        "item", "item_id", (F.least(F.size("hashes"), lacking(largest) + SURE_HITS) - lacking(F.col("n"))).alias("needed"),
        F.explode(F.slice("hashes", F.lit(1), (lacking(largest) + SURE_HITS).cast("int"))).alias("hash")), "item-sketches")
    seen = _shingles(docs, length, "doc_id").select("doc_id", _hashed(length).alias("hash"))
    hits = (screen(seen, F.col("hash"), bitmap_of(sketches.select("hash"))).where("listed").select("row.*")
            .join(sketches, "hash").distinct()
            .groupBy("doc_id", "item", "needed").agg(F.count("*").alias("hits")).where("hits >= needed"))
    pairs = staged(hits.select("doc_id", "item"), "contained-candidates")
    suspects = only_listed(docs, pairs.select("doc_id").distinct())
    found = _shingles(suspects, length, "doc_id").select("doc_id", _joined(length).alias("shingle"))
    return (found.join(parts, "shingle").select("doc_id", "item", "item_id", "n", "shingle").distinct()
            .join(pairs, ["doc_id", "item"])
            .groupBy("doc_id", "item", "item_id", "n").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= F.col("n") - lacking(F.col("n")))
            .select("doc_id", "item_id", F.col("n").alias("item_shingles"), F.col("shared").alias("shared_shingles")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and contained item: doc_id, item_id, item_shingles, shared_shingles, containment.

    An item of one to four words is one shingle of that length. Items without words are in no
    document, and rows of either table without an id or a text match nothing. Repeated rows count once.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("item_id is not null and size(words) > 0")
    items = staged(items.withColumn("item", F.xxhash64("item_id", "words")).distinct(), "items")
    rows = docs.select("doc_id", _words("text").alias("words")).where("doc_id is not null")
    short = items.where(F.size("words") < SHINGLE_WORDS).select(F.size("words").alias("n")).distinct().collect()
    found = _search(rows, items.where(F.size("words") >= SHINGLE_WORDS), SHINGLE_WORDS)
    for length in sorted(r["n"] for r in short):
        found = found.union(_search(rows, items.where(F.size("words") == length), length))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"), "item_shingles", "shared_shingles")).alias("m"))
    return best.select("doc_id", "item_id", "m.item_shingles", "m.shared_shingles", "m.containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns stay as they are."""
    found = staged(find_benchmark_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return without_listed(docs, found)


def documents_with_benchmark_items(spark, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table that occur in the ``documents`` table."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
