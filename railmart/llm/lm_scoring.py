"""Score documents by cross-entropy difference between a target and a background language model.

Both models are bigram models with unigram back-off over all words of the corpus. The background model
counts all documents, the target model those of high quality. A document's score is the mean over its
words of the loss under the target model minus the loss under the background model: the lower, the more
the document is like the target.

The models are as large as the corpus is rich, so no task holds one. Documents are dealt into slices. Each
slice asks for the counts of its own n-grams; the requests meet by range of the n-grams' hashes, where
they are added up, and the sums go back to the slices that asked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.llm.words import mix, text_slices, word_hashes

BIGRAM_SHARE = 0.6
# Bytes of text in a slice, and words whose n-grams are added up in one range.
SLICE_TEXT = 4_000_000
RANGE_WORDS = 2_000_000
# Stands for any word: its count is the number of all words.
ANY_WORD = np.uint64(0)
# Hashes have 56 bits: of ten billion n-grams, one in seven million shares its hash with another.
HASH_BITS = np.uint64(0xFFFFFFFFFFFFFF00)


def _word_counts(batches):
    for batch in batches:
        for first, end in text_slices(batch.column(0), 2_000_000):
            found, counts = np.unique(word_hashes(batch.column(0)[first:end])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compress well if the values are sorted or small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, bigram) of each word of a text column as hashes; at the start of a text the bigram is the word alone."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first, end in text_slices(column):
        rows, words = word_hashes(column[first:end])
        found.append((rows + first, words))
    rows, words = (np.concatenate(x) for x in zip(*found, strict=True))
    inside = np.diff(rows, prepend=-1) == 0
    before = np.concatenate([words[:1], words[:-1]])
    pairs = np.where(inside, mix(before * np.uint64(3) + mix(words)), words)
    return rows, words & HASH_BITS, pairs & HASH_BITS


def _texts(table: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Ids and texts of a slice, and whether each is a target; targets are listed in rows of their own."""
    listed = table.filter(table.column("listed")).column("doc_id")
    documents = table.filter(pc.invert(table.column("listed")))
    target = pc.is_in(documents.column("doc_id"), value_set=listed.combine_chunks(), skip_nulls=True)
    ids, texts = (pa.concat_arrays([pa.array([], c.type), *c.chunks]) for c in (documents.column("doc_id"), documents.column("text")))
    return ids, texts, target.to_numpy().astype(bool)


def _asked(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a slice, sorted by hash, and the places of each word and each bigram among them."""
    keys = np.concatenate([[ANY_WORD], words, pairs])
    order = np.argsort(keys)
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    place = np.empty(len(keys), dtype=np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], place[1:len(words) + 1], place[len(words) + 1:]


def _ask(ranges: int):
    """One slice of documents -> for each range the n-grams in it, with their counts in all texts and in the target."""

    def ask(key, table):
        _, column, target = _texts(table)
        rows, words, pairs = _grams(column)
        grams, word, pair = _asked(words, pairs)
        inside = pair != word
        counts = []
        for of in (np.ones(len(rows), dtype=bool), target[rows]):
            seen = np.bincount(word[of], minlength=len(grams)) + np.bincount(pair[of & inside], minlength=len(grams))
            seen[0] = of.sum()
            counts.append(seen.astype(np.int32))
        edges = np.searchsorted(grams, _borders(ranges))
        held = [k for k in range(ranges) if edges[k] < edges[k + 1]]
        return pa.table({
            "slice": pa.array([key[0].as_py()] * len(held), pa.int64()), "range": pa.array(held, pa.int64()),
            **{name: pa.array([_packed(x[edges[k]:edges[k + 1]]) for k in held], pa.binary())
               for name, x in (("grams", grams), ("seen", counts[0]), ("in_target", counts[1]))}})

    return ask


def _borders(ranges: int) -> np.ndarray:
    return np.array([min(k * 2 ** 64 // ranges, 2 ** 64 - 1) for k in range(ranges + 1)], dtype=np.uint64)


def _answer(table):
    """Requests of one range -> the same n-grams' counts in the corpus and in the target, in the order asked."""
    asked = [_unpacked(x, "u8") for x in table.column("grams").to_pylist()]
    edges = np.cumsum([len(x) for x in asked])[:-1]
    grams, place = np.unique(np.concatenate(asked), return_inverse=True)
    answers = {}
    for name in ("seen", "in_target"):
        counts = np.concatenate([_unpacked(x, "i4") for x in table.column(name).to_pylist()])
        total = np.bincount(place, weights=counts, minlength=len(grams)).astype(np.int64)
        # Nearly all counts are small, and four bytes hold them.
        kind = np.int32 if total.max() < 2 ** 31 else np.int64
        answers[name] = pa.array([_packed(x) for x in np.split(total.astype(kind)[place], edges)], pa.binary())
        answers[f"{name}_bytes"] = pa.array([np.dtype(kind).itemsize] * len(asked), pa.int32())
    return pa.table({"slice": table.column("slice"), "range": table.column("range"), **answers})


def _losses(different: int):
    """One slice of documents and the counts it asked for -> the documents' losses. ``different``: words of the vocabulary."""

    def losses(texts, answers):
        ids, column, _ = _texts(texts)
        rows, words, pairs = _grams(column)
        _, word, pair = _asked(words, pairs)
        before = np.concatenate([word[:1], word[:-1]])
        many = np.bincount(rows, minlength=len(ids))
        answers = answers.sort_by("range")
        means = []
        for name in ("in_target", "seen"):
            counts = np.concatenate([np.zeros(0), *(
                _unpacked(x, f"i{size}") for x, size in zip(*(answers.column(k).to_pylist() for k in (name, f"{name}_bytes")), strict=True))])
            alone = (counts[word] + 1) / (counts[0] + different + 1) * (1 - BIGRAM_SHARE)
            after = np.where(pair != word, BIGRAM_SHARE * counts[pair] / np.maximum(counts[before], 1), 0)
            means.append(np.bincount(rows, weights=-np.log(alone + after), minlength=len(ids)) / np.maximum(many, 1))
        return pa.table({"doc_id": ids, "n_words": pa.array(many, pa.int64()), "target_loss": pa.array(means[0], pa.float64()),
                         "background_loss": pa.array(means[1], pa.float64()), "score": pa.array(means[0] - means[1], pa.float64())})

    return losses


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, target_loss, background_loss (means per word) and score, their difference.

    ``target`` lists the ids of the target documents. A text without words has the score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    counted = rows.select("text").mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    different, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    listed = rows.withColumn("listed", F.lit(False)).union(ids.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    # Rows without an id are never targets, so they go by their text.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = listed.withColumn("slice", F.pmod(key, F.lit(size // SLICE_TEXT + 1)))
    asked = dealt.groupBy("slice").applyInArrow(
        _ask(total // RANGE_WORDS + 1), "slice long, range long, grams binary, seen binary, in_target binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "slice long, range long, seen binary, seen_bytes int, in_target binary, in_target_bytes int")
    return dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _losses(different), "doc_id long, n_words long, target_loss double, background_loss double, score double")


def document_quality_scores(spark, folder: str) -> DataFrame:
    """Scores of the ``documents`` table; the target are the documents labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("quality = 1"))
