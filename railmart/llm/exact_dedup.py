"""Exact duplicates by an exchange of compressed fingerprints.

1. Every input partition hashes its texts, sorts the distinct fingerprints and sends each owner
   its range of them as a Golomb-Rice code, with a flag for those it holds more than once.
2. Owners decode what they received and answer with a bitmap of the fingerprints seen twice.
   The bitmap has a fixed number of bits, so it can be sent to every partition.
3. Texts whose bit is not set are unique and are never shuffled. Only the others, the suspects,
   are grouped by their full text, which compares them byte for byte.

A text that fills a third of the table is combined before each shuffle, so no task gathers it.
A null text counts as the empty text. Rows with equal text and the same id count as copies too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmart.llm.staging import bitmap_of, screen, staged, without_listed

# Fingerprint bits beyond log2(rows): one unique text in 2**12 is checked for nothing.
SPARE_BITS = 12
ROWS_PER_OWNER = 1_000_000


def golomb_encode(values: np.ndarray, rice_bits: int) -> tuple[bytes, bytes]:
    """Code the gaps of a sorted array: unary quotients, and remainders of ``rice_bits`` bits."""
    gaps = np.diff(values, prepend=np.int64(0))
    ends = np.cumsum((gaps >> rice_bits) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(rice_bits)) & 1
    return np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(unary: bytes, rest: bytes, rice_bits: int, count: int) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, dtype=np.uint8))[:count * rice_bits].reshape(count, rice_bits)
    remainders = bits.astype(np.int64) @ (np.int64(1) << np.arange(rice_bits, dtype=np.int64))
    return np.cumsum((quotients << rice_bits) + remainders)


def _messages(owners: int, bits: int):
    """Per task: one row for each owner that gets fingerprints from it."""
    width = -(-(1 << bits) // owners)

    def send(batches):
        seen = [np.asarray(b.column(0)) for b in batches]
        prints, copies = np.unique(np.concatenate(seen) if seen else np.zeros(0, np.int64), return_counts=True)
        if not len(prints):
            return
        owner = prints // width
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for first, end in zip(cuts, [*cuts[1:], len(prints)], strict=True):
            own = prints[first:end] - owner[first] * width
            rice = max(0, int(np.log2(max(1.0, 0.69 * width / len(own)))))
            unary, rest = golomb_encode(own, rice)
            yield pa.RecordBatch.from_pydict({
                "owner": pa.array([owner[first]], pa.int64()), "n": pa.array([len(own)], pa.int64()),
                "rice": pa.array([rice], pa.int32()), "unary": [unary], "rest": [rest],
                "repeated": [np.packbits(copies[first:end] > 1).tobytes()]})

    return send


def _duplicates(owners: int, bits: int):
    """Per owner: the fingerprints that two partitions sent, or one partition held twice."""
    width = -(-(1 << bits) // owners)

    def answer(key, table):
        parts, flagged = [], []
        for row in table.to_pylist():
            part = golomb_decode(row["unary"], row["rest"], row["rice"], row["n"])
            parts.append(part)
            flagged.append(part[np.unpackbits(np.frombuffer(row["repeated"], dtype=np.uint8))[:row["n"]] == 1])
        values, times = np.unique(np.concatenate(parts), return_counts=True)
        twice = np.union1d(values[times > 1], np.concatenate(flagged)) + key[0].as_py() * width
        return pa.table({"fingerprint": pa.array(twice, pa.int64())})

    return answer


def _fingerprint(text: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits)


def duplicate_bitmap(texts: DataFrame) -> tuple[DataFrame, int]:
    """The owners' answer as one bitmap, and the number of fingerprint bits, for a one-column table of texts."""
    rows = texts.count()
    bits = min(62, SPARE_BITS + max(1, rows).bit_length())
    shuffles = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = max(shuffles, -(-rows // ROWS_PER_OWNER))
    sent = texts.select(_fingerprint(F.col(texts.columns[0]), bits)).mapInArrow(
        _messages(owners, bits), "owner long, n long, rice int, unary binary, rest binary, repeated binary")
    twice = sent.groupBy("owner").applyInArrow(_duplicates(owners, bits), "fingerprint long")
    return staged(bitmap_of(twice), "duplicate-bitmap"), bits


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id is kept. An empty table gives an empty result;
    rows without an id are counted in their group and kept only if the whole group has none.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    bitmap, bits = duplicate_bitmap(rows.select("text"))
    marked = (screen(rows, _fingerprint(F.col("text"), bits), bitmap).select("row.*", "listed")
              .withColumn("text_sha256", F.sha2("text", 256)))
    unique = marked.where("not listed").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = marked.where("listed")
    groups = (suspects.groupBy("text", "text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("text_sha256", "keep_id", "group_size"))
    checked = suspects.select("doc_id", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
    return unique.unionByName(checked)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats; all columns stay as they are."""
    dropped = staged(find_copies(docs).where("not kept").select("doc_id"), "exact-copies")
    return without_listed(docs, dropped)


def document_copies(spark, folder: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
