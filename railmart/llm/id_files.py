"""Write the token ids of a corpus as Huffman-coded blocks in order of document id, and read them back.

File format, as Parquet tables in one folder:

``code``    one row per id that occurs: ``id`` and the ``bits`` of its canonical code word.
``blocks``  one row per block: ``part`` and ``block`` give the order; ``first_id`` counts the ids before it
            in its part and ``n_ids`` its own; ``doc_ids`` and ``sizes`` (ids per document) describe its
            documents; ``data`` holds the code words, each document from a byte divisible by four;
            ``lanes`` has the bit offset in ``data`` of every 256th id of each document.

A block can be decoded alone. Documents are not split; a long one has a block of its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railmart.llm.huffman import LANE, Code, code_lengths
from railmart.llm.tokens import encoder, tokenizer_source
from railmart.llm.words import text_slices
from railmart.session import run_folder

END_ID = 2
BLOCK_IDS = 100_000
_BLOCK = ("part int, block int, first_id long, n_ids long, doc_ids array<long>, sizes array<long>, "
          "data binary, lanes binary")


def _encode(source: str):
    if Tokenizer.from_str(source).get_vocab_size() > 1 << 16:
        raise ValueError("ids are kept in two bytes each, so the tokenizer may have at most 65,536 of them")

    def encode(batches):
        texts = encoder(source)
        for batch in batches:
            for first, end in text_slices(batch.column(1)):
                ids = [x + END_ID.to_bytes(4, "little") for x in texts.encode(batch.column(1)[first:end].to_pylist())]
                small = [np.frombuffer(x, dtype="<u4").astype("<u2").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(small, pa.binary())], ["doc_id", "ids"])

    return encode


def _count(batches):
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u2"), minlength=1 << 16)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["id", "n"])


def _blocks(code: Code):
    """Sorted (doc_id, ids) -> blocks of this part."""

    def build(batches):
        part, number, before, waiting = TaskContext.get().partitionId(), 0, 0, 0
        docs: list[int | None] = []
        held: list[bytes] = []

        def block():
            sizes = np.array([len(x) // 2 for x in held], dtype=np.int64)
            data, lanes = code.encode(np.frombuffer(b"".join(held), dtype="<u2").astype(np.int64), sizes)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "first_id": [before],
                "n_ids": [int(sizes.sum())], "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())),
                "data": pa.array([data.tobytes()], pa.binary()), "lanes": pa.array([lanes.astype("<u4").tobytes()], pa.binary())})

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs.append(doc)
                held.append(ids)
                waiting += len(ids) // 2
                if waiting >= BLOCK_IDS:
                    yield block()
                    number, before, waiting, docs, held = number + 1, before + waiting, 0, [], []
        if held:
            yield block()

    return build


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> None:
    """Encode doc_id, text rows into ``folder``. A null text has only the end id; equal rows stay apart."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The ids are kept once, so that the texts are not encoded again for the second pass.
    kept = f"{run_folder(spark, 'token-ids')}/rows"
    rows.mapInArrow(_encode(tokenizer_source(tokenizer_path)), "doc_id long, ids binary").write.option("compression", "zstd").parquet(kept)
    ids = spark.read.schema("doc_id long, ids binary").parquet(kept)
    found = ids.select("ids").mapInArrow(_count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << 16, dtype=np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id int, bits int").write.parquet(f"{folder}/code")
    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_blocks(Code(lengths)), _BLOCK)
     .write.parquet(f"{folder}/blocks"))


def read_blocks(spark: SparkSession, folder: str) -> tuple[Code, DataFrame]:
    """The code and the blocks, with ``start``: the number of ids in the corpus before a block."""
    lengths = np.zeros(1 << 16, dtype=np.uint8)
    for row in spark.read.schema("id int, bits int").parquet(f"{folder}/code").collect():
        lengths[row["id"]] = row["bits"]
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return Code(lengths), blocks.join(before, "part").withColumn("start", F.col("before") + F.col("first_id"))


def decoded(code: Code, row: dict) -> np.ndarray:
    """All ids of a block."""
    sizes = np.array(row["sizes"], dtype=np.int64)
    lanes = np.frombuffer(row["lanes"], dtype="<u4").astype(np.int64)
    many = -(-sizes // LANE)
    doc = np.repeat(np.arange(len(sizes)), many)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
    width = np.minimum(LANE, sizes[doc] - nth * LANE)
    return code.decode(np.frombuffer(row["data"], dtype=np.uint8), lanes, width)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids before it), n_tokens, ids_crc32, ids (binary)."""
    code, blocks = read_blocks(spark, folder)
    shared = spark.sparkContext.broadcast(code)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoded(shared.value, row).astype("<u4")
                edges = np.cumsum([0, *row["sizes"]])
                parts = [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(edges[:-1] + row["start"]),
                    "n_tokens": pa.array(np.diff(edges)), "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                    "ids": pa.array(parts, pa.binary())})

    return blocks.select("start", "doc_ids", "sizes", "data", "lanes").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as id files and describe each document from what they hold."""
    files = run_folder(spark, "id-files")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), files)
    return read_ids(spark, files).drop("ids")
