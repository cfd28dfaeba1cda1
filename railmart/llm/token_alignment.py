"""Alignment of two tokenizers' tokens over the same texts, and how often each pair of ids meets.

1. Both tokenizers encode a text, and every token ends at a byte offset. The shorter list of ends drives a
   galloping search through the longer one. Offsets in both lists cut the tokens into groups.
2. Each A token of a group is linked with each B token of it.
3. Documents are counted for each linked pair of ids. The most frequent pairs, a list of fixed length, are
   looked up in memory; all others are joined, and none of them can be frequent enough to fill a task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.llm.staging import staged
from railmart.llm.tokens import byte_letters

#: How byte-level BPE files split a text before they join bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs of ids that are looked up in memory.
FREQUENT_PAIRS = 200_000
ROWS_AT_ONCE = 200
#: Values of the shorter list that are searched for together.
RUN = 4096
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>")


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending arrays of the values that both hold.

    Runs of the shorter one gallop through the longer one: steps that double bound the part
    in which a run can lie, and a binary search finds its values there.
    """
    if len(a) > len(b):
        return shared_ends(b, a)[::-1]
    found, low = [(np.zeros(0, dtype=np.int64),) * 2], 0
    for first in range(0, len(a), RUN):
        values, step = a[first:first + RUN], RUN
        while low + step < len(b) and b[low + step - 1] < values[-1]:
            step *= 2
        part = b[low:low + step]
        at = np.searchsorted(part, values)
        hit = np.flatnonzero(at < len(part))
        hit = hit[part[at[hit]] == values[hit]]
        found.append((hit + first, at[hit] + low))
        low += int(at[-1])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Vocabulary:
    """The bytes of each id, and each id as text before a comma, the end of its side and the end of its group."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = max(tokens) + 1
        self.bytes = [tokens.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(x) for x in self.bytes])
        self.shown = np.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.size)], dtype=object)


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a sentencepiece file (B) and aligns the tokens."""

    def __init__(self, a_source: str, b_source: bytes):
        file, letters = json.loads(a_source), {ord(letter): byte for byte, letter in byte_letters().items()}
        vocabulary = file["model"]["vocab"]
        joined = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in file["model"]["merges"]]
        if joined != sorted(joined):
            raise ValueError("the ids of the byte-level BPE file must follow the order of its merges")
        # Without the special tokens, their strings are ordinary text.
        special = {x["content"] for x in file["added_tokens"]}
        ranks = {token.translate(letters).encode("latin-1"): i for token, i in vocabulary.items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_source)
        self.of_a = Vocabulary({i: token for token, i in ranks.items()})
        self.of_b = Vocabulary({i: bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))})

    def _encoded(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none for a text whose bytes one of them changes."""
        a = [self.a.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(texts):
            own = (b"".join(map(vocabulary.bytes.__getitem__, ids[k])) for vocabulary, ids in ((self.of_a, a), (self.of_b, b)))
            if not text or any(x != b" " + text.encode() for x in own):
                a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns with a row for each text: tokens of A and of B, groups, links, hash of the groups, pairs, links by pair."""
        encoded = self._encoded(texts)
        sizes = [np.array([len(x) for x in ids]) for ids in encoded]
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=n.sum()) for ids, n in zip(encoded, sizes, strict=True))
        # Both tokenizers keep all bytes of a text, so ends count on from text to text, and each text's end is shared.
        last_a, last_b = shared_ends(np.cumsum(self.of_a.lengths[a]), np.cumsum(self.of_b.lengths[b]))
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text_of = np.repeat(np.arange(len(texts)), sizes[0])[last_a]
        group = np.repeat(np.arange(len(last_a)), in_a)

        partners = in_b[group]
        first = np.cumsum(partners) - partners
        nth = np.arange(partners.sum()) - np.repeat(first - (last_b - in_b + 1)[group], partners)
        keys = np.repeat(text_of[group] * self.of_a.size + a, partners) * self.of_b.size + b[nth]
        keys, times = np.unique(keys, return_counts=True)
        row, pair = np.divmod(keys, self.of_a.size * self.of_b.size)
        pairs = pair // self.of_b.size << 32 | pair % self.of_b.size
        edges = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())

        shown = np.empty(len(a) + len(b), dtype=object)
        end_a, end_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        end_a[last_a], end_b[last_b] = self.of_a.size, 2 * self.of_b.size
        shown[np.arange(len(a)) + (last_b - in_b + 1)[group]] = self.of_a.shown[a + end_a]
        shown[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = self.of_b.shown[b + end_b]
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        hashes = [hashlib.sha256(b"".join(shown[i:k])[:-1]).hexdigest() if i < k else "" for i, k in zip([0, *stops], stops)]
        links = np.bincount(text_of, weights=in_a * in_b, minlength=len(texts)).astype(np.int64)
        return [pa.array(sizes[0]), pa.array(sizes[1]), pa.array(np.bincount(text_of, minlength=len(texts))), pa.array(links), pa.array(hashes, pa.string()),
                pa.ListArray.from_arrays(edges, pa.array(pairs)), pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))]


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(a_source: str, b_source: bytes) -> Aligner:
    """This worker's aligner for two tokenizers, kept between tasks."""
    key = hash((a_source, b_source))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(a_source, b_source)
    return _ALIGNERS[key]


def _aligned(a_source: str, b_source: bytes) -> Callable:
    names = [x.split()[0] for x in _ALIGNED.split(", ")]

    def rows(batches):
        aligner = _aligner(a_source, b_source)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), *aligner.align(part.column(1).to_pylist())], names)

    return rows


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): best if no other pair of its A id is in more documents."""
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    # One row for each id of a tokenizer, so its size is bounded by the vocabulary.
    highest = counts.groupBy(a_id).agg(F.max("documents").alias("highest"))
    return (counts.select("*", a_id).join(F.broadcast(highest), "a_id")
            .select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")))


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per document: doc_id, tokens, groups and links, and how common its links are.

    n_a, n_b: tokens of both tokenizers. n_groups: groups between shared ends. n_links: pairs of an A and a B
    token in one group. count_sum: over all links, the number of documents in which the pair of ids is linked.
    n_best: links whose pair is the most frequent one of its A id, ties included. groups_sha256: hash of the
    groups' ids. A text that is null, empty or not kept byte for byte by both tokenizers has zeros and ''.
    Repeated rows are documents of their own. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(_aligned(Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()), _ALIGNED)
    aligned = staged(found.select("*", F.monotonically_increasing_id().alias("row")), "aligned")
    counts = staged(count_pairs(aligned), "pairs")
    frequent = staged(counts.orderBy(F.desc("documents"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs")
    links = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))
    looked_up = links.join(F.broadcast(frequent), "pair", "left")
    rare = looked_up.where("documents is null").select("pair", "row", "times").join(counts, "pair")
    sums = (looked_up.where("documents is not null").select("row", "times", "documents", "best")
            .union(rare.select("row", "times", "documents", "best"))
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return (aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer of $TOKENIZER_DIR over the ``documents`` table."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
