"""Pack documents into sequences of bounded length: dominance reduction, then best fit.

Packing depends only on how many pieces there are of each length, and a length is at most the
capacity. So the plan is made from a histogram of bounded size, and every piece then finds its
place in the plan by its rank among the pieces of its length.

Dominance reduction (Martello and Toth): a piece and its partner are fixed as a full sequence if no
other filling that holds the piece could be better. That is so if they fill the sequence exactly, or
if only one more piece fits beside it and the partner is the longest that does. What remains is
packed from the longest piece down, each into the fullest sequence that still has room.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmart.llm.staging import staged
from railmart.llm.tokens import TextEncoder, tokenizer_source
from railmart.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
_RANK_BITS = 40


class Plan:
    """Places for pieces: each entry puts a range of ranks of one length into successive sequences."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in histogram.items():
            self.left[length] = count
        self.placed = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0
        self.entries: list[tuple[int, int, int, int, int]] = []
        self._fix_dominating()
        self._best_fit()
        self.entries.sort()

    def _place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        """Put the next ``count`` pieces of a length into sequences from ``sequence`` on, ``each`` in one."""
        self.entries.append((length, int(self.placed[length]), sequence, each, offset))
        self.placed[length] += count
        self.left[length] -= count

    def _partner(self, length: int) -> int | None:
        """Longest piece that dominates every other filling beside ``length``; 0 if nothing fits; None if unsure."""
        room = self.capacity - length
        self.left[length] -= 1
        fits = np.flatnonzero(self.left[:room + 1])
        self.left[length] += 1
        if not len(fits):
            return 0
        least = int(fits[0])
        alone = self.left[least] - (least == length) > 1
        second = least if alone else int(fits[1]) if len(fits) > 1 else self.capacity
        return int(fits[-1]) if fits[-1] == room or least + second > room else None

    def _fix_dominating(self) -> None:
        before = -1
        while before != self.sequences:
            before = self.sequences
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[length] and (partner := self._partner(length)) is not None:
                    same = partner == length
                    pairs = int(self.left[length] // 2 if same else min(self.left[length], self.left[partner])
                                if partner else self.left[length])
                    self._place(length, pairs * (1 + same), self.sequences, 1 + same, 0)
                    if partner and not same:
                        self._place(partner, pairs, self.sequences, 1, length)
                    self.sequences += pairs

    def _best_fit(self) -> None:
        # Sequences with the same room: (first sequence, how many).
        rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while count := int(self.left[length]):
                room = min((r for r, runs in rooms.items() if r >= length and runs), default=self.capacity)
                each = room // length
                if rooms[room]:
                    first, many = rooms[room].pop()
                else:
                    first, many = self.sequences, -(-count // each)
                    self.sequences += many
                full = min(many, count // each)
                if full:
                    self._place(length, full * each, first, each, self.capacity - room)
                    rooms[room - each * length].append((first, full))
                    first, many, count = first + full, many - full, count - full * each
                if many and count:
                    self._place(length, count, first, count, self.capacity - room)
                    rooms[room - count * length].append((first, 1))
                    first, many = first + 1, many - 1
                if many:
                    rooms[room].append((first, many))

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and ranks."""
        table = np.array(self.entries, dtype=np.int64).reshape(-1, 5)
        at = np.searchsorted((table[:, 0] << _RANK_BITS) + table[:, 1], (lengths << _RANK_BITS) + ranks, side="right") - 1
        _, first, sequence, each, offset = table[at].T
        nth = ranks - first
        return sequence + nth // each, offset + nth % each * lengths


def _cut(source: str, capacity: int):
    """doc_id, text -> pieces with their rank among the pieces of equal length in this task."""

    def cut(batches):
        # Not kept after the task, as the worker may go on with other work that needs the memory.
        encode, block, seen = TextEncoder(source).encode, TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for first, end in text_slices(batch.column(1)):
                rows = []
                for row, ids in enumerate(encode(batch.column(1)[first:end].to_pylist())):
                    ids += END_ID.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((row, piece, start // 4, length, zlib.crc32(part), seen[length]))
                        seen[length] += 1
                row, piece, start, length, crc, nth = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[first:end].take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc),
                    "block": pa.array(np.full(len(row), block)), "nth": pa.array(nth)})

    return cut


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and one end id. Only longer ones are cut, at multiples of ``capacity``.
    A null or empty text gives a piece of one id. Equal rows are packed as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = staged(rows.mapInArrow(
        _cut(tokenizer_source(tokenizer_path), capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, block long, nth long"), "pieces")
    counts = staged(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-lengths")
    plan = Plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches):
        for batch in batches:
            sequence, offset = plan.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "block"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
