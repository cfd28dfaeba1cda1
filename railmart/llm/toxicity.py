"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

1. Examples are at most ``MOST_EXAMPLES`` labelled rows, drawn by a hash of their id. All their words
   form the vector space. A word weighs the more, the more its examples' labels differ from the rest.
2. Document frequencies of the vocabulary are counted over all documents.
3. Documents are compared with all examples at once: the most frequent words by a matrix product, the
   others by an inverted index. The search is exact.
4. The votes of the nearest examples, weighted by cosine and joined by one vote of the base rate,
   give the score. The ids of the nearest examples are the evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmart.llm.staging import only_listed, staged, without_listed
from railmart.llm.words import text_slices, word_hashes

MOST_EXAMPLES = 10_000
NEIGHBOURS = 15
# Documents that are compared with the examples at once, and words of the matrix product.
BLOCK = 256
DENSE_WORDS = 2048
# Words whose part of the matrix is in memory at once.
MATRIX_WORDS = 256
# Bytes of text that are scored at once.
SCORED_BYTES = 1_000_000
# First bits of a hash, for which the place in the vocabulary is looked up in a table.
FIRST_BITS = 20
# Words whose document frequencies are added up in one row.
PART = 1024
# Ranges of word hashes (a number of bits) whose entries are sorted in one task, and entries that are added up at once.
RANGE_BITS = 6
SLICE = 1_000_000
# The first bytes of a word count as words of their own, which covers forms that no example has.
STEMS = (4, 6)
EVIDENCE = 3


def held_out(id_column: str) -> Column:
    """A fifth of the ids, never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


class Vocabulary:
    """Sorted word hashes. As hashes are spread evenly, their first bits lead close to their place."""

    def __init__(self, words: np.ndarray):
        self.words, self.firsts = words, None

    def __len__(self) -> int:
        return len(self.words)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of ``words`` are known, their places)."""
        if not len(self.words):
            return np.zeros(len(words), dtype=bool), np.zeros(0, dtype=np.int64)
        shift = np.uint64(64 - FIRST_BITS)
        if self.firsts is None:
            # Built where it is used, so that it is not sent.
            self.firsts = np.searchsorted(self.words, np.arange(1 << FIRST_BITS, dtype=np.uint64) << shift).astype(np.int32)
        last = len(self.words) - 1
        at = np.minimum(self.firsts[words >> shift], last)
        behind = np.flatnonzero((self.words[at] < words) & (at < last))
        while len(behind):
            at[behind] += 1
            behind = behind[(self.words[at[behind]] < words[behind]) & (at[behind] < last)]
        known = self.words[at] == words
        return known, at[known].astype(np.int64)


def _word_counts(column: pa.Array, vocabulary: Vocabulary | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, count): hashes of all words, or places in a vocabulary for those in it."""
    found = []
    for first, end in text_slices(column):
        rows, words = word_hashes(column[first:end], STEMS)
        if vocabulary is not None:
            known, at = vocabulary.find(words)
            keys, counts = np.unique(rows[known] * len(vocabulary) + at, return_counts=True)
            found.append((keys // max(len(vocabulary), 1) + first, keys % max(len(vocabulary), 1), counts))
            continue
        order = np.lexsort((words, rows))
        rows, words = rows[order], words[order]
        start = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (words[1:] != words[:-1])][:len(rows)])
        found.append((rows[start] + first, words[start], np.diff(start, append=len(rows))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _range_rows(columns: dict[str, np.ndarray], ranges: np.ndarray) -> pa.RecordBatch:
    """One row for each range of word hashes, with the values of ``columns`` in it as bytes; ``ranges`` is sorted."""
    found, first = np.unique(ranges, return_index=True)
    edges = [*first, len(ranges)]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in columns.values())],
        ["part", *columns])


def _by_word(table: pa.Table) -> pa.Table:
    """The entries of one range of hashes -> its words, the number of examples of each, and examples and counts by word."""
    words, examples, counts = (np.frombuffer(b"".join(table.column(k).to_pylist()), dtype)
                               for k, dtype in (("words", np.uint64), ("examples", np.int32), ("counts", np.int32)))
    order = np.lexsort((examples, words))
    found, sizes = np.unique(words, return_counts=True)
    parts = (found, sizes.astype(np.int32), examples[order], counts[order])
    return pa.table({"part": table.column("part")[:1].cast(pa.int32())}
                    | {k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(("words", "sizes", "examples", "counts"), parts, strict=True)})


def _tally(places: np.ndarray, length: int, weights: np.ndarray | None = None) -> np.ndarray:
    """``np.bincount`` in slices, as it copies its input to wider types."""
    total = np.zeros(length, dtype=np.int64 if weights is None else np.float64)
    for k in range(0, len(places), SLICE):
        total += np.bincount(places[k:k + SLICE], None if weights is None else weights[k:k + SLICE], length)
    return total


def _parts(counts: dict[int, np.ndarray]):
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([x.tobytes() for x in counts.values()], pa.binary())],
                                         ["part", "counts"])


def telling(seen: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much a word says about the label, from the examples with it and the toxic ones of them.

    The log odds ratio against the share of all examples, times the deviation from it in standard deviations.
    """
    odds = np.log((toxic + share) / (seen - toxic + 1 - share) * (1 - share) / share)
    return np.abs(odds * (toxic - seen * share)) / np.sqrt(seen * share * (1 - share) + 1)


class ExampleIndex:
    """Unit vectors of the examples as an inverted index; the most frequent words are multiplied as a matrix.

    The matrix takes more memory than the index, so it is made part by part for each block of texts.
    """

    def __init__(self, example: np.ndarray, word: np.ndarray, weight: np.ndarray, examples: int, words: int):
        if (word[1:] < word[:-1]).any():
            order = np.argsort(word, kind="stable")
            example, word, weight = example[order], word[order], weight[order]
        self.example, self.weight = example.astype(np.min_scalar_type(examples), copy=False), weight.astype(np.float32, copy=False)
        many = _tally(word, words)
        self.starts = np.concatenate([[0], np.cumsum(many)])
        self.examples = examples
        self.dense = np.full(words, -1, dtype=np.int32)
        self.frequent = np.argsort(-many, kind="stable")[:DENSE_WORDS]
        self.dense[self.frequent] = np.arange(len(self.frequent))

    def cosines(self, rows: np.ndarray, words: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
        """Cosine of each text with each example; ``weights`` are those of unit vectors."""
        place, weights = self.dense[words], weights.astype(np.float32)
        own = np.zeros((texts, len(self.frequent)), dtype=np.float32)
        own[rows[place >= 0], place[place >= 0]] = weights[place >= 0]
        scores = np.zeros((texts, self.examples), dtype=np.float32)
        room = np.empty((MATRIX_WORDS, self.examples), dtype=np.float32)
        for first in range(0, len(self.frequent), MATRIX_WORDS):
            part = self.frequent[first:first + MATRIX_WORDS]
            matrix = room[:len(part)]
            matrix.fill(0)
            for line, a, b in zip(matrix, self.starts[part], self.starts[part + 1], strict=True):
                line[self.example[a:b]] = self.weight[a:b]
            scores += own[:, first:first + MATRIX_WORDS] @ matrix
        rows, words, weights = (x[place < 0] for x in (rows, words, weights))
        many = self.starts[words + 1] - self.starts[words]
        edges = np.searchsorted(rows, np.arange(texts + 1))
        upto = np.arange(int(np.bincount(rows, weights=many, minlength=1).max()))
        # Text by text, so that the sums stay in the processor's cache.
        for row, (a, b) in enumerate(zip(edges, edges[1:])):
            n = many[a:b]
            at = np.repeat(self.starts[words[a:b]] - np.cumsum(n) + n, n)
            at += upto[:len(at)]
            part = self.weight.take(at)
            part *= np.repeat(weights[a:b], n)
            scores[row] += np.bincount(self.example.take(at), weights=part, minlength=self.examples)
        return scores

    def nearest(self, rows: np.ndarray, words: np.ndarray, weights: np.ndarray, texts: int, k: int):
        """For each text (examples, cosines) of the ``k`` nearest with a cosine over 0; of equal ones the first examples."""
        for first in range(0, texts, BLOCK):
            end = min(first + BLOCK, texts)
            own = slice(*np.searchsorted(rows, [first, end]))
            for scores in self.cosines(rows[own] - first, words[own], weights[own], end - first):
                least = np.partition(scores, -k)[-k] - 1e-6 if len(scores) > k else 0.0
                near = np.flatnonzero(scores >= max(least, 1e-9))
                near = near[np.lexsort((near, -np.round(scores[near], 6)))[:k]]
                yield near, scores[near].astype(np.float64)


class Scorer:
    """Scores word-count vectors by the votes of their nearest examples."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, entries: tuple[np.ndarray, np.ndarray, np.ndarray],
                 vocabulary: Vocabulary, idf: np.ndarray):
        """``entries``: examples, words and counts of the examples' words."""
        self.ids, self.labels, self.vocabulary = ids, labels, vocabulary
        example, word, count = entries
        self.base = (labels.sum() + 0.1) / (len(labels) + 1)
        self.worth = idf * telling(_tally(word, len(vocabulary)), _tally(word[(labels == 1)[example]], len(vocabulary)), self.base)
        weight = np.log(count, dtype=np.float32)
        weight += 1
        weight *= self.worth.astype(np.float32)[word]
        length = np.sqrt(_tally(example, len(ids), weight ** 2))
        weight /= np.maximum(length, 1e-12).astype(np.float32)[example]
        self.index = ExampleIndex(example, word, weight, len(ids), len(vocabulary))
        # Documents without any vocabulary word are like the examples without one.
        bare = labels[length == 0]
        self.bare = (bare.sum() + self.base) / (len(bare) + 1)

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        rows, words, counts = _word_counts(column, self.vocabulary)
        weights = (1 + np.log(counts)) * self.worth[words]
        length = np.sqrt(np.bincount(rows, weights=weights ** 2, minlength=len(column)))
        scores, evidence = np.full(len(column), self.bare), [[] for _ in range(len(column))]
        if not len(rows):
            return scores, evidence
        found = self.index.nearest(rows, words, weights / np.maximum(length[rows], 1e-12), len(column), NEIGHBOURS)
        for row, (near, cosine) in enumerate(found):
            if length[row]:
                scores[row] = (cosine @ self.labels[near] + self.base) / (cosine.sum() + 1)
                evidence[row] = self.ids[near[:EVIDENCE]].tolist()
        return scores, evidence


def fit(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learn from the labelled rows that are not held out; ``docs`` has doc_id and text."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out("doc_id"))
    chosen = staged(usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES), "examples")
    texts = only_listed(docs, chosen).dropDuplicates(["doc_id"]).select("doc_id", "text")
    known = np.array(chosen.orderBy("doc_id").collect(), dtype=np.int64).reshape(-1, 2)
    ids, toxic = known[:, 0].copy(), known[:, 1].astype(np.float64)

    def entries(batches):
        for batch in batches:
            for first, end in text_slices(batch.column(1)):
                rows, words, counts = _word_counts(batch.column(1)[first:end])
                words, example = words.astype(np.uint64), np.searchsorted(ids, batch.column(0)[first:end].to_numpy()).astype(np.int32)[rows]
                ranges = (words >> np.uint64(64 - RANGE_BITS)).astype(np.int32)
                order = np.argsort(ranges, kind="stable")
                yield _range_rows({"words": words[order], "examples": example[order], "counts": counts[order].astype(np.int32)}, ranges[order])

    # Sorted in tasks, so that only the finished lists of each word come together here.
    lists = (texts.mapInArrow(entries, "part int, words binary, examples binary, counts binary").groupBy("part")
             .applyInArrow(_by_word, "part int, words binary, sizes binary, examples binary, counts binary"))
    found = sorted(lists.toLocalIterator(), key=lambda row: row.part)
    hashes, sizes, example, count = (np.concatenate([np.zeros(0, dtype), *(np.frombuffer(row[k], dtype) for row in found)])
                                     for k, dtype in ((1, np.uint64), (2, np.int32), (3, np.int32), (4, np.int32)))
    del found
    vocabulary = Vocabulary(hashes)
    word = np.repeat(np.arange(len(hashes), dtype=np.int32), sizes)

    def frequencies(batches):
        # The number of documents stands behind those of the words.
        seen = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for first, end in text_slices(batch.column(0), SCORED_BYTES):
                seen[:-1] += np.bincount(_word_counts(batch.column(0)[first:end], vocabulary)[1], minlength=len(vocabulary))
        yield from _parts({k: seen[k * PART:(k + 1) * PART] for k in range(-(-len(seen) // PART))})

    def summed(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield from _parts(total)

    kind = "part int, counts binary"
    counted = docs.select("text").mapInArrow(frequencies, kind).repartition("part").mapInArrow(summed, kind).collect()
    seen = np.zeros(len(vocabulary) + 1)
    for part, n in counted:
        seen[part * PART:(part + 1) * PART] = np.frombuffer(n, dtype=np.int64)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    return Scorer(ids, toxic, (example, word, count), vocabulary, idf)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on), evidence (example ids).

    A null text counts as empty. An empty text, like any text without a word of the examples, gets the share
    of toxic examples among such examples. Without labels every document gets 0.1.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scorer = rows.sparkSession.sparkContext.broadcast(fit(rows, labels))

    def score(batches):
        for batch in batches:
            for first, end in text_slices(batch.column(1), SCORED_BYTES):
                scores, evidence = scorer.value.score(batch.column(1)[first:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    scored = rows.mapInArrow(score, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic; columns stay as they are."""
    found = staged(score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct(), "toxic")
    return without_listed(docs, found)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the ``labels`` table."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
