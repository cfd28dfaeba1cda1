"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

A word's best segmentation has the largest sum of piece scores. An Aho-Corasick automaton lists the
vocabulary pieces that end at each character; for every end the best score so far and its number of
pieces are kept, nothing else. Of equal scores the longest last piece wins, as in the tokenizer.
Characters outside the vocabulary cost a penalty and count one piece per UTF-8 byte.

Words are split at blanks and begin with the mark of a blank, so each distinct word is solved once.
"""

from __future__ import annotations

import os
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_000_000


def unigram_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, in order of id; the default file is in $TOKENIZER_DIR.

    Pieces that continue after a blank are left out: words are segmented one by one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]
    return [(piece, score) for piece, score in pieces if BLANK not in piece[1:]]


class TokenCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of pieces of one word, which starts with the blank mark."""
        scores, counts = [0.0], [0]
        matches = self.pieces.iter(word)
        found = next(matches, None)
        for end, char in enumerate(word):
            best, count, single = None, 0, False
            # All pieces that end here, the longest first.
            while found and found[0] == end:
                length, score = found[1]
                total = scores[end + 1 - length] + score
                single |= length == 1
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
                found = next(matches, None)
            if not single and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(char.encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        # A blank at the start stands for the mark that every text gets.
        words = [(text[1:] if text[0] == " " else text).split(" ") if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(chain.from_iterable(words)).difference(self.known):
            self.known[word] = self.count_word(BLANK + word)
        return [sum(map(self.known.__getitem__, row)) for row in words]


_COUNTERS: dict[int, TokenCounter] = {}


def _count(vocabulary):
    def count(batches):
        key = hash(tuple(vocabulary.value[-100:]))
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(vocabulary.value)
        for batch in batches:
            counts: list[int] = []
            for first in range(0, batch.num_rows, 1000):
                counts += _COUNTERS[key].count(batch.column(1)[first:first + 1000].to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens. Null and empty texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(unigram_vocabulary(vocabulary_path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(vocabulary), "doc_id long, n_tokens long")


def document_token_counts(spark, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
