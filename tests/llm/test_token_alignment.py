"""Alignment of two tokenizers against whole texts encoded at once and a plain search for shared ends."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from railmart.llm import token_alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "a", "It's the tokenizers' business, isn't it?", "two  blanks   three", " lead and trail ", "tail  ",
    "line one\nline two\n\n  indented\n", "tab\tand\r\nbreak \n x", "café café 日本語 \U0001f600 x　y z   w",
    "a ▁ sign", "<|endoftext|> <s> </s> <unk> <0x41>", "\x00 nul", "Thlyouble ofthbleingin " * 3, "12345 678,90 x=3;", "z" * 3000,
    "so ́ combining", "x\x1c y\x85 z ​ q", "It's the tokenizers' business, isn't it?",
]


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(8)
    return ["".join(rng.choices(["a", "Be", "the", " ", " ", "  ", "\xa0", "\n", "\t", "é", "'s", "9", ".", " "], k=60)) for _ in range(150)]


def brute_alignment(texts):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = {letter: byte for byte, letter in token_alignment.byte_letters().items()}
    links, rows = [], []
    for text in texts:
        ends, ids = [], []
        if text:
            a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = [[bytes(letters[x] for x in a.id_to_token(i)) for i in a_ids],
                     [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]]
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                ends, ids = [[sum(map(len, p[:k + 1])) for k in range(len(p))] for p in parts], [a_ids, b_ids]
        if not ends:
            links.append(Counter())
            rows.append([0, 0, 0, 0, ""])
            continue
        cut = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(ids[s], ends[s]) if low < e <= high] for s in (0, 1)] for low, high in zip([0, *cut], cut)]
        links.append(Counter((x, y) for g in groups for x in g[0] for y in g[1]))
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append([len(ids[0]), len(ids[1]), len(groups), links[-1].total(), hashlib.sha256(shown.encode()).hexdigest()])
    counts = Counter(pair for link in links for pair in link)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(*row[:4], sum(n for p, n in link.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in link.items()), row[4])
            for row, link in zip(rows, links)]


@pytest.mark.parametrize("frequent", [5, 100_000])
def test_alignment_equals_brute_force(spark, random_texts, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = TEXTS + random_texts
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, A, B).collect()}
    assert found == dict(enumerate(brute_alignment(texts)))


def test_shared_ends(monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN", 7)
    rng = random.Random(1)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(1, 200), rng.choice([0, 3, rng.randint(0, 150)]))) for _ in range(2))
        found = token_alignment.shared_ends(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64))
        both = sorted(set(a) & set(b))
        assert [x.tolist() for x in found] == [[a.index(x) for x in both], [b.index(x) for x in both]]


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokens(spark.createDataFrame([], schema), A, B).count() == 0
    twice = token_alignment.align_tokens(spark.createDataFrame([(1, "one"), (1, "one"), (None, "one")], schema), A, B).collect()
    assert [(r.n_links, r.n_best, r.count_sum) for r in twice] == [(1, 1, 3)] * 3
