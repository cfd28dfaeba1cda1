"""Exact and near duplicates against brute force, on texts the tests make up."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from railmart.llm import exact_dedup, near_dedup

DOCS = "doc_id long, text string, __word__ string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    rows = [long, long, long.upper(), *[edited(long, k, 6) for k in range(20)], edited(long, 99, 60)]
    rows += [prose(k, 120) for k in range(2, 12)] + ["", "", None, "!!!", "one two", "one two", "one two three"]
    rows += [prose(50, 100) + " x y z", prose(50, 100) + " x y q", "a b c d e " * 30, "a b c d e " * 31]
    return list(enumerate(rows))


def test_exact_copies(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], DOCS)
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert found == expected
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())


def test_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.find_copies(empty).count() == 0
    assert near_dedup.near_classes(empty).count() == 0


@pytest.mark.parametrize("spread", [1, 2**20, 2**45])
def test_golomb_round_trip(spread):
    values = np.unique(np.random.default_rng(spread).integers(0, 500 * spread, 500))
    for rice in (0, 3, 40):
        if spread >> rice <= 2**10:
            coded = exact_dedup.golomb_encode(values, rice)
            assert (exact_dedup.golomb_decode(*coded, rice, len(values)) == values).all()


def brute_classes(texts, similarity=0.8):
    bags = {}
    for i, t in texts:
        words = re.findall(r"[a-z0-9]+", (t or "").lower())
        bags[i] = Counter(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(1, len(words)))))
    root = {i: i for i in bags}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(bags, 2):
        shared, total = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
        if total and shared / total >= similarity:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in bags}


@pytest.mark.parametrize("block", [1000, 5])
def test_near_classes(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], DOCS)
    expected = brute_classes(texts)
    found = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert found == expected
    assert sorted(r.doc_id for r in near_dedup.drop_near_copies(docs).collect()) == sorted(set(expected.values()))


def test_classes_do_not_depend_on_blocks(spark, monkeypatch):
    # Made-up versions of a text that drift apart: each is close to its neighbours only.
    words, rows = prose(7, 200).split(), []
    for i in range(150):
        rows.append((i, " ".join(words), "kept"))
        at = i * 4 % 200
        words[at:at + 4] = prose(1000 + i, 4).split()
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(near_dedup, "ENVOYS", 1)
    assert {r.class_id for r in near_dedup.near_classes(spark.createDataFrame(rows, DOCS)).collect()} == {0}


def test_members_of_different_classes_share_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rows = [(root, root * 100 + k, root * 100 + (k % 7 if k > 20 else 0), 10) for root in (1, 2) for k in range(40)]
    rows += [(3, 300 + k, 300, 10) for k in range(20)]
    dealt = near_dedup._across(spark.createDataFrame(rows, "root long, doc_id long, class_id long, words long")).collect()
    blocks = {}
    for r in dealt:
        blocks.setdefault((r.root, r.block), []).append(r.doc_id)
    met = {pair for block in blocks.values() for pair in itertools.combinations(sorted(block), 2)}
    apart = {(a[1], b[1]) for a, b in itertools.combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]}
    assert apart <= met
    assert len(dealt) == len({(r.root, r.block, r.doc_id) for r in dealt}) and max(map(len, blocks.values())) < 30
    assert all(r.root != 3 for r in dealt)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(60):
        hashes = np.sort(rng.integers(0, 2**63, 50).astype(np.uint64))
        a, b = rng.integers(1, 9, 50), rng.integers(1, 9, 50)
        both = near_dedup.signatures(np.repeat([0, 1], 50), np.tile(hashes, 2), np.concatenate([a, b]), 2)
        agree.append((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree)) < 0.03


def test_members_of_a_bucket_meet_whatever_its_centre_is(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rng, rows = np.random.default_rng(5), []
    for i in range(40):
        # Made-up signatures: all share one bucket, but only 2k and 2k + 1 agree in most slots, for k below 10.
        mark = rng.integers(1, 2**32, near_dedup.SLOTS, dtype=np.uint32)
        if i % 2 and i < 20:
            mark[:40] = np.frombuffer(rows[-1][1], np.uint32)[:40]
        rows.append((i, mark.tobytes(), [7, 1000 + i]))
    sketches = spark.createDataFrame(rows, "doc_id long, signature binary, bands array<long>")
    found = {r.id: r.root for r in near_dedup.candidate_groups(sketches).collect()}
    assert found == {i: i - i % 2 for i in range(20)}
