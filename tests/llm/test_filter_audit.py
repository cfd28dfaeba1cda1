"""The filter audit against filters that are really applied in every order, on texts the tests make up."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from railmart.llm import filter_audit


def brute_audit(docs, labels):
    """Apply the filters one after another, document by document."""
    texts = {}
    for i, text, _ in docs:
        texts.setdefault(text or "", []).append(i)
    fails = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append((source or "", {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(k is not None and (i is None or k < i) for k in texts[text])}, labels.get(i, (0, 0))))
    rows, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {p for p, _, _ in fails}:
            left = [(f, mark) for p, f, mark in fails if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[0][name]]
                left = [x for x in left if not x[0][name]]
                shapley[part, name] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(f[name] for f, _ in everyone) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in everyone), sum(m[0] for _, m in gone), sum(m[1] for _, m in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    texts = [None, "", "SHORT One", "a b # c", "x\x0by\xa0z w\r\nx"]
    for k in range(40):
        words = [rng.choice("abcdefghij") * rng.randint(1, 40) for _ in range(rng.choice([50, 220, 260]))]
        texts.append(" ".join(words) + rng.choice(["", " |", " LOUD" * 30]))
    rows = [(i, rng.choice(texts), rng.choice(["one", "two", "", None])) for i in range(150)]
    return rows + rows[:3] + [(None, texts[8], "one"), (None, texts[8], "two")]


def test_every_order_equals_filters_applied(spark, docs):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, source string, part string")
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (4, None, None), (6, 0, 0)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.count_failures(table, marks), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == brute_audit(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.count_failures(docs, labels), "ABCDE").count() == 0


@pytest.mark.parametrize("filters", [1, 2, 3, 5])
def test_least_squares_give_the_mean_over_orders(filters):
    rng = random.Random(filters)
    removed = filter_audit.removals({s: rng.randint(0, 99) for s in range(2**filters)}, filters)
    orders = list(itertools.permutations(range(filters)))
    means = [Fraction(0)] * filters
    for order in orders:
        before = 0
        for i in order:
            means[i] += Fraction(removed[before | 1 << i] - removed[before], len(orders))
            before |= 1 << i
    assert filter_audit.shapley(removed) == means
