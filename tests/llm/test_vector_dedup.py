"""Near copies of vectors against all cosines, on vectors the tests make up."""

import numpy as np
import pytest

from railmart.llm import vector_dedup


def brute_force(rows, cosine=0.9):
    """(links, component, kept) by id from the cosines of all pairs."""
    sound = {i: np.array(v, dtype=np.float64) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: [] for i, _ in rows}
    for i, v in sound.items():
        links[i] = [k for k, w in sound.items() if k != i and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine]
    found = {}
    for i in sorted(links, key=lambda x: (x is None, x)):
        if i in found:
            continue
        seen, waiting = {i}, [i]
        while waiting:
            new = set(links[waiting.pop()]) - seen
            seen |= new
            waiting += new
        found |= {k: (len(links[k]), i, k == i) for k in seen}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    made = [c + rng.standard_normal(16) * s for c in centres for s in rng.uniform(0, 0.6, 8)]
    drift = [centres[0]]
    for _ in range(30):
        drift.append(drift[-1] + rng.standard_normal(16) * 0.3)
    crowd = [centres[1] * rng.uniform(1, 3) + rng.standard_normal(16) * 0.1 for _ in range(60)]
    made = [np.float32(v).tolist() for v in made + drift + crowd + [centres[2]] * 5 + [[1.0] + [0.0] * 15] * 2]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], made[0][:-1] + [None]]
    ids = rng.permutation(len(made) + len(odd)).tolist()
    return list(zip(ids, made + odd, strict=True)) + [(None, made[0])]


@pytest.mark.parametrize(("cell", "block"), [(4000, 4000), (40, 4000), (4000, 50), (60, 30)])
def test_links_equal_brute_force(spark, rows, monkeypatch, cell, block):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, id int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(table).collect()}
    expected = brute_force(rows) | {None: (0, None, True)}
    assert found == expected


def test_no_rows_and_shared_ids(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_dedup.near_vectors(spark.createDataFrame([], schema)).count() == 0
    shared = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.1, 1.0]), (2, [0.1, 1.0])], schema)
    assert {(r.vec_id, r.component_id) for r in vector_dedup.near_vectors(shared).collect()} == {(1, 1), (2, 1)}


def test_pairs_just_similar_enough_are_found():
    rng = np.random.default_rng(7)
    a = rng.standard_normal((1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = rng.standard_normal((1000, 64))
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    least, reached, others = vector_dedup.least_collisions(), 0, 0
    for first, counts in vector_dedup.candidates(np.concatenate([a, b]), np.sqrt(0.2)):
        for k in range(first, min(first + len(counts), 1000)):
            reached += counts[k - first, k + 1000] >= least
            others += (counts[k - first] >= least).sum() - 2
    assert reached >= 995
    assert others < 0.02 * 1000 * 2000
