"""Near copies among embedding vectors, by counting collisions of one-dimensional projections.

1. Equal vectors are folded into one with a number of copies.
2. Vectors meet in cells: a vector's cell is given by the sides of a few random planes on which it lies. There
   are as many rounds of cells, with planes of their own, as it takes for two linked vectors to meet.
3. In a cell, all vectors are sorted along each of many random lines. Around each vector lies a window on
   each line, and the windows that another vector falls into are counted. Two linked vectors
   collide on a binomial number of lines, which gives the least count that a pair must reach.
4. Pairs that reach it are verified by their cosine in double precision. A pair is looked at in the first round
   only in which it shares a cell. A task returns the number of links of each vector and one link to its group, not the pairs.

A crowded cell is dealt into blocks, and tasks compare two blocks each. Of the pairs that are just similar
enough, one in a thousand is missed; closer ones are missed less often.
"""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.llm.components import connected_components
from railmart.llm.staging import staged

LINES = 32
#: Half a window in units of the distance between two vectors that are just similar enough.
WINDOW = 1.5
#: Share of pairs lost in step 2, and again in step 3.
MISSED = 0.0005
CELL_ROWS = 4000
BLOCK_ROWS = 4000
QUERIES = 128
#: Tasks that rows with equal vectors are dealt to.
SALTS = 32
_LINKS = "id long, n_links long, root long"


def least_collisions(lines: int = LINES) -> int:
    """The highest count that all but ``MISSED`` of the pairs reach that are just similar enough."""
    hit = erf(WINDOW / sqrt(2))
    below, least = (1 - hit) ** lines, 0
    while below <= MISSED:
        least += 1
        below += comb(lines, least) * hit**least * (1 - hit) ** (lines - least)
    return least


def cell_rounds(vectors: int, cosine: float) -> tuple[int, int]:
    """(planes of a cell, rounds): cells of about ``CELL_ROWS``, and enough rounds for linked vectors to meet."""
    planes = max(0, round(log2(max(vectors, 1) / CELL_ROWS)))
    together = (1 - acos(cosine) / pi) ** planes
    return planes, 1 if planes == 0 else ceil(log(MISSED) / log(1 - together))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths, scaled to length one in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def candidates(vectors: np.ndarray, radius: float):
    """For runs of queries (first query, counts): on how many lines each vector lies in each query's window."""
    along = vectors @ np.random.default_rng(1).standard_normal((vectors.shape[1], LINES))
    ranks, starts, widths = (np.empty((LINES, len(vectors)), dtype=np.uint16) for _ in range(3))
    for line, values in enumerate(along.T):
        order = np.argsort(values)
        ranks[line, order] = np.arange(len(values), dtype=np.uint16)
        starts[line] = np.searchsorted(values[order], values - WINDOW * radius)
        widths[line] = np.searchsorted(values[order], values + WINDOW * radius, side="right") - starts[line]
    for first in range(0, len(vectors), QUERIES):
        own = slice(first, first + QUERIES)
        counts = np.zeros((len(ranks[0, own]), len(vectors)), dtype=np.uint8)
        for line in range(LINES):
            # Ranks before the window wrap around to large numbers.
            counts += (ranks[line] - starts[line, own, None]) < widths[line, own, None]
        yield first, counts


def tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; every row points to the first row of its group."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _compare(cosine: float):
    radius, least = sqrt(2 - 2 * cosine), least_collisions()

    def links(key, rows):
        nth, low, high = (x.as_py() for x in key[1:4])
        rows = rows.combine_chunks()
        ids, copies, block = (rows[k].to_numpy() for k in ("id", "copies", "block"))
        cells = np.array(rows["cells"].to_pylist(), dtype=np.int64)[:, :nth]
        vectors = unit_vectors(rows["vector"].combine_chunks())
        many, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for first, counts in candidates(vectors, radius):
            a, b = np.nonzero(counts >= least)
            a += first
            wanted = (a < b) & ((low == high) | (block[a] != block[b]))
            a, b = a[wanted], b[wanted]
            new = ~(cells[a] == cells[b]).any(axis=1)
            a, b = a[new], b[new]
            near = np.concatenate([np.zeros(0, dtype=bool), *(
                np.einsum("ij,ij->i", vectors[a[k:k + 50_000]], vectors[b[k:k + 50_000]]) >= cosine for k in range(0, len(a), 50_000))])
            a, b = a[near], b[near]
            np.add.at(many, a, copies[b])
            np.add.at(many, b, copies[a])
            roots = tie(roots, a, b)
        linked = many > 0
        return pa.table({"id": ids[linked], "n_links": many[linked], "root": ids[roots[linked]]})

    return links


def _in_cells(distinct: DataFrame, planes: int, rounds: int) -> DataFrame:
    """``distinct`` with ``cells``: the number of each vector's cell in every round."""
    def place(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                sides = unit_vectors(part.column("vector")) @ np.random.default_rng(2).standard_normal((int(size), rounds * planes)) > 0
                cells = sides.reshape(len(sides), rounds, planes) @ (1 << np.arange(planes, dtype=np.int64))
                yield part.append_column("cells", pa.array(list(cells), pa.list_(pa.int64())))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(place, f"{kinds}, cells array<bigint>")


def find_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links, root): links of each vector found in each task, and a vector of its group there.

    ``distinct`` is a written table of id, copies, size and vector.
    """
    planes, rounds = cell_rounds(distinct.count(), cosine)
    placed = staged(_in_cells(distinct, planes, rounds), "vector-cells")
    met = placed.select("*", F.posexplode("cells").alias("nth", "cell"))
    cell = ["size", "nth", "cell"]
    crowded = met.groupBy(cell).count().where(F.col("count") > BLOCK_ROWS).select(*cell, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = met.join(crowded, cell, "left").withColumn("block", F.pmod(F.xxhash64("id", "nth"), blocks))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tile = [F.col("size"), F.col("nth"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("cell")]
    return (tiles.select(*tile, "id", "copies", "block", "vector", "cells")
            .groupBy("size", "nth", "low", "high", "cell").applyInArrow(_compare(cosine), _LINKS))


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding. n_links is the number of other vectors whose cosine with it is at
    least ``cosine``, component_id the smallest id that links lead to, and kept tells whether that is its own. A
    vector that is null, empty or zero, holds a null or non-finite number or has no id links with nothing, and
    vectors of different lengths don't link. Rows that share an id are one node with the links of
    all of them. An empty table gives an empty result.
    """
    sound = F.expr("vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                   "and exists(embedding, x -> x <> 0)")
    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("mark2")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn("sound", F.coalesce(sound, F.lit(False)))
    distinct = staged(rows.where("sound").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "copies", F.size("embedding").alias("size"), F.col("embedding").alias("vector"), *marks), "vectors")
    links = staged(find_links(distinct.select("id", "copies", "size", "vector"), cosine), "vector-links")
    found = (distinct.select("id", "copies", "mark", "mark2")
             .join(links.groupBy("id").agg(F.sum("n_links").alias("n")), "id", "left")
             .join(connected_components(links.select("id", "root")), "id", "left")
             .select("id", "copies", "mark", "mark2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    found = staged(found, "vector-groups")
    keys = rows.select("vec_id", F.when(F.col("sound"), F.col("vec_id")).alias("id"), *(F.when(F.col("sound"), m).alias(k) for m, k in
                       zip(marks, ("mark", "mark2"), strict=True)), F.pmod("vec_id", F.lit(SALTS)).cast("int").alias("salt"))
    single = found.where("copies = 1").select("id", F.struct("n_links", "component_id").alias("single"))
    copied = found.where("copies > 1").select("mark", "mark2", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
                                              F.struct("n_links", "component_id").alias("copied"))
    result = F.coalesce("copied", "single")
    return (keys.join(single, "id", "left").join(copied, ["mark", "mark2", "salt"], "left")
            .select("vec_id", F.coalesce(result["n_links"], F.lit(0)).alias("n_links"),
                    F.coalesce(result["component_id"], "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
