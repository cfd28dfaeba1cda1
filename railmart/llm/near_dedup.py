"""Near duplicates by BagMinHash signatures, banding and exact multiset overlap.

A document is the multiset of its five-word shingles; two documents are near duplicates if the
weighted Jaccard similarity of their multisets is at least ``SIMILARITY``.

1. Signatures. Each shingle with count w owns Poisson processes over the weight range 0..w, which
   is discretised in whole counts and grouped in ranges that double in length. A signature slot
   keeps the earliest point that falls in it, so two signatures agree in a slot with a probability
   equal to the weighted Jaccard similarity. Points are made in order of time and only until all
   slots are filled. Documents with equal multisets are collapsed to one before anything else.
2. Banding. Each document is compared with one centre in each of its band buckets. Pairs whose
   signatures are far apart are dropped, the rest give candidate groups. Members of a bucket that are
   in different groups after that are compared with each other, so no pair depends on the centre.
3. Overlap. The texts of each candidate group meet in blocks of bounded size, and the exact
   similarity links them. By the triangle inequality most comparisons can be left out without
   losing a link. In a larger group a few members of each class meet first, which joins most of its
   classes cheaply. Where several classes are left, each member outside the largest one then meets
   all members of the group, so the classes don't depend on the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.llm.components import connected_components
from railmart.llm.staging import only_listed, staged, without_listed
from railmart.llm.words import mix, shingles, text_slices, word_hashes

SIMILARITY = 0.8
SLOTS = 64
BANDS = 16
# Signatures of documents at similarity 0.6 agree in fewer slots than this once in 2,000 pairs.
LEAST_AGREEING = 26
# Documents and words of one candidate group that are compared in one task.
BLOCK_DOCUMENTS = 1_000
BLOCK_WORDS = 4_000_000
# Members of a class that stand for it when the blocks of a large group first meet.
ENVOYS = 8


def _bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle hash, count), sorted by row and hash."""
    rows, hashes = shingles(column)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])][:len(rows)])
    return rows[first], hashes[first], np.diff(first, append=len(rows))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures, one line of ``SLOTS`` 32-bit values per text; zeros for a text without words."""
    weight = np.bincount(rows, weights=counts, minlength=texts)
    # Weight ranges [0,1), [1,2), [2,4), [4,8), ... up to the count; the last one may be cut by it.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else np.zeros(0, np.int64)
    item = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(low, 1)
    seed = mix(hashes[item] + level.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    best = np.full(texts * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    end = np.log(SLOTS) + 4.0
    todo = weight > 0
    while todo.any():
        until = np.where(todo, end * SLOTS / np.maximum(weight, 1), 0.0)
        best.reshape(texts, SLOTS)[todo] = np.iinfo(np.uint64).max
        live = np.flatnonzero(todo[rows[item]])
        time = np.zeros(len(live))
        salt = np.zeros(1, dtype=np.uint64)
        while len(live):
            salt = mix(salt)
            point = mix(seed[live] + salt)
            time = time - np.log(_unit(point)) / length[live]
            row = rows[item[live]]
            on = time < until[row]
            live, time, row, point = live[on], time[on], row[on], mix(point[on])
            at = low[live] + ((point >> np.uint64(40)).astype(np.int64) & (length[live] - 1))
            real = at < counts[item[live]]
            when = (time[real] / until[row[real]] * 2.0 ** 32).astype(np.uint64) << np.uint64(32)
            slot = row[real] * SLOTS + (point[real] % np.uint64(SLOTS)).astype(np.int64)
            np.minimum.at(best, slot, when | (mix(point[real]) >> np.uint64(32)))
        todo &= (best.reshape(texts, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)
        end *= 2
    found = (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, SLOTS)
    found[weight == 0] = 0
    return found


def _sketch(batches):
    """doc_id, text -> doc_id, words, bag (fingerprint of the multiset), signature, bands."""
    for batch in batches:
        for first, end in text_slices(batch.column(1)):
            ids, column = batch.column(0)[first:end], batch.column(1)[first:end]
            n = end - first
            rows, hashes, counts = _bags(column)
            marks = signatures(rows, hashes, counts, n)
            weighed = mix(hashes + mix(counts.astype(np.uint64)))
            bag = np.zeros((n, 2), dtype=np.uint64)
            np.add.at(bag[:, 0], rows, weighed)
            np.add.at(bag[:, 1], rows, mix(weighed))
            words = np.bincount(word_hashes(column)[0], minlength=n)
            keys = np.zeros((n, BANDS), dtype=np.uint64)
            for k in range(SLOTS // BANDS):
                keys = mix(keys + marks[:, k * BANDS:(k + 1) * BANDS])
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "words": pa.array(words, pa.int64()),
                "bag": pa.array([x.tobytes() if w else None for x, w in zip(bag, words, strict=True)], pa.binary()),
                "signature": pa.array([x.tobytes() for x in marks], pa.binary()),
                "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))})


def _agreeing(batches):
    """Keep the pairs whose signatures agree in enough slots."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint32).reshape(-1, SLOTS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= LEAST_AGREEING))


def _blocks_of(rows: pa.Table) -> np.ndarray:
    """First row of each block of sorted rows, and their number."""
    root, block = (rows.column(k).to_numpy() for k in ("root", "block"))
    return np.r_[0, 1 + np.flatnonzero((np.diff(root) != 0) | (np.diff(block) != 0)), len(rows)]


def _whole_blocks(batches):
    """Batches of sorted rows as tables that end with a block, since a block may go on in the next batch."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        last = _blocks_of(held)[-2] if len(held) else 0
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and len(held):
        yield held


def _meet(batches):
    """Sorted rows (root, block, class_id, signature) -> pairs of classes with members that agree in enough slots."""
    for rows in _whole_blocks(batches):
        marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, SLOTS)
        classes, edges = rows.column("class_id").to_numpy(), _blocks_of(rows)
        found = set()
        for first, end in zip(edges, edges[1:]):
            for k in range(first, end - 1):
                others = k + 1 + np.flatnonzero(classes[k + 1:end] != classes[k])
                near = others[(marks[others] == marks[k]).sum(axis=1) >= LEAST_AGREEING]
                found.update((classes[k], other) for other in np.unique(classes[near]))
        yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["doc_id", "centre"])


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """(id, root) of documents that may have a near duplicate, from their signatures."""
    banded = sketches.select("doc_id", F.posexplode("bands").alias("band", "key"))
    # Another order in each band, so that a document meets different centres.
    rank = F.struct(F.xxhash64("doc_id", "band").alias("at"), F.col("doc_id").alias("centre"))
    centres = banded.groupBy("band", "key").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = (banded.join(centres, ["band", "key"]).select("doc_id", F.col("first.centre").alias("centre"))
             .where("doc_id != centre").distinct())
    left = sketches.select("doc_id", F.col("signature").alias("left"))
    right = sketches.select(F.col("doc_id").alias("centre"), F.col("signature").alias("right"))
    close = (pairs.join(left, "doc_id").join(right, "centre").select("doc_id", "centre", "left", "right")
             .mapInArrow(_agreeing, "doc_id long, centre long"))
    close = staged(close, "close-to-centres")
    groups = connected_components(close).select(F.col("id").alias("doc_id"), F.col("root").alias("class_id"))
    # Both members of a bucket of two have met, as one of them is the centre.
    shared = (banded.join(centres.where("n > 2"), ["band", "key"]).select(F.xxhash64("band", "key").alias("root"), "doc_id")
              .join(groups, "doc_id", "left")
              .select("root", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.lit(0).alias("words")))
    apart = _across(staged(shared, "shared-buckets")).join(sketches.select("doc_id", "signature"), "doc_id")
    met = (apart.select("root", "block", "class_id", "signature").repartition("root", "block").sortWithinPartitions("root", "block")
           .mapInArrow(_meet, "doc_id long, centre long"))
    return connected_components(close.union(met))


def overlap(bag: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted Jaccard similarity of one multiset (sorted hashes, counts) with each of the others."""
    hashes, counts = bag
    edges = np.cumsum([0, *(len(h) for h, _ in others)])
    all_hashes, all_counts = (np.concatenate([x[k] for x in others]) for k in (0, 1))
    at = np.minimum(np.searchsorted(hashes, all_hashes), len(hashes) - 1)
    common = np.where(hashes[at] == all_hashes, np.minimum(counts[at], all_counts), 0)
    shared = np.add.reduceat(common, edges[:-1])
    return shared / (counts.sum() + np.add.reduceat(all_counts, edges[:-1]) - shared)


def classes_within(bags: list[tuple[np.ndarray, np.ndarray]], known: np.ndarray) -> np.ndarray:
    """Class number of each multiset: components of the links at ``SIMILARITY``, or of equal ``known``.

    Each reached multiset is compared with those not yet reached, except where the distances to the
    first of its class prove that the pair is too far apart (1 - similarity is a metric).
    """
    far = 1 - SIMILARITY + 1e-9
    classes = np.full(len(bags), -1)
    for seed in range(len(bags)):
        if classes[seed] >= 0:
            continue
        left = np.flatnonzero(classes < 0)
        away = np.full(len(bags), np.inf)
        away[left] = 1 - overlap(bags[seed], [bags[k] for k in left])
        classes[seed] = seed
        queue = [seed]
        while queue:
            now = queue.pop()
            left = left[classes[left] < 0]
            linked = left[known[left] == known[now]]
            near = left[(away[left] <= far + away[now]) & (known[left] != known[now])]
            if len(near):
                gap = away[near] if now == seed else 1 - overlap(bags[now], [bags[k] for k in near])
                linked = np.concatenate([linked, near[gap <= far]])
            classes[linked] = seed
            queue.extend(linked.tolist())
    return classes


def _link(batches):
    """Sorted rows (root, block, doc_id, class_id, many, text) -> doc_id, class_id, joined class, envoy text."""

    def solve(rows: pa.Table):
        rows = rows.combine_chunks()
        text = rows.column("text").combine_chunks()
        at, hashes, counts = [], [], []
        for first, end in text_slices(text):
            r, h, c = _bags(text[first:end])
            at.append(r + first), hashes.append(h), counts.append(c)
        at, hashes, counts = (np.concatenate(x) for x in (at, hashes, counts))
        edges = np.searchsorted(at, np.arange(len(text) + 1))
        ids, known = (rows.column(k).to_numpy() for k in ("doc_id", "class_id"))
        groups = _blocks_of(rows)
        joined, envoy = known.copy(), np.zeros(len(ids), dtype=bool)
        many = rows.column("many").to_numpy(zero_copy_only=False)
        for first, end in zip(groups, groups[1:]):
            bags = [(hashes[edges[k]:edges[k + 1]], counts[edges[k]:edges[k + 1]]) for k in range(first, end)]
            classes = classes_within(bags, known[first:end])
            for one in np.unique(classes):
                members = first + np.flatnonzero(classes == one)
                joined[members] = known[members].min()
                envoy[members[:ENVOYS]] = many[first]
        return pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id").combine_chunks(), "was": pa.array(known), "class_id": pa.array(joined),
            "root": rows.column("root").combine_chunks(), "text": pc.if_else(pa.array(envoy), text, None)})

    yield from map(solve, _whole_blocks(batches))


def _blocks(members: DataFrame, most: float | None = None) -> DataFrame:
    """Deal the members of each candidate group into blocks of bounded size: adds ``parts`` and ``block``."""
    sizes = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / (most or BLOCK_DOCUMENTS)), F.ceil(F.sum("words") / BLOCK_WORDS), F.lit(1)).alias("parts"))
    return members.join(sizes, "root").select(
        *members.columns, "parts", F.pmod(F.xxhash64("doc_id"), "parts").alias("block"))


def _block_pairs(envoys: DataFrame) -> DataFrame:
    """Deal envoys so that any two of a group share a block: one block for each pair of parts."""
    sized = envoys.select("root", "doc_id", "class_id", "text", F.length("text").alias("words"))
    other = _blocks(sized).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    return other.where("parts = 1 or other != block").select(
        "root", (F.least("block", "other") * F.col("parts") + F.greatest("block", "other")).alias("block"),
        "doc_id", "class_id", F.lit(False).alias("many"), "text")


def _across(members: DataFrame) -> DataFrame:
    """Deal groups of several classes so that any two members of different classes share a block.

    ``members`` are (root, doc_id, class_id, words). All members of a group are dealt into its rows of
    blocks, those outside its largest class into the columns as well.
    """
    sizes = members.groupBy("root", "class_id").count()
    largest = (sizes.groupBy("root").agg(F.max(F.struct("count", "class_id")).alias("top"), F.count("*").alias("classes"))
               .where("classes > 1").select("root", F.col("top.class_id").alias("largest")))
    # Two parts meet in a block, so each has half of its room.
    halves = members.join(largest, "root").withColumn("words", F.col("words") * 2)
    rows = _blocks(halves, BLOCK_DOCUMENTS / 2).withColumnsRenamed({"parts": "height", "block": "row"})
    others = _blocks(rows.where("class_id != largest"), BLOCK_DOCUMENTS / 2).withColumnsRenamed({"parts": "width", "block": "column"})
    width = others.select("root", "width").distinct()
    along = rows.join(width, "root").withColumn("column", F.explode(F.expr("sequence(0L, width - 1)")))
    down = others.withColumn("at", F.explode(F.expr("sequence(0L, height - 1)"))).where("at != row").withColumn("row", F.col("at"))
    dealt = ["root", (F.col("row") * F.col("width") + F.col("column")).alias("block"), "doc_id", "class_id", F.lit(False).alias("many")]
    return along.select(dealt).union(down.select(dealt))


def _compare(members: DataFrame) -> DataFrame:
    """Members with texts -> their classes, after comparing within each block."""
    return (members.select("root", "block", "doc_id", "class_id", "many", "text")
            .repartition("root", "block").sortWithinPartitions("root", "block", "doc_id")
            .mapInArrow(_link, "doc_id long, was long, class_id long, root long, text string"))


def _joined(classes: DataFrame, compared: DataFrame) -> DataFrame:
    """``classes`` (doc_id, class_id, root) after joining those that a comparison has found linked."""
    met = connected_components(compared.select("was", "class_id")).select(F.col("id").alias("class_id"), F.col("root").alias("met"))
    return classes.join(met, "class_id", "left").select("doc_id", F.coalesce("met", "class_id").alias("class_id"), "root")


def near_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (smallest id of its class) and class_size.

    Every document is in one class; one without near duplicates is alone. Equal texts share a class,
    and a text without any word is alone. Rows without an id are left out; repeated ids count once.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    sketches = staged(rows.mapInArrow(
        _sketch, "doc_id long, words long, bag binary, signature binary, bands array<long>"), "sketches")
    same = sketches.where("bag is not null").groupBy("bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = staged(sketches.select("doc_id", "bag").join(same.where("n > 1"), "bag").select("doc_id", "first"), "equal-bags")
    single = (sketches.where("bag is not null").select("doc_id", "words", "signature", "bands")
              .join(copies.where("doc_id != first").select("doc_id"), "doc_id", "left_anti"))
    groups = candidate_groups(single)
    members = groups.select(F.col("id").alias("doc_id"), "root").join(sketches.select("doc_id", "words"), "doc_id")
    members = staged(_blocks(members.withColumn("class_id", F.col("doc_id"))), "candidates")
    linked = staged(_compare(only_listed(rows, members).withColumn("many", F.expr("parts > 1"))), "classes")
    classes = linked.select("doc_id", "class_id", "root")
    envoys = linked.where("text is not null")
    if not envoys.isEmpty():
        classes = staged(_joined(classes, _compare(_block_pairs(envoys))), "classes")
        large = classes.join(members.where("parts > 1").select("doc_id", "words"), "doc_id")
        apart = staged(_across(large), "classes-apart")
        if not apart.isEmpty():
            classes = _joined(classes, _compare(only_listed(rows, apart)))
    firsts = rows.select("doc_id").distinct().join(copies.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("first"))
    named = firsts.join(classes.select(F.col("doc_id").alias("first"), "class_id"), "first", "left").select(
        "doc_id", F.coalesce("class_id", "first").alias("class_id"))
    named = staged(named, "near-classes")
    return named.join(named.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id").select(
        "doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, left of each class; columns stay as they are."""
    dropped = staged(near_classes(docs).where("doc_id != class_id").select("doc_id"), "near-copies")
    return without_listed(docs, dropped)


def document_near_copies(spark, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_classes(spark.read.parquet(f"{folder}/documents.parquet"))
