"""Which filter of a chain removes what, in every order in which the filters could run.

1. Each document gets a set of failed filters. Documents are counted by part and set, so a chain of n
   filters needs at most 2**n counts for a part, however many documents it has.
2. These counts give the number of documents that each coalition of filters removes together.
3. A filter's removals at a step are the difference between two coalitions. Its Shapley value, the mean
   over all orders, solves a least squares problem over all coalitions: Shapley kernel weights,
   constrained to add up to all removals. It is solved in rationals, so values are exact.

A null text counts as empty, a null part as ''. Without documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination in rationals."""
    n = len(matrix)
    rows = [row + [Fraction(i == j) for j in range(n)] for i, row in enumerate(matrix)]
    for i in range(n):
        pivot = next(k for k in range(i, n) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[n:] for row in rows]


def _kernel(n: int, size: int) -> Fraction:
    return Fraction(n - 1, comb(n, size) * size * (n - size))


@cache
def _normal_inverse(n: int) -> list[list[Fraction]]:
    """Inverse of the normal equations of n filters, bordered by the constraint on their sum."""
    normal = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    for coalition in range(1, 2**n - 1):
        inside = [i for i in range(n) if coalition >> i & 1]
        for i in inside:
            for j in inside:
                normal[i][j] += _kernel(n, len(inside))
    for i in range(n):
        normal[i][n] = normal[n][i] = Fraction(1)
    return _inverse(normal)


def shapley(removed: Sequence[int]) -> list[Fraction]:
    """Shapley value of each filter, given what every coalition of them removes; bit i stands for filter i."""
    n = len(removed).bit_length() - 1
    if n == 1:
        return [Fraction(removed[1])]
    right = [sum((_kernel(n, s.bit_count()) * removed[s] for s in range(1, 2**n - 1) if s >> i & 1), Fraction(0)) for i in range(n)]
    right.append(Fraction(removed[-1]))
    return [sum((x * y for x, y in zip(row, right, strict=True)), Fraction(0)) for row in _normal_inverse(n)[:n]]


def removals(counts: dict[int, int], filters: int) -> list[int]:
    """For every coalition, the number of documents that fail one of its filters; ``counts`` is by failed set."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(2**filters)]


def orders(names: str, sets: list[dict]) -> Iterator[tuple]:
    """A row for each step of each order of ``names``, from the documents counted by their set of failures."""
    n = len(names)
    documents, good, toxic = (removals({s["failed"]: s[kind] for s in sets}, n) for kind in ("documents", "good", "toxic"))
    total, everything = sum(s["documents"] for s in sets), 2**n - 1
    values = [int(x * factorial(n)) for x in shapley(documents)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = documents[after] - documents[before]
            yield ("".join(names[k] for k in order), step, total - documents[after], removed, documents[1 << i] - removed,
                   documents[everything] - documents[everything ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], values[i])
            before = after


def audit(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has part, failed (bit i is set if the filter names[i] fails), documents, good and toxic
    (counts); rows with equal part and set are added up. kept and removed are documents after and at the
    step, redundant those that fail the step's filter but went earlier, unique_fails those that fail
    no other. shapley is what the filter removes, summed over all orders.
    """
    sums = failures.groupBy("part", "failed").agg(*(F.sum(k).cast("long").alias(k) for k in ("documents", "good", "toxic")))
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))

    def steps(batches):
        for batch in batches:
            for row in batch.to_pylist():
                columns = zip(*((row["part"], *step) for step in orders(names, row["sets"])), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.string() if k < 2 else pa.int32() if k == 2 else pa.int64()) for k, x in enumerate(columns)],
                    [x.split()[0] for x in _STEPS.split(", ")])

    return parts.mapInArrow(steps, _STEPS)


def text_failures(text: Column) -> list[Column]:
    """Four rules of a text: too few words, too many repeated words, too many capitals, markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their source) and failed rules: those of ``text_failures``, then copies.

    A copy has the text of a document with a smaller id; a missing id counts as the largest. Rows that share
    text and id aren't copies of each other. Of several labels of one document the largest counts.
    """
    text = F.coalesce("text", F.lit(""))
    rules = sum((rule.cast("int") * 2**i for i, rule in enumerate(text_failures(F.col("text")))), F.lit(0))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
            .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), rules.alias("failed")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(k) == 1).cast("int")), F.lit(0)).alias(k) for k in ("quality", "toxic")))
    group = ["digest", "part", "failed", "quality", "toxic"]
    # A text that fills much of the table is combined by id, then by part, before its copies meet.
    by_id = (rows.join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"])
             .groupBy(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), *group).agg(F.count("*").alias("n")))
    by_part = by_id.groupBy(group).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    kinds = by_part.withColumn("own", F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.col("own").alias("n")),
                              F.struct(F.lit(2**4).alias("copy"), (F.col("n") - F.col("own")).alias("n"))))
    return (kinds.select("part", "failed", "quality", "toxic", split.alias("x")).where("x.n > 0")
            .select("part", (F.col("failed") + F.col("x.copy")).alias("failed"), F.col("x.n").alias("documents"),
                    (F.col("x.n") * F.col("quality")).alias("good"), (F.col("x.n") * F.col("toxic")).alias("toxic")))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters on the ``documents`` table: the rules of ``text_failures`` as A to D, copies as E."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit(count_failures(docs, labels), "ABCDE")
