"""Month-partitioned tables with a hash tree, so that two copies are compared without reading their rows.

A month's rows are dealt to ``LEAVES`` folders by key. Beside the rows stands a log with each folder's digest: its
number of rows and two sums of row hashes, which don't depend on the order of the rows. The digests of a month add up to
its own. Copies are compared by months first, then by the folders of months that differ, and only
those folders are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.tables import append_rows, overwrite_partitions, path_exists, read_stored, stored_layout, write_new

LEAVES = 64
_DIGEST = ("rows", "sum1", "sum2")


def with_leaf(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("leaf", F.pmod(F.xxhash64(*keys), F.lit(LEAVES)).cast("int"))


def _digests(df: DataFrame, month_col: str) -> DataFrame:
    """(month, leaf, rows, sum1, sum2) of rows with a leaf. Hashes skip nulls, so the places of nulls are hashed too."""
    columns = sorted(c for c in df.columns if c != "leaf")
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return df.groupBy(F.col(month_col).alias("month"), "leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(nulls, *columns).cast("decimal(38,0)")).alias("sum1"),
        F.sum(F.xxhash64(F.lit(1), nulls, *columns).cast("decimal(38,0)")).alias("sum2"))


def write_leaves(df: DataFrame, path: str, keys: Sequence[str], month_col: str) -> None:
    """Replace the folders of the table at ``path`` that the rows of ``df`` belong to; others stay.

    The digests of these folders are void while their rows change, so a stopped write only makes the next
    comparison read them again. ``df`` must not read what it replaces.
    """
    spark, rows = df.sparkSession, with_leaf(df, keys)
    staged = f"{path}/_staging/{uuid.uuid4().hex[:12]}"
    write_new(_digests(rows, month_col), staged)
    digests = read_stored(spark, staged)
    void = [F.lit(None).cast(digests.schema[c].dataType).alias(c) for c in _DIGEST]
    _log(digests.select("month", "leaf", *void), path)
    overwrite_partitions(rows, f"{path}/rows", [month_col, "leaf"], True)
    _log(digests, path)


def _log(digests: DataFrame, path: str) -> None:
    append_rows(digests.withColumn("logged", F.lit(_next(digests.sparkSession, path)).cast("long")), f"{path}/digests")


def _next(spark: SparkSession, path: str) -> int:
    """A number above all in the log."""
    if not path_exists(spark, f"{path}/digests"):
        return 1
    return (read_stored(spark, f"{path}/digests").agg(F.max("logged")).first()[0] or 0) + 1


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """The digest of every folder as logged last."""
    last = F.max_by(F.struct(*_DIGEST), "logged").alias("d")
    return read_stored(spark, f"{path}/digests").groupBy("month", "leaf").agg(last).select("month", "leaf", "d.*")


def differing_leaves(spark: SparkSession, path: str, other: str, months: Sequence[str] | None = None) -> list[tuple[str, int]]:
    """(month, leaf) of the folders whose digests differ between two tables, or are void in one.

    The list is bounded by the calendar and ``LEAVES``.
    """
    both = [stored_digests(spark, p) for p in (path, other)]
    if months is not None:
        both = [d.where(F.col("month").isin(list(months))) for d in both]

    def apart(level: list[str], *sides: DataFrame) -> DataFrame:
        a, b = (d.groupBy(level).agg(F.count_if(F.col("rows").isNull()).alias("void"), *[F.sum(c).alias(c) for c in _DIGEST])
                .select(*level, F.struct("void", *_DIGEST).alias(f"d{k}")) for k, d in enumerate(sides))
        same = F.col("d0").eqNullSafe(F.col("d1")) & (F.col("d0.void") == 0)
        return a.join(b, level, "full").where(~F.coalesce(same, F.lit(False))).select(*level)

    changed = [r[0] for r in apart(["month"], *both).collect()]
    return sorted(map(tuple, apart(["month", "leaf"], *(d.where(F.col("month").isin(changed)) for d in both)).collect()))


def read_leaves(spark: SparkSession, path: str, month_col: str, leaves: Sequence[tuple[str, int]]) -> DataFrame:
    """The rows of the given folders, without opening any other."""
    layout = stored_layout(spark, f"{path}/rows")
    folders = [f for f in (f"{path}/rows/{month_col}={m}/leaf={k}" for m, k in leaves) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], layout).drop("leaf")
    return spark.read.schema(layout).option("basePath", f"{path}/rows").parquet(*folders).drop("leaf")
