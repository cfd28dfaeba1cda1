"""Helpers the operators share: tables written once, and filters on a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.session import run_folder

# Bits of the bitmap that screens rows before a join; 64 of them make one broadcast row.
BITMAP_BITS = 1 << 24


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared storage folder and read it back.

    This cuts the lineage, so work before it is not repeated when an executor is lost.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap_of(hashes: DataFrame) -> DataFrame:
    """Fold a one-column table of 64-bit hashes into rows (slot, bits).

    However many hashes there are, the result has at most ``BITMAP_BITS / 64`` rows (4 MB).
    """
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(BITMAP_BITS))
    return (hashes.select((bit / 64).cast("long").alias("slot"), (bit % 64).cast("int").alias("bit"))
            .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def screen(df: DataFrame, hash_column, bitmap: DataFrame) -> DataFrame:
    """(row, listed) for each row of ``df``; listed is false only if its hash is surely not in the bitmap.

    The bitmap's size is bounded by construction, so it is broadcast and ``df`` is not shuffled. Rows are
    wrapped in a struct, so their column names can't clash with those used here.
    """
    bit = F.pmod(hash_column, F.lit(BITMAP_BITS))
    marked = df.select(F.struct("*").alias("row"), (bit / 64).cast("long").alias("slot"), (bit % 64).cast("int").alias("bit"))
    return (marked.join(F.broadcast(bitmap), "slot", "left")
            .select("row", F.expr("coalesce(getbit(bits, bit) = 1, false)").alias("listed")))


def only_listed(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``df`` joined with the row of ``ids`` that has their key; other rows are never shuffled.

    ``ids`` is read twice, so pass a staged table. Its other columns are appended.
    """
    bitmap = bitmap_of(ids.select(F.xxhash64(key)))
    return screen(df, F.xxhash64(key), bitmap).where("listed").select("row.*").join(ids, key)


def without_listed(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose key is not in ``ids``; rows without a key stay. Pass a staged ``ids``."""
    bitmap = bitmap_of(ids.select(F.xxhash64(key)))
    marked = screen(df, F.xxhash64(key), bitmap)
    maybe = marked.where("listed").select("row.*")
    return marked.where("not listed").select("row.*").union(
        maybe.join(ids.select(key), key, "left_anti").select(*df.columns))
