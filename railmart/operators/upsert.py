"""Keyed merge of landed rows into a table, the way the loader's INSERT ... ON CONFLICT works.

A new key inserts the whole row; a key seen again overwrites only the listed columns, in
arrival order, and every other column keeps its first-loaded value. Spark form: one
``groupBy(keys)`` whose aggregates are ``min_by(struct(all columns), order)`` and
``max_by(struct(update columns), order)``. Both are ordinary aggregates, so duplicates of a
key are combined map-side before the shuffle and no key's rows are ever collected into
one task, however hot the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("file_time", "source_file", "row_no")
SHARE = "_share"
#: Rows of one month that are folded and written by one task.
ROWS_PER_SHARE = 250_000


def order_struct(order_cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])


def dealt(rows: DataFrame, month_col: str, keys: Sequence[str], most: int) -> DataFrame:
    """Deal rows by month and by shares of the keys (column ``SHARE``); ``most`` is the row count of the largest month.

    A key must have one month only. A fold by month, share and keys then needs no other shuffle, and its result can be
    written by month as it is, in one file for each share.
    """
    shares = -(-most // ROWS_PER_SHARE) or 1
    return rows.withColumn(SHARE, F.pmod(F.hash(*keys), F.lit(shares))).repartition(month_col, SHARE)


def fold_first_last(df: DataFrame, keys: Sequence[str], columns: Sequence[str], update_cols: Sequence[str],
                    order_cols: Sequence[str | Column] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: ``update_cols`` from the last row in ``order_cols``, the rest from the first.

    ``columns`` is the output column order (keys included). The order columns must never be
    NULL as a whole; exact repeats of a row are harmless because they carry the same values.
    """
    order = order_struct(order_cols)
    others = [c for c in columns if c not in keys]
    firsts = [c for c in others if c not in update_cols]
    aggs = []
    if firsts:
        aggs.append(F.min_by(F.struct(*firsts), order).alias("_first"))
    lasts = [c for c in others if c in update_cols]
    if lasts:
        aggs.append(F.max_by(F.struct(*lasts), order).alias("_last"))
    if not aggs:
        return df.select(*keys).distinct().select(*columns)
    folded = df.groupBy(*keys).agg(*aggs)
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.col(f"_last.{c}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return folded.select(*out)


def keep_latest(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                order_cols: Sequence[str | Column]) -> DataFrame:
    """One row per key: every column from the row that is last in ``order_cols``."""
    return fold_first_last(df, keys, columns, [c for c in columns if c not in keys], order_cols)


def keep_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
               order_cols: Sequence[str | Column]) -> DataFrame:
    """One row per key: every column from the row that is first in ``order_cols``."""
    return fold_first_last(df, keys, columns, [], order_cols)


FIRST_ORDER = "_first_order"
LAST_ORDER = "_last_order"


def merge_ordered(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  update_cols: Sequence[str], order_cols: Sequence[str] = ARRIVAL_ORDER, month_col: str | None = None,
                  most: int = 0) -> DataFrame:
    """Keyed merge that is independent of delivery order and of repeated deliveries.

    Stored rows carry the arrival order of the row that gave their first-loaded columns
    (``_first_order``) and of the row that gave their update columns (``_last_order``).
    Merging compares those with the arrival order of the new rows, so the stored table always
    equals one clean fold of every row ever delivered, in arrival order. With ``month_col`` and the
    row count of the largest month, the result is ready to be written by month (see ``dealt``).
    """
    o = order_struct(order_cols)
    upd = updates.select(*columns, o.alias(FIRST_ORDER), o.alias(LAST_ORDER))
    both = upd if target is None else target.select(*columns, FIRST_ORDER, LAST_ORDER).unionByName(upd)
    if month_col is not None:
        both, keys = dealt(both, month_col, keys, most), (month_col, SHARE, *keys)
    return fold_stored(both, keys, columns, update_cols)


def fold_stored(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """One row per key of rows that carry the order of their values, as ``merge_ordered`` returns them."""
    others = [c for c in columns if c not in keys]
    firsts = [c for c in others if c not in update_cols]
    lasts = [c for c in others if c in update_cols]
    aggs = [F.min(FIRST_ORDER).alias(FIRST_ORDER), F.max(LAST_ORDER).alias(LAST_ORDER)]
    if firsts:
        aggs.append(F.min_by(F.struct(*firsts), F.col(FIRST_ORDER)).alias("_first"))
    if lasts:
        aggs.append(F.max_by(F.struct(*lasts), F.col(LAST_ORDER)).alias("_last"))
    g = rows.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else F.col(f"_last.{c}" if c in update_cols else f"_first.{c}").alias(c)
           for c in columns]
    return g.select(*out, FIRST_ORDER, LAST_ORDER)
