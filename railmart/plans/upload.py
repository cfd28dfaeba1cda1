"""Incremental, replay-safe ingest of newly landed report rows into stored tables.

One call takes the newly landed rows of any of the eight kinds and
  1. quarantines rejected rows,
  2. merges accepted rows into the stored keyed table: facts rewrite the touched month partitions;
     middleware and gateways append the new rows and are folded when read (``operators.change_tables``),
  3. recomputes the kind's daily mart for exactly the business dates the new rows touch,
  4. appends one audit row per new source file.
Merges compare stored arrival order with the new rows' (``operators.upsert.merge_ordered``),
so delivering a file twice, replaying a micro-batch or changing delivery order leaves the
same tables as one clean run. Each stage's new content is first written to a staging folder
and then swapped in, so a table is never overwritten while it is being read.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators import change_tables, marts
from railmart.operators.tables import (append_rows, overwrite_partitions, path_exists, read_stored, remove_own, subfolders,
                                       touch, write_new)
from railmart.operators.upsert import merge_ordered
from railmart.plans import estimates, ingest
from railmart.sources import sheets
from railmart.sources.report_files import landed_rows, read_report_cells

TABLE_NAMES = {"sales": "sales", "refund": "refund", "occupancy": "occupancy", "middleware": "middleware",
               "pg_xendit": "pg_xendit", "pg_finnet": "pg_finnet", "pg_doku_qr": "pg_doku_qr",
               "pg_doku_all": "pg_doku_all"}
MART_OF = {"sales": ("sales_mart", marts.sales_mart), "refund": ("refund_mart", marts.refund_mart),
           "occupancy": ("occupancy_mart", marts.occupancy_mart)}
FACT_KINDS = ("sales", "refund", "occupancy")
#: Kinds that are loaded at the same time.
KINDS_AT_ONCE = 4
# Marks of a staged table version: written to the end; swapped in by a later load. Readers of the rows skip them.
COMPLETE, APPLIED = "_complete", "_applied"
# Writers that append to one folder share its place for unfinished files, so loads take turns.
_APPENDING = threading.Lock()


def stored_table(spark: SparkSession, store: str, kind: ingest.Kind) -> DataFrame | None:
    """The stored table of ``kind`` with its order columns, or None before the first load."""
    path = f"{store}/{TABLE_NAMES[kind.name]}"
    if kind.partition_col is None:
        return change_tables.read_changed(spark, path, kind.keys, kind.columns, kind.update_cols)
    return read_stored(spark, path) if path_exists(spark, path) else None


def compact_tables(spark: SparkSession, store: str) -> list[str]:
    """Fold the appended changes of middleware and gateways into their tables; returns the kinds that had some."""
    return [kind.name for kind in ingest.KINDS if kind.partition_col is None and change_tables.compact(
        spark, f"{store}/{TABLE_NAMES[kind.name]}", kind.keys, kind.columns, kind.update_cols)]


def current_view(spark: SparkSession, store: str, kind: ingest.Kind) -> DataFrame:
    """The stored table of ``kind`` as users see it (order and bucket columns hidden)."""
    t = stored_table(spark, store, kind)
    if t is None:
        raise FileNotFoundError(f"{kind.name} table not loaded yet in {store}")
    return t.select(*kind.columns)


def _swap_in(spark: SparkSession, df: DataFrame, store: str, name: str, partition_col: str) -> None:
    """Replace the partitions of ``<store>/<name>`` present in ``df``, whose tasks hold few partitions each.

    ``df`` may read the table it replaces, so its rows are staged first; a table that does
    not exist yet cannot be read and is written directly.
    """
    if not path_exists(spark, f"{store}/{name}"):
        overwrite_partitions(df, f"{store}/{name}", partition_col)
        return
    staging = f"{store}/_swap/{name}/{uuid.uuid4().hex[:12]}"
    write_new(df, staging, partition_col)
    touch(spark, f"{staging}/{COMPLETE}")
    overwrite_partitions(read_stored(spark, staging), f"{store}/{name}", partition_col)
    # The mark goes first: a half-removed folder must not look complete.
    remove_own(spark, f"{staging}/{COMPLETE}")
    remove_own(spark, staging)


def finish_swaps(spark: SparkSession, store: str, kinds: Iterable[str] = FACT_KINDS) -> None:
    """Put in place what a stopped load of ``kinds`` had staged completely but perhaps not swapped in.

    Replacing a partition removes the old files before the new ones arrive, so a load stopped in between
    leaves its rows only in the staged folder. Other kinds may be in the middle of a load.
    """
    facts = [k for k in kinds if k in FACT_KINDS]
    layouts = {TABLE_NAMES[k]: ingest.KIND_BY_NAME[k].partition_col for k in facts}
    layouts |= {MART_OF[k][0]: "summary_month" for k in facts}
    for name, partition_col in layouts.items():
        for staging in subfolders(spark, f"{store}/_swap/{name}"):
            if path_exists(spark, f"{staging}/{COMPLETE}") and not path_exists(spark, f"{staging}/{APPLIED}"):
                overwrite_partitions(read_stored(spark, staging), f"{store}/{name}", partition_col)
                touch(spark, f"{staging}/{APPLIED}")


def merge_kind(spark: SparkSession, store: str, kind: ingest.Kind, accepted_rows: DataFrame) -> None:
    """Merge accepted rows into the stored table: months are rewritten, tables without months get a change set."""
    part = kind.partition_col
    if part is None:
        folded = merge_ordered(None, accepted_rows, kind.keys, kind.columns, kind.update_cols)
        change_tables.append_changes(folded, f"{store}/{TABLE_NAMES[kind.name]}", kind.keys)
        return
    # Months of the calendar: a short list, which prunes the scan.
    touched = dict(accepted_rows.groupBy(part).count().collect())
    most = max(touched.values(), default=0)
    target = stored_table(spark, store, kind)
    if target is not None:
        target = target.filter(F.col(part).isin(list(touched)))
        most += max((n for _, n in target.groupBy(part).count().collect()), default=0)
    merged = merge_ordered(target, accepted_rows, kind.keys, kind.columns, kind.update_cols, month_col=part, most=most)
    _swap_in(spark, merged, store, TABLE_NAMES[kind.name], part)
    estimates.add_sketches(accepted_rows, kind.keys, part, f"{store}/{TABLE_NAMES[kind.name]}_sketches")


def refresh_marts(spark: SparkSession, store: str, dates: DataFrame, kinds: Iterable[str] = FACT_KINDS) -> None:
    """Recompute the marts of ``kinds`` for exactly the dates in ``dates`` (column ``d``) from the stored facts.

    Rows of other dates are kept; only the months containing an affected date are rewritten.
    The distinct dates are written to staging once first: ``dates`` may be derived from a mart
    that this refresh replaces, and every mart must see the same dates.
    """
    staged = f"{store}/_staging/dates-{uuid.uuid4().hex[:12]}"
    dates.select(F.col("d").cast("date").alias("d")).filter(F.col("d").isNotNull()).distinct().write.parquet(staged)
    dates = spark.read.schema("d date").parquet(staged)
    months = [r[0] for r in dates.select(F.date_format("d", "yyyy-MM")).distinct().collect()]
    for kind_name in kinds:
        kind = ingest.KIND_BY_NAME[kind_name]
        facts = stored_table(spark, store, kind)
        if facts is None:
            continue
        mart_name, build = MART_OF[kind_name]
        date_col = kind.business_date
        affected = dates.select(F.col("d").alias(date_col)).distinct()
        touched = facts.filter(F.col(kind.partition_col).isin(months)).join(affected, date_col, "left_semi")
        fresh = marts.with_summary_month(build(touched.select(*kind.columns)))
        path = f"{store}/{mart_name}"
        if path_exists(spark, path):
            kept = (read_stored(spark, path).filter(F.col("summary_month").isin(months))
                    .join(dates.select(F.col("d").alias("summary_date")), "summary_date", "left_anti"))
            fresh = fresh.unionByName(kept)
        _swap_in(spark, fresh.hint("rebalance", "summary_month"), store, mart_name, "summary_month")


def ingest_new_rows(spark: SparkSession, store: str, landed: dict[str, DataFrame],
                    batch_id: str | None = None) -> DataFrame:
    """Ingest newly landed rows per kind (name -> landed DataFrame); returns the new audit rows."""
    marker = f"{store}/_committed/{batch_id}" if batch_id is not None else None
    if marker is not None and path_exists(spark, marker):
        return read_stored(spark, f"{store}/audit").filter(F.col("batch_id") == batch_id).drop("batch_id")
    finish_swaps(spark, store, landed)

    def load(name: str) -> tuple[DataFrame, DataFrame]:
        """Merge one kind and refresh its mart; returns its rejected rows and its audit rows."""
        kind, raw = ingest.KIND_BY_NAME[name], landed[name]
        rows = ingest.PREPARE[name](raw)
        staged = f"{store}/_staging/prepared-{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(staged)
        rows = spark.read.schema(rows.schema).parquet(staged)
        rejects = rows.filter(F.col("reject_reason").isNotNull()).select(
            F.lit(kind.table).alias("table_name"), "source_file", F.col("row_no").cast("int"),
            F.col("reject_reason").alias("reason")).dropDuplicates(["table_name", "source_file", "row_no"])
        merge_kind(spark, store, kind, ingest.accepted(rows))
        if name in FACT_KINDS:
            # The other marts don't depend on these rows.
            refresh_marts(spark, store, ingest.accepted(rows).select(F.to_date(kind.business_date).alias("d")), [name])
        return rejects, ingest.file_audit(kind, rows, raw)

    # Kinds have tables of their own, so several are loaded at once.
    with ThreadPoolExecutor(KINDS_AT_ONCE) as pool:
        quarantined, audits = (list(x) for x in zip(*pool.map(load, landed), strict=True))
    rejects = quarantined[0]
    for q in quarantined[1:]:
        rejects = rejects.unionByName(q)
    _append_new(spark, rejects, f"{store}/quarantine", ["table_name", "source_file", "row_no"])
    audit = audits[0]
    for a in audits[1:]:
        audit = audit.unionByName(a)
    audit = audit.withColumn("batch_id", F.lit(batch_id).cast("string"))
    _append_new(spark, audit, f"{store}/audit", ["source_file"])
    if marker is not None:
        spark.range(1).write.mode("overwrite").parquet(marker)
    return audit.drop("batch_id")


def ingest_uploaded_files(spark: SparkSession, upload_path: str, store: str,
                          batch_id: str | None = None) -> DataFrame:
    """Ingest every CSV and .xlsx report under ``upload_path`` into ``store``; returns the audit rows.

    Files are decoded once into a staged raw-cell table (decoding is the only Python step),
    each sheet's kind and header row are detected, and the sheets of every kind found are
    landed and ingested like any other landed rows. Sheets of no known kind are left out.
    """
    cells_path = f"{store}/_staging/cells-{uuid.uuid4().hex[:12]}"
    read_report_cells(spark, upload_path).write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    found = sheets.classify_sheets(cells.select("source_file", "sheet_name", "row_idx", "cells"))
    kinds = {r.sheet_type for r in found.select("sheet_type").distinct().collect()}
    landed = {k.name: landed_rows(cells, k.name, k.table) for k in ingest.KINDS if k.name in kinds}
    if not landed:
        raise ValueError(f"no sheet of a known report kind under {upload_path}")
    return ingest_new_rows(spark, store, landed, batch_id)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose key is not stored yet (keeps appends replay-safe)."""
    with _APPENDING:
        if path_exists(spark, path):
            rows = rows.join(read_stored(spark, path).select(*keys), keys, "left_anti")
        append_rows(rows, path)


def audit_table(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/audit").drop("batch_id")


def mart_table(spark: SparkSession, store: str, mart_name: str) -> DataFrame:
    return read_stored(spark, f"{store}/{mart_name}").drop("summary_month")

