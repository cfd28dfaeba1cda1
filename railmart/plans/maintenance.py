"""Table lifecycle: single-month reload, sync of a copy, archiving old months, schema evolution and
the schema contract check.

Folders are never deleted by these jobs; dropping months from the live table writes a new version
without them, and ``plans.releases`` makes the live name read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.hashed_tables import differing_leaves, read_leaves, write_leaves
from railmart.operators.tables import overwrite_partitions, path_exists, read_stored, write_new
from railmart.plans.backfill import apply_delta, delta_actions
from railmart.schemas import DECLARED_LANDING_SCHEMAS, declared_columns
from railmart.sources.landing import table_path


def reload_month(spark: SparkSession, live_path: str, month_rows: DataFrame, month_col: str, month: str) -> None:
    """Replace partition ``month`` of the table at ``live_path`` with ``month_rows``; others untouched."""
    rows = month_rows.filter(F.col(month_col) == month)
    overwrite_partitions(rows, live_path, month_col, True)


def sync_month(spark: SparkSession, source_path: str, copy_path: str, keys: tuple[str, ...], month_col: str,
               month: str, actions_path: str) -> DataFrame:
    """Bring month ``month`` of a copy up to the source; returns the applied actions.

    Both tables are written by ``operators.hashed_tables``. Only key ranges whose digests differ are read. The
    actions (insert missing keys, update rows that differ) are written first, then those ranges of the copy are rebuilt
    from staging: source rows win, keys only in the copy stay. Afterwards the ranges must hold all the
    source's rows, else the sync fails.
    """
    leaves = differing_leaves(spark, source_path, copy_path, [month])
    source, copy = (read_leaves(spark, p, month_col, leaves) for p in (source_path, copy_path))
    write_new(delta_actions(source, copy, keys, month_col, month), actions_path)
    staging = f"{actions_path}_rows"
    write_new(apply_delta(source, copy, keys, month_col, month), staging)
    write_leaves(read_stored(spark, staging), copy_path, keys, month_col)
    synced = read_leaves(spark, copy_path, month_col, leaves)
    if not source.exceptAll(synced.select(*source.columns)).isEmpty():
        raise RuntimeError(f"sync of month {month} failed: source rows missing from the copy")
    return read_stored(spark, actions_path)


def archive_months(spark: SparkSession, live_path: str, archive_path: str, new_live_path: str, month_col: str,
                   amount_col: str, cutoff: str) -> DataFrame:
    """Copy months before ``cutoff`` to the archive, verify counts per month, write the remaining
    months as a new live version; returns per archived month the rows moved and their amount."""
    live = read_stored(spark, live_path)
    old = live.filter(F.col(month_col) < cutoff)
    write_new(old, archive_path, month_col)
    archived = read_stored(spark, archive_path)
    src = old.groupBy(month_col).agg(F.count(F.lit(1)).alias("live_rows"))
    dst = archived.groupBy(month_col).agg(F.count(F.lit(1)).alias("archived_rows"),
                                          F.sum(amount_col).cast("decimal(22,2)").alias("archived_net"))
    check = src.join(dst, month_col, "full")
    bad = check.filter(~F.col("live_rows").eqNullSafe(F.col("archived_rows"))).limit(1).count()
    if bad:
        raise RuntimeError("archive verification failed: row counts per month differ")
    write_new(live.filter(F.col(month_col) >= cutoff), new_live_path, month_col)
    return dst.select(F.col(month_col).alias(month_col), "archived_rows", "archived_net")


def read_evolving(spark: SparkSession, path: str, defaults: dict[str, object]) -> DataFrame:
    """Read files written before and after columns were added; fill the added columns' defaults."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    for c, v in defaults.items():
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return df


def schema_differences(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Every difference between the declared and the actual landed layouts."""
    rows = []
    for table in tables or list(DECLARED_LANDING_SCHEMAS):
        declared = declared_columns(table)
        path = table_path(folder, table)
        if not path_exists(spark, path):
            rows.append((table, "", "missing_table", None, None))
            continue
        actual = {f.name.lower(): f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
        wanted = {n.lower(): t for n, t in declared}
        for name, dtype in declared:
            got = actual.get(name.lower())
            if got is None:
                rows.append((table, name, "missing_column", dtype, None))
            elif got != dtype:
                rows.append((table, name, "type_mismatch", dtype, got))
        for name, got in actual.items():
            if name not in wanted:
                rows.append((table, name, "unexpected_column", None, got))
    schema = "table_name string, column_name string, problem string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)
