"""Historical backfill of the fact tables from staging exports, and the copy-maintenance jobs.

Staging rows are taken as given (no trimming); rows without a key or with a date outside
the provisioned months are skipped. Each backfill is a keyed fold, so processing the
staging month by month or in one pass yields the same table; a job may be limited to a
list of months, and only those partitions are rewritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.functions.parse import parse_compact_date, parse_slash_timestamp
from railmart.operators.marts import with_summary_month
from railmart.operators.tables import keep_layout, overwrite_partitions, path_exists, read_stored, replace_partition, touch
from railmart.operators.upsert import ARRIVAL_ORDER, SHARE, dealt, fold_first_last, keep_first, keep_latest
from railmart.plans.ingest import (OCCUPANCY, PARTITION_FIRST_DAY, PARTITION_LAST_DAY, REFUND, SALES,
                                   normalise_rate)


#: Months that a backfill writes at the same time.
MONTHS_AT_ONCE = 4


def _in_partitions(d: Column) -> Column:
    return d.between(F.lit(PARTITION_FIRST_DAY).cast("date"), F.lit(PARTITION_LAST_DAY).cast("date"))


def staged_sales(raw: DataFrame) -> DataFrame:
    """Sales staging rows with a key and a provisioned purchase date; defaults for NULL prices and rates."""
    keep = raw.filter(F.col("order_no").isNotNull() & F.col("ticket_no").isNotNull()
                      & _in_partitions(F.col("purchase_date")))
    cols = []
    for c in SALES.columns:
        if c == "purchase_month":
            cols.append(F.date_format("purchase_date", "yyyy-MM").alias(c))
        elif c in ("original_ticket_price", "before_tax_price", "after_tax_price"):
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")).alias(c))
        elif c == "tax_rate":
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(6,4)")).alias(c))
        elif c == "discount_rate":
            cols.append(F.coalesce(F.col(c), F.lit(1).cast("decimal(6,4)")).alias(c))
        else:
            cols.append(F.col(c))
    return keep.select(*cols, "file_time", "row_no")


def newest_sequence_order() -> list[Column]:
    """Highest seq_no wins, NULL seq_no last; equal seq_no: latest in arrival order."""
    return [F.col("seq_no").isNotNull(), F.col("seq_no"), *[F.col(c) for c in ARRIVAL_ORDER]]


def fold_staged_sales(staged: DataFrame) -> DataFrame:
    """Per ticket key the staged row with the newest sequence supplies every column."""
    return keep_latest(staged, SALES.keys, SALES.columns, newest_sequence_order())


def backfill_sales(raw: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Backfilled sales table: per ticket key the row with the newest sequence supplies every column."""
    staged = staged_sales(raw)
    if months is not None:
        staged = staged.filter(F.col("purchase_month").isin(months))
    return fold_staged_sales(staged)


def latest_seq_per_ticket(raw: DataFrame) -> DataFrame:
    """One row per ticket key: the newest-sequence row's seq_no, source_file, row_no and the key's copies."""
    rows = raw.filter(F.col("order_no").isNotNull() & F.col("ticket_no").isNotNull()
                      & F.col("purchase_date").isNotNull())
    g = rows.groupBy(*SALES.keys).agg(
        F.max_by(F.struct("seq_no", "source_file", "row_no"), F.struct(*newest_sequence_order())).alias("w"),
        F.count(F.lit(1)).alias("copies"))
    return g.select(*SALES.keys, "w.seq_no", "w.source_file", "w.row_no", "copies")


def insert_if_absent_sales(raw: DataFrame) -> DataFrame:
    """Slice-by-slice insert-only copy: each key keeps its first row in arrival order.

    Slices (before 2024, then half-years, then from 2026) partition the purchase dates and a
    key carries its purchase date, so every key lives in exactly one slice and the slice
    loop reduces to one keep-first fold.
    """
    return keep_first(staged_sales(raw), SALES.keys, SALES.columns, list(ARRIVAL_ORDER))


# Date slices of the insert-only copy: [start, end) by purchase_date.
INSERT_SLICES = [(None, "2024-01-01"), ("2024-01-01", "2024-07-01"), ("2024-07-01", "2025-01-01"),
                 ("2025-01-01", "2025-07-01"), ("2025-07-01", "2026-01-01"), ("2026-01-01", None)]


def staged_refunds(raw: DataFrame) -> DataFrame:
    """Refund staging with strict 'YYYYMMDD' dates and 'YYYY/MM/DD HH:MM:SS' times; NULL money as 0."""
    cols = []
    for c in REFUND.columns:
        if c in ("refund_date", "departure_date", "purchase_date"):
            cols.append(parse_compact_date(F.col(c)).alias(c))
        elif c == "cancelation_time":
            cols.append(parse_slash_timestamp(F.col(c)).alias(c))
        elif c == "refund_month":
            cols.append(F.date_format(parse_compact_date(F.col("refund_date")), "yyyy-MM").alias(c))
        elif c == "refund_charge_rate":
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(6,4)")).alias(c))
        elif c in ("refund_charge", "refund_amount", "actual_refund_amount", "original_ticket_price"):
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")).alias(c))
        else:
            cols.append(F.col(c))
    staged = raw.select(*cols, "file_time", "row_no")
    return staged.filter(F.col("order_no").isNotNull() & F.col("ticket_no").isNotNull()
                         & F.col("refund_date").isNotNull())


def fold_staged_refunds(staged: DataFrame) -> DataFrame:
    """Per refund key the last staged row in arrival order supplies every column."""
    return keep_latest(staged, REFUND.keys, REFUND.columns, list(ARRIVAL_ORDER))


def backfill_refunds(raw: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Backfilled refund table: per refund key the last row in arrival order supplies every column."""
    staged = staged_refunds(raw)
    if months is not None:
        staged = staged.filter(F.col("refund_month").isin(months))
    return fold_staged_refunds(staged)


def half_year_slices(first_month: str, last_month: str) -> list[list[str]]:
    """Half-year groups of 'yyyy-MM' months between two months, for slice-by-slice refund loads."""
    y0, m0 = map(int, first_month.split("-"))
    y1, m1 = map(int, last_month.split("-"))
    slices: dict[tuple[int, int], list[str]] = {}
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        slices.setdefault((y, 0 if m <= 6 else 1), []).append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return [slices[k] for k in sorted(slices)]


def staged_occupancy(raw: DataFrame) -> DataFrame:
    """Occupancy staging: rate normalised, fare text parsed, NULL measures as 0; NULL keys skipped."""
    keys_present = None
    for k in OCCUPANCY.keys:
        cond = F.col(k).isNotNull()
        keys_present = cond if keys_present is None else keys_present & cond
    fare = F.when(F.col("fare") == "", F.lit(0)).otherwise(
        F.regexp_replace(F.col("fare"), ",", "").try_cast("decimal(14,2)"))
    return raw.filter(keys_present).select(
        *OCCUPANCY.keys, F.date_format("train_date", "yyyy-MM").alias("train_month"), "departure_time",
        F.coalesce(F.col("capacity_per_class"), F.lit(0)).cast("int").alias("capacity_per_class"),
        normalise_rate(F.col("occupancy_rate")).alias("occupancy_rate"),
        F.coalesce(F.col("sum_passengers"), F.lit(0)).cast("int").alias("sum_passengers"),
        F.coalesce(F.col("total_fare"), F.lit(0).cast("decimal(14,2)")).alias("total_fare"),
        F.coalesce(fare, F.lit(0).cast("decimal(14,2)")).cast("decimal(14,2)").alias("fare"),
        "source_file", "file_time", "row_no")


OCCUPANCY_MEASURES = ("departure_time", "capacity_per_class", "occupancy_rate", "sum_passengers", "total_fare",
                      "fare", "source_file")


def fold_staged_occupancy(staged: DataFrame) -> DataFrame:
    """Per key: key columns from the first staged row, measures and source file from the last."""
    return fold_first_last(staged, OCCUPANCY.keys, OCCUPANCY.columns, OCCUPANCY_MEASURES, ARRIVAL_ORDER)


def backfill_occupancy(raw: DataFrame) -> DataFrame:
    """Per key: key columns from the first row, measures and source file from the last row."""
    return fold_staged_occupancy(staged_occupancy(raw))


def month_slices(months: list[str], per_slice: int) -> list[list[str]]:
    """Sorted months in consecutive groups; ``per_slice`` 6 gives calendar half-years."""
    if per_slice == 6:
        return half_year_slices(months[0], months[-1]) if months else []
    months = sorted(months)
    return [months[i:i + per_slice] for i in range(0, len(months), per_slice)]


def run_sliced_backfill(spark: SparkSession, staged: DataFrame, month_col: str, fold, table_path: str,
                        mart_build, mart_path: str, work: str, months_per_slice: int) -> DataFrame:
    """Backfill a month-partitioned table and its daily mart slice by slice; returns the written table.

    The staging rows are written once, partitioned by month, so each slice reads only its own
    partitions. Every key carries its business date, so a key lives in exactly one slice and
    the slices together equal one fold of all rows. Each slice folds its rows, overwrites just
    its month partitions of the table, regenerates the mart rows of those months and leaves a
    commit marker; a rerun with the same ``work`` folder skips committed slices, so a failed
    backfill resumes where it stopped. Slices bound each job's shuffle to a few months of data.
    """
    stage_path = f"{work}/staged"
    if not path_exists(spark, f"{stage_path}/_SUCCESS"):
        overwrite_partitions(staged, stage_path, month_col, True)
    stage = read_stored(spark, stage_path)
    months = sorted(r[0] for r in stage.select(month_col).distinct().collect())
    layout = fold(stage).schema
    keep_layout(fold(stage), table_path)
    keep_layout(with_summary_month(mart_build(fold(stage))), mart_path)

    def run(part: list[str]) -> None:
        marker = f"{work}/done/{part[0]}_{part[-1]}"
        if path_exists(spark, marker):
            return
        rows = fold(stage.filter(F.col(month_col).isin(part)))
        if len(part) == 1:
            replace_partition(rows, table_path, month_col, part[0])
        else:
            overwrite_partitions(rows, table_path, month_col, True)
        # Only the slice's own folders are listed, since others may change meanwhile.
        written = (spark.read.schema(layout).option("basePath", table_path)
                   .parquet(*[f"{table_path}/{month_col}={m}" for m in part if m in months]))
        mart = with_summary_month(mart_build(written))
        if len(part) == 1:
            replace_partition(mart, mart_path, "summary_month", part[0])
        else:
            overwrite_partitions(mart, mart_path, "summary_month", True)
        touch(spark, marker)

    slices = [part for part in month_slices(months, months_per_slice) if set(part) & set(months)]
    # Months have folders of their own, so several can be written at once; longer slices share the table's folder.
    with ThreadPoolExecutor(MONTHS_AT_ONCE if months_per_slice == 1 else 1) as pool:
        list(pool.map(run, slices))
    return read_stored(spark, table_path)


def delta_actions(source: DataFrame, copy: DataFrame, keys: tuple[str, ...], month_col: str,
                  month: str) -> DataFrame:
    """Keys of ``month`` to insert into (missing) or update in (any column differs) the copy."""
    cols = source.columns
    s = source.filter(F.col(month_col) == month)
    c = copy.filter(F.col(month_col) == month).select(*keys, F.struct(*[F.col(x) for x in cols]).alias("_c"),
                                                      F.lit(True).alias("_in_copy"))
    j = s.select(*keys, F.struct(*[F.col(x) for x in cols]).alias("_s")).join(c, list(keys), "left")
    action = (F.when(F.col("_in_copy").isNull(), F.lit("insert"))
              .when(~F.col("_s").eqNullSafe(F.col("_c")), F.lit("update")))
    return j.select(*keys, action.alias("action")).filter(F.col("action").isNotNull())


def apply_delta(source: DataFrame, copy: DataFrame, keys: tuple[str, ...], month_col: str, month: str) -> DataFrame:
    """Month ``month`` of the copy after applying the delta actions: source rows win, copy-only keys stay."""
    s = source.filter(F.col(month_col) == month)
    c = copy.filter(F.col(month_col) == month)
    return s.unionByName(c.join(s.select(*keys), list(keys), "left_anti"))


def slice_of_month(month_col: str, slices: list[tuple[str | None, str | None]]) -> list[Column]:
    """Per date slice [start, end) a predicate on a 'yyyy-MM' month column (slices start on a month)."""
    preds = []
    for start, end in slices:
        p = F.lit(True)
        if start is not None:
            p = p & (F.col(month_col) >= F.lit(start[:7]))
        if end is not None:
            p = p & (F.col(month_col) < F.lit(end[:7]))
        preds.append(p)
    return preds


def insert_if_absent_in_slices(spark: SparkSession, staged: DataFrame, target_path: str, work: str) -> DataFrame:
    """Insert-only copy of staged sales into a month-partitioned table, one date slice at a time.

    The staging rows are written once by month so each slice reads only its months. A slice
    appends, per key, its first row in arrival order, and only for keys the target does not
    hold yet; running the copy again appends nothing. Returns the target table.
    """
    stage_path = f"{work}/staged"
    if not path_exists(spark, f"{stage_path}/_SUCCESS"):
        overwrite_partitions(staged, stage_path, "purchase_month", True)
    stage = read_stored(spark, stage_path)
    keys = list(SALES.keys)
    schema = keep_first(stage, SALES.keys, SALES.columns, list(ARRIVAL_ORDER)).schema
    most = max((n for _, n in stage.groupBy("purchase_month").count().collect()), default=0)
    for in_slice in slice_of_month("purchase_month", INSERT_SLICES):
        fresh = stage.filter(in_slice)
        if path_exists(spark, target_path):
            held = spark.read.schema(schema).parquet(target_path).filter(in_slice).select(*keys)
            fresh = fresh.join(held, keys, "left_anti")
        first = keep_first(dealt(fresh, "purchase_month", keys, most), ("purchase_month", SHARE, *keys), SALES.columns, ARRIVAL_ORDER)
        first.write.mode("append").partitionBy("purchase_month").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)
