"""Keyed tables that take changes without being rewritten (merge on read).

A load appends its own rows, one per key, as a change set. Readers fold the change sets into the base, and only
rows whose keys have changes are folded; the others are passed through. ``compact`` folds the change
sets into the base, apart from loads and readers, and rewrites only the key buckets that they touch.

Rows carry the arrival order of the values they hold (``operators.upsert``), so sets may arrive late, twice or in
any order. Which folders make up the table is one stored record (``operators.pointer``): a reader sees a
load or a compaction as a whole or not at all. Folders that a compaction has replaced stay for the readers that still use
them; ``unused_folders`` lists them for whoever cleans up the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railmart.operators.pointer import change_record, read_record
from railmart.operators.tables import KEY_BUCKETS, key_bucket, stored_layout, subfolders
from railmart.operators.upsert import fold_stored

RECORD = "_sets"
#: A compaction doubles the buckets until they hold no more rows than this on average.
ROWS_PER_BUCKET = 2_000_000


def _record(spark: SparkSession, path: str) -> dict | None:
    """layout, buckets, base (folder of each bucket) and changes (folders); None if there is no table."""
    _, record = read_record(spark, f"{path}/{RECORD}")
    if record is None and (layout := stored_layout(spark, path)) is not None:
        # A table written as a plain folder of key buckets becomes the base.
        layout = StructType([f for f in layout if f.name != "key_bucket"])
        return {"layout": layout.json(), "buckets": KEY_BUCKETS, "base": _bucket_folders(spark, path, ""), "changes": []}
    return record


def _bucket_folders(spark: SparkSession, path: str, folder: str) -> dict[str, str]:
    names = [p.rsplit("/", 1)[1] for p in subfolders(spark, f"{path}/{folder}".rstrip("/"))]
    return {n.split("=")[1]: f"{folder}/{n}".lstrip("/") for n in names if n.startswith("key_bucket=")}


def _read(spark: SparkSession, path: str, layout: str, folders: Sequence[str]) -> DataFrame:
    schema = StructType.fromJson(json.loads(layout))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])


def _write_base(rows: DataFrame, path: str, keys: Sequence[str], buckets: int) -> dict[str, str]:
    folder = f"base-{uuid.uuid4().hex[:12]}"
    (rows.withColumn("key_bucket", key_bucket(*keys, buckets=buckets)).hint("rebalance", "key_bucket")
     .write.partitionBy("key_bucket").parquet(f"{path}/{folder}"))
    return _bucket_folders(rows.sparkSession, path, folder)


def append_changes(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Add ``rows`` (one per key, with order columns) to the table; the first load becomes its base."""
    spark, layout = rows.sparkSession, rows.schema.json()
    if _record(spark, path) is None:
        base = _write_base(rows, path, keys, KEY_BUCKETS)
        first = {"layout": layout, "buckets": KEY_BUCKETS, "base": base, "changes": []}
        if change_record(spark, f"{path}/{RECORD}", lambda now: first if now is None else None):
            return
    folder = f"changes-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")

    def added(now: dict | None) -> dict:
        now = now or _record(spark, path)
        return now | {"changes": [*now["changes"], folder]}

    change_record(spark, f"{path}/{RECORD}", added)


def read_changed(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                 update_cols: Sequence[str]) -> DataFrame | None:
    """The table as of now with its order columns, or None before the first load."""
    record = _record(spark, path)
    if record is None:
        return None
    base = _read(spark, path, record["layout"], list(record["base"].values()))
    if not record["changes"]:
        return base
    changes = _read(spark, path, record["layout"], record["changes"])
    changed = changes.select(*keys).distinct()
    folded = fold_stored(base.join(changed, list(keys), "left_semi").unionByName(changes), keys, columns, update_cols)
    return base.join(changed, list(keys), "left_anti").select(*folded.columns).unionByName(folded)


def compact(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], update_cols: Sequence[str]) -> bool:
    """Fold the change sets into the base; False if there are none or another compaction came first."""
    seen = _record(spark, path)
    if seen is None or not seen["changes"]:
        return False
    changes = _read(spark, path, seen["layout"], seen["changes"])
    base = _read(spark, path, seen["layout"], list(seen["base"].values()))
    buckets, rows = seen["buckets"], base.count() + changes.count()
    while rows > buckets * ROWS_PER_BUCKET:
        buckets *= 2
    if buckets == seen["buckets"]:
        # A short list: at most one number for each bucket.
        touched = {str(r[0]) for r in changes.select(key_bucket(*keys, buckets=buckets)).distinct().collect()}
        base = _read(spark, path, seen["layout"], [f for b, f in seen["base"].items() if b in touched])
        kept = {b: f for b, f in seen["base"].items() if b not in touched}
    else:
        kept = {}
    new = _write_base(fold_stored(base.unionByName(changes), keys, columns, update_cols), path, keys, buckets)

    def compacted(now: dict | None) -> dict | None:
        now = now or seen
        if now["base"] != seen["base"]:
            return None
        return now | {"buckets": buckets, "base": kept | new, "changes": [c for c in now["changes"] if c not in seen["changes"]]}

    return change_record(spark, f"{path}/{RECORD}", compacted)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` that the table no longer consists of, or that a stopped load has left."""
    record = _record(spark, path) or {"base": {}, "changes": []}
    used = {f.split("/")[0] for f in [*record["base"].values(), *record["changes"]]}
    names = {p.rsplit("/", 1)[1] for p in subfolders(spark, path)}
    return sorted(f"{path}/{n}" for n in names - used if not n.startswith(("_", ".")))
