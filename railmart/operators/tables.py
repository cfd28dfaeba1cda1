"""Writing and reading the month-partitioned and key-bucketed Parquet tables.

Fact tables and marts are partitioned by a 'yyyy-MM' column; a load rewrites only the
months it touches (dynamic partition overwrite). Key-only tables (middleware, gateways)
are partitioned by a hash bucket of their key, so a row whose timestamps change on a
later upsert stays in the same place and is never duplicated.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Hash buckets of key-only tables.
KEY_BUCKETS = 64


def key_bucket(*keys: str, buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str | list[str], rebalance: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay as they are.

    With ``rebalance`` the rows are shuffled by the partition column before writing: AQE groups
    small partitions into one task and splits a hot month (or bucket) over several tasks, so a
    month holding a third of all rows is not written by a single task. Rows whose tasks already
    hold few partition values each, like those of a stored table, don't need that shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", *([partition_col] if isinstance(partition_col, str) else partition_col))
    layout = df.schema
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    _keep_layout(df.sparkSession, path, layout.json())


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Replace one partition by the rows of ``df``, which all belong to it.

    Nothing outside the partition's folder is touched, so other partitions can be replaced at the same time.
    Tables written only this way need ``keep_layout`` once.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def keep_layout(df: DataFrame, path: str) -> None:
    """Store the layout of ``df`` beside a table's rows, for ``read_stored``."""
    _keep_layout(df.sparkSession, path, df.schema.json())


def write_new(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write a table into a new folder (fails if the folder exists)."""
    w = df.write.mode("errorifexists")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)
    _keep_layout(df.sparkSession, path, df.schema.json())


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Add rows to a table, which is made if it isn't there."""
    w = df.write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)
    _keep_layout(df.sparkSession, path, df.schema.json())


def _layout_file(spark: SparkSession, path: str):
    """(file system, path) of the file that keeps a table's layout; readers of the rows skip it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_layout.json")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _keep_layout(spark: SparkSession, path: str, layout: str) -> None:
    fs, hpath = _layout_file(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(layout, "utf-8"))
    out.close()


def stored_layout(spark: SparkSession, path: str) -> StructType | None:
    """The layout that a table of this module was written with; None if there is no such table."""
    fs, hpath = _layout_file(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    layout = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return StructType.fromJson(json.loads(layout))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table written by this module, with the layout it was written with.

    A table without rows has no file to infer the columns from, so the layout is kept beside it.
    """
    layout = stored_layout(spark, path)
    return (spark.read if layout is None else spark.read.schema(layout)).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the storage that it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (parent folders included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths directly under ``path``; none if it isn't there."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.listStatus(hpath)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
