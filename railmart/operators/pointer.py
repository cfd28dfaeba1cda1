"""A small stored record that is replaced in one step and seen by every session on the same storage.

A record is a JSON file in a folder of its own. Each change adds a file with the next number, by renaming a
finished one, so a reader finds the old record or the new one and never a part. Of two writers that change
the same record at once only one can take the next number; the other starts again from the new record.
Older files stay and make up the history. The storage must rename files atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from railmart.operators.tables import path_exists, subfolders

ATTEMPTS = 20


def _versions(spark: SparkSession, folder: str) -> list[int]:
    names = [p.rsplit("/", 1)[1] for p in subfolders(spark, folder)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_record(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, dict | None]:
    """(number, content) of the newest record, or of a given one; (0, None) before the first."""
    if version is None:
        version = max(_versions(spark, folder), default=0)
    if not version:
        return 0, None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{version:012}.json")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return version, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def add_record(spark: SparkSession, folder: str, version: int, content: dict) -> bool:
    """Make ``content`` the record with number ``version``; False if another writer has taken that number."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    finished = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{uuid.uuid4().hex}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{version:012}.json")
    out = finished.getFileSystem(context._jsc.hadoopConfiguration()).create(finished, False)
    out.write(bytearray(json.dumps(content), "utf-8"))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(finished.toUri(), context._jsc.hadoopConfiguration())
    keep_existing = context._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(finished, target, keep_existing)
    except Py4JJavaError as error:
        files.delete(finished, False)
        if path_exists(spark, f"{folder}/{version:012}.json"):
            return False
        raise error
    return True


def change_record(spark: SparkSession, folder: str, change: Callable[[dict | None], dict | None]) -> bool:
    """Replace the newest record by what ``change`` makes of it; with None it stays and the result is False."""
    for _ in range(ATTEMPTS):
        version, content = read_record(spark, folder)
        changed = change(content)
        if changed is None:
            return False
        if add_record(spark, folder, version + 1, changed):
            return True
    raise RuntimeError(f"{folder} was changed by others {ATTEMPTS} times in a row")
