"""Streaming reads of landed tables.

A landing location is either a folder per table into which report files arrive, or a
folder holding ``<table>.parquet`` files; in the second case the stream watches the
folder with a file-name filter. Either way each file arrives whole in one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railmart.operators.tables import is_folder
from railmart.sources.landing import table_path


def landed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream of one landed table; the schema is taken from the files already present."""
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)
