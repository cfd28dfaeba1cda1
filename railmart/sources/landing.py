"""Readers of the landed report tables.

Each landed table holds one row per report row as the loader received it (at least once),
with ``source_file``, ``file_time`` (arrival of the file) and ``row_no`` (or ``line_no`` for
the middleware log). Tables are stored as Parquet, one folder or file per table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("ticket_sales", "ticket_refunds", "train_occupancy", "mw_log_lines", "gw_xendit",
                  "gw_finnet", "gw_doku_qr", "gw_doku_all", "report_heads", "dispute_resolutions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``folder`` (``<folder>/<name>.parquet``), read with its declared layout.

    Giving the layout up front skips schema inference (a footer read per table and query)
    and pins the column types the jobs rely on.
    """
    from railmart.schemas import DECLARED_LANDING_SCHEMAS
    reader = spark.read
    if name in DECLARED_LANDING_SCHEMAS:
        reader = reader.schema(DECLARED_LANDING_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
