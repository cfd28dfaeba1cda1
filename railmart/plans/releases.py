"""Live table names: which stored version each name reads, switched all at once and rolled back.

The names are one stored record (``operators.pointer``), so every session that shares the storage sees a
switch as a whole: all names as before or all as after. A switch moves no rows. The record keeps the names
that it replaced, and a rollback puts them back the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmart.operators.pointer import change_record, read_record
from railmart.operators.tables import read_stored


def set_tables(spark: SparkSession, catalog: str, versions: dict[str, tuple[str, str]]) -> None:
    """Make each name read (folder, version label); other names stay as they are."""
    def changed(now: dict | None) -> dict:
        names = (now or {"names": {}})["names"]
        return {"names": names | {n: list(v) for n, v in versions.items()}, "replaced": names}

    change_record(spark, catalog, changed)


def switch_names(spark: SparkSession, catalog: str, change: dict[str, str | None]) -> None:
    """In one step, make each key of ``change`` read what its value reads now; a name with None goes.

    ``{"sales": "sales_p", "sales_legacy": "sales", "sales_p": None}`` releases a new version and keeps
    the old one at hand. A value that is no name raises ``KeyError`` and changes nothing.
    """
    def changed(now: dict | None) -> dict:
        names = (now or {"names": {}})["names"]
        after = names | {name: names[source] for name, source in change.items() if source is not None}
        return {"names": {n: v for n, v in after.items() if change.get(n, n) is not None}, "replaced": names}

    change_record(spark, catalog, changed)


def roll_back(spark: SparkSession, catalog: str) -> None:
    """Put back the names that the last change replaced. Doing it twice restores the change."""
    def changed(now: dict | None) -> dict:
        if now is None:
            raise ValueError(f"no names are set in {catalog}")
        return {"names": now["replaced"], "replaced": now["names"]}

    change_record(spark, catalog, changed)


def live_tables(spark: SparkSession, catalog: str) -> dict[str, tuple[str, DataFrame]]:
    """(version label, rows) behind every name, all from the same record."""
    _, record = read_record(spark, catalog)
    return {name: (version, read_stored(spark, folder)) for name, (folder, version) in (record or {"names": {}})["names"].items()}


def live_summary(spark: SparkSession, catalog: str, amounts: dict[str, str]) -> DataFrame:
    """One row per name: table_name, version, row_count and amount, the sum of the column that ``amounts`` gives it."""
    parts = [rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(amounts[name]), F.lit(0)).cast("decimal(24,2)").alias("amount"))
             .select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), "row_count", "amount")
             for name, (version, rows) in sorted(live_tables(spark, catalog).items())]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
