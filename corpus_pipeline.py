"""Filter the documents of a corpus in stages and pack what remains into training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their columns as
they were; the last one returns the packed pieces. ``folder`` holds the tables a stage looks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railmart.llm.decontamination import drop_contaminated
from railmart.llm.exact_dedup import drop_copies
from railmart.llm.near_dedup import drop_near_copies
from railmart.llm.packing import pack
from railmart.llm.staging import staged
from railmart.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; every stage reads what the one before has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
