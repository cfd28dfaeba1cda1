"""Structured Streaming ingest of arriving report files.

Each landed table is read as a file stream; every micro-batch goes through
``plans.upload.ingest_new_rows`` in ``foreachBatch`` (merge into the keyed table, refresh
marts for the touched dates, append audit rows). The micro-batch id is recorded as a
commit marker, so a batch replayed after a failure is skipped, and merges compare
arrival order, so files delivered twice or late change nothing. Progress lives in the
checkpoint folder; a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from railmart.plans import ingest, upload
from railmart.streaming.sources import landed_stream


def run_ingest_stream(spark: SparkSession, folder: str, store: str, checkpoint_root: str,
                      kinds: tuple[str, ...] = tuple(k.name for k in ingest.KINDS),
                      max_files: int | None = None) -> None:
    """Process everything that has arrived for ``kinds`` (available-now trigger), several kinds at the same time."""
    upload.finish_swaps(spark, store)

    def run(name: str) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            upload.ingest_new_rows(spark, store, {name: batch}, batch_id=f"{name}-{batch_id}")

        query = (landed_stream(spark, folder, ingest.KIND_BY_NAME[name].table, max_files).writeStream
                 .foreachBatch(handle)
                 .option("checkpointLocation", f"{checkpoint_root}/{name}")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # Kinds have tables of their own, so their streams don't wait for each other.
    with ThreadPoolExecutor(upload.KINDS_AT_ONCE) as pool:
        list(pool.map(run, kinds))
