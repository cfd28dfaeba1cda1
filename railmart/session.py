"""Session settings and shared storage locations.

Jobs that persist tables or cut lineage need a folder every executor can reach. On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only when it is unset (a local session, a test) is a fresh
private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a data team would start from; shuffle width follows the cluster's cores and
# AQE coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins are broadcast only when the planner measures the small side below this size;
    # anything larger is a shuffle join, whose skewed partitions AQE splits.
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "railmart", shuffle_partitions: int = 400,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage; a missing setting is an error there.
    Only a local-mode session without the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables and checkpoints")
        root = tempfile.mkdtemp(prefix="railmart-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the storage root for one run of ``job``; its first table makes it."""
    return f"{storage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
