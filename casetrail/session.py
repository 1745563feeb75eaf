"""Spark session helpers: settings the jobs rely on and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings the jobs assume: UTC business time, adaptive execution with
# skew handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing references the checkpointed data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Additional settings for large clusters: partitions sized for ~256 MB after
# adaptive coalescing, skewed partitions split early, wide scans split into
# 256 MB input splits, and the streaming state (one winning capture per case)
# kept in RocksDB instead of the executor heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", app: str = "casetrail", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` leaves the master to the launcher (``spark-submit``)."""
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder, so a cluster never
    checkpoints to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casetrail-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and restart lineage.

    Used where a plan must not be recomputed (sampled range bounds) and where a
    long lineage would make executor loss expensive to recover.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_location(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for job-owned state."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def stored(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Like a checkpoint it ends the lineage and survives lost executors, but later
    reads can still prune columns and push filters into the scan.
    """
    path = scratch_location(df.sparkSession, f"table-{uuid.uuid4().hex}")
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few numbers or short strings: some tens of megabytes at most.
BROADCAST_ROWS = 200_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Pass a stored table: it is read once more for the count, which stops early.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
