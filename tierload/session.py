"""Session settings and shared work folders.

Jobs that write tables need a folder every executor can reach. On a cluster
that is the shared folder named by `spark.checkpoint.dir`; this module reads it
from the session and never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: UTC time, adaptive execution with skew
# splitting, and no Spark UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings sized for a large cluster: about three shuffle partitions per
    core (adaptive execution merges small ones and splits skewed ones), 256 MB
    input splits, and the RocksDB state store for streaming state that outgrows
    memory."""
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "tierload", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the tables are UTC; day and batch-time logic relies on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/tierload/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `Dataset.checkpoint()` use the shared folder from the session conf."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work (JSON parsing, pattern checks) every core.

    A small input can arrive as one split (one file, one row group) and run in
    a single task. When `df` has fewer partitions than the cluster has cores,
    it is repartitioned round-robin to that many; otherwise, as for any large
    input, it is returned unchanged and nothing is shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        # Filters are pushed below a repartition, which would move the costly
        # predicate back into the single scan task; an observed row count is a
        # node predicates do not cross, so the work stays after the spread.
        return df.repartition(target).observe(f"spread_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))
    return df
