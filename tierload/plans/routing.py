"""Routing of log messages to per-topic history tables, in batch.

All routed topics are written in one pass, partitioned by target table and
batch id, so each target table is its own folder and a retry of a batch
replaces only that batch. An unmapped listed topic fails before anything is
written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.context import RunContext

ROUTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("intgtn_fbrc_msg_id", T.LongType()),
    T.StructField("ins_gmt_ts", T.TimestampType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("ld_jb_nr", T.StringType()),
])


class UnmappedTopic(ValueError):
    """A listed topic has no target table."""


def routed_rows(messages: DataFrame, topics: Sequence[str], mapping: Mapping[str, str], ctx: RunContext) -> DataFrame:
    """History rows of the listed topics (tombstones dropped) with their target table."""
    missing = [t for t in topics if t not in mapping]
    if missing:
        raise UnmappedTopic(f"listed topics without a target table: {missing}")
    target = F.element_at(F.create_map(*[F.lit(x) for t in topics for x in (t, mapping[t])]), F.col("topic"))
    return messages.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull()).select(
        "topic",
        F.col("value").cast("string").alias("payload"),
        F.col("offset").alias("intgtn_fbrc_msg_id"),
        F.lit(ctx.run_time).cast("timestamp").alias("ins_gmt_ts"),
        target.alias("target_table"),
        F.lit(ctx.batch_id).alias("ld_jb_nr"),
    )


def route_topics(messages: DataFrame, topics: Sequence[str], mapping: Mapping[str, str], root: str,
                 ctx: RunContext) -> None:
    """Append each listed topic's messages to its history table under `root`."""
    rows = routed_rows(messages, topics, mapping, ctx)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("target_table", "ld_jb_nr").parquet(root))


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ROUTED_SCHEMA).parquet(root)
