"""Late and retried messages counted over a stream that remembers no more than it needs.

A message is late if an earlier one of its log partition has a greater
timestamp. Its watermark lies a fixed delay before that greatest timestamp;
what is older is too late to count as a retry, and so are copies of it.

Between micro-batches the stream keeps two tables: the greatest timestamp per
log partition, and a hash of every message, stored by the day of its timestamp.
A micro-batch reads only the days that its watermarks still reach, so the rest
is forgotten, and its folders may be deleted. Every epoch reads what earlier
epochs wrote and writes its own folders; running it again replaces them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.functions.batch import utc_from_micros
from tierload.operators.reports import greatest_before
from tierload.sources.tables import path_exists
from tierload.streaming.common import run_available

LOG = ["topic", "partition"]
COUNTS = ["messages", "late_messages", "too_late_messages", "retried_messages"]
DELAY = timedelta(days=1)
_MARKS = "topic string, partition int, offset bigint, timestamp timestamp, epoch bigint"
_SEEN = "topic string, partition int, offset bigint, timestamp timestamp, message binary, day date, epoch bigint"


def _written(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _earlier(spark: SparkSession, path: str, schema: str, epoch: int) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("epoch") < epoch)


def count_late_messages(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, delay: timedelta = DELAY) -> None:
    """Count the stream's messages per topic, adding to what earlier runs with the same checkpoint counted.

    Each log partition must arrive in the order of its offsets; how the stream is cut into micro-batches doesn't matter.
    """
    # Only a message with both a key and a value can be a retry; NULL makes the hash NULL.
    message = F.unhex(F.sha2(F.concat(F.sha2("key", 256), F.sha2("value", 256)), 256)).alias("message")
    narrow = stream.select(*LOG, "offset", "timestamp", message)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _count(spark, batch, root, epoch, delay)
        finally:
            batch.unpersist()

    run_available(narrow.writeStream.foreachBatch(sink), checkpoint)


def _count(spark: SparkSession, batch: DataFrame, root: str, epoch: int, delay: timedelta) -> None:
    number = F.lit(epoch).cast("bigint").alias("epoch")
    # Written first, so that the batch is kept before two steps need it at once and both read the source.
    marks = batch.groupBy(*LOG).agg(F.max("offset").alias("offset"), F.max("timestamp").alias("timestamp"))
    _written(marks.select("*", number), f"{root}/marks", "epoch")
    last = _earlier(spark, f"{root}/marks", _MARKS, epoch)
    # One row per log partition: its last offset and greatest timestamp before this epoch.
    last = last.groupBy(*LOG).agg(F.max("offset").alias("offset"), F.max("timestamp").alias("timestamp"))
    new, old = F.lit(True).alias("new"), F.lit(False).alias("new")
    timed = greatest_before(batch.select("*", new).unionByName(last.select("*", F.lit(None).cast("binary").alias("message"), old)),
                            LOG, "offset", "timestamp", "greatest").where("new")
    rows = timed.withColumn("watermark", F.col("greatest") - F.lit(delay)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        least = utc_from_micros(rows.agg(F.unix_micros(F.min("watermark"))).first()[0])
        seen = _earlier(spark, f"{root}/seen", _SEEN, epoch)
        seen = seen.where(F.col("day") >= F.lit(least.date())) if least else seen.where("false")
        # Of all that is remembered only copies of this epoch's messages matter: they are read once, and used in several steps.
        known = seen.join(rows.select(*LOG, "message"), [*LOG, "message"], "left_semi").select(
            *LOG, "offset", "timestamp", "message", F.lit(None).cast("timestamp").alias("watermark"), old).persist(StorageLevel.MEMORY_AND_DISK)
        sent = rows.where("message is not null").select(*LOG, "offset", "timestamp", "message", "watermark", "new").unionByName(known)
        # Most messages are sent once; only the others are put in order.
        again = sent.groupBy(*LOG, "message").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        repeated = sent.join(again, [*LOG, "message"], "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        retried = greatest_before(repeated, [*LOG, "message"], "offset", "timestamp", "copy").where(
            F.col("new") & (F.col("timestamp") >= F.col("watermark")) & (F.col("copy") >= F.col("watermark")))
        counts = rows.groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("timestamp") < F.col("greatest")).alias("late_messages"),
            F.count_if(F.col("timestamp") < F.col("watermark")).alias("too_late_messages"))
        counts = counts.join(retried.groupBy("topic").agg(F.count(F.lit(1)).alias("retried_messages")), "topic", "left")
        try:
            _written(counts.select("topic", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], number), f"{root}/counts", "epoch")
        finally:
            # Before more is remembered: a write makes Spark list and read the folder again for whatever is kept of it.
            repeated.unpersist()
            known.unpersist()
        # Of equal messages the one with the greatest timestamp is enough; what is too late is not remembered.
        kept = rows.where("message is not null and (watermark is null or timestamp >= watermark)").groupBy(*LOG, "message") \
                   .agg(F.max(F.struct("timestamp", "offset")).alias("m"))
        _written(kept.select(*LOG, "m.offset", "m.timestamp", "message", F.to_date("m.timestamp").alias("day"), number), f"{root}/seen", "day", "epoch")
    finally:
        rows.unpersist()


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, all messages counted so far: late, too late, and retried ones."""
    schema = "topic string, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", epoch bigint"
    return _earlier(spark, f"{root}/counts", schema, 1 << 62).groupBy("topic").agg(*[F.sum(c).alias(c) for c in COUNTS])
