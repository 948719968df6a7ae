"""Replay of history batches through the incremental rule, in one job.

Loading batches one at a time, each run reads the rows stamped after the
current mark and, if there are any, moves the mark to the newest of them. The
mark before batch i is therefore the running maximum of the newest insert
times of the batches before it (1900-01-01 to start), so every batch's
outcome is computable at once: a window over the per-batch table (one row per
batch) gives each mark, the rows are joined to their batch's mark, and the
processed rows are flattened and validated per batch in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierload.context import NEVER_LOADED, RunContext
from tierload.functions.batch import batch_time
from tierload.operators.dedup import keep_first
from tierload.operators.enrich import checked_broadcast
from tierload.plans.loads import order_rows

SURVIVOR_ORDER = ["ins_gmt_ts", "intgtn_fbrc_msg_id"]


def replay_batches(history: DataFrame, ctx: RunContext) -> DataFrame:
    """Per batch: processed or skipped, rows read, raw and error rows, and the mark after it."""
    floor = F.lit(NEVER_LOADED).cast("timestamp")
    batches = history.groupBy("ld_jb_nr").agg(F.max("ins_gmt_ts").alias("newest")).withColumn(
        "arrival", batch_time("ld_jb_nr")
    )
    order = Window.orderBy(F.col("arrival").asc_nulls_last(), F.col("ld_jb_nr"))
    marks = batches.withColumn(
        "mark_before",
        F.coalesce(F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1)), floor),
    ).withColumn("processed", F.col("newest") > F.col("mark_before")).withColumn(
        "mark_after", F.greatest("mark_before", "newest")
    )
    marks = checked_broadcast(marks.select("ld_jb_nr", "mark_before", "processed", "mark_after"))

    read = history.join(marks, "ld_jb_nr").where(F.col("ins_gmt_ts") > F.col("mark_before")).select(
        "ld_jb_nr", "payload", "intgtn_fbrc_msg_id", "ins_gmt_ts"
    )
    rows_read = read.groupBy("ld_jb_nr").agg(F.count(F.lit(1)).alias("rows_read"))
    survivors = keep_first(read, ["ld_jb_nr", "payload"], SURVIVOR_ORDER)
    tagged = order_rows(survivors, carry=("ld_jb_nr",))
    outcome = tagged.groupBy("ld_jb_nr").agg(
        F.count(F.when(F.col("__kind") == "raw", 1)).alias("raw_rows"),
        F.count(F.when(F.col("__kind") == "error", 1)).alias("error_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        marks.join(rows_read, "ld_jb_nr", "left").join(outcome, "ld_jb_nr", "left")
        .select(
            "ld_jb_nr", "processed",
            F.coalesce("rows_read", zero).alias("rows_read"),
            F.coalesce("raw_rows", zero).alias("raw_rows"),
            F.coalesce("error_rows", zero).alias("error_rows"),
            "mark_after",
        )
    )
