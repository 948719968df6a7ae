"""Reports over the message log, the history layer and the raw layer.

Skew is the rule in a message log (one account may send a third of all
messages), so every report aggregates with map-side partial aggregation first
and never sorts a whole topic or partition in one task:

* top-k per topic ranks inside hash buckets of accounts first, then ranks the
  few bucket winners per topic;
* "late" messages need the running maximum timestamp by offset within a log
  partition; it is computed as a two-level prefix scan over offset blocks, so
  a log partition of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierload.operators.versions import tier_at

TOP_K_BUCKETS = 64
OFFSET_BLOCK = 1 << 20  # offsets per block of the prefix scan


def hot_accounts(messages: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The k accounts with most messages per topic (ties by account, byte order),
    with their share of the topic's keyed messages."""
    keyed = messages.where(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", F.col("key")).agg(F.count(F.lit(1)).alias("message_count"))
    totals = counts.groupBy("topic").agg(F.sum("message_count").alias("__total"))
    order = [F.col("message_count").desc(), F.col("key").asc()]
    # Top k within each hash bucket of accounts, so no task sorts a whole topic.
    bucketed = counts.withColumn("__b", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    local = bucketed.withColumn("__r", F.row_number().over(Window.partitionBy("topic", "__b").orderBy(*order)))
    finalists = local.where(F.col("__r") <= k).drop("__r", "__b")
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    top = ranked.where(F.col("rank") <= k)
    # One row per topic: the broadcast side is bounded by the topic count.
    return top.join(F.broadcast(totals), "topic").select(
        "topic", F.col("rank").cast("int"), F.col("key").cast("string").alias("account"),
        "message_count", (F.col("message_count") / F.col("__total")).alias("share"),
    )


def heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least `min_share` of a topic's keyed messages.

    Counts are exact: one partial aggregation per (topic, account), which is
    a single pass over the log with map-side combining, and the shares are
    exact too. Only accounts at or above the threshold are reported.
    """
    keyed = messages.where(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("__total"))
    # One row per topic: the broadcast side is bounded by the topic count.
    joined = counts.join(F.broadcast(totals), "topic")
    share = F.col("n") / F.col("__total")
    return joined.where(share >= F.lit(min_share)).select(
        "topic", F.col("key").cast("string").alias("account"), share.alias("share")
    )


def approx_distinct_accounts(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per topic and UTC day."""
    keyed = messages.where(F.col("key").isNotNull())
    return keyed.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_accounts")
    )


def approx_quantiles(df: DataFrame, value: str, group: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (Greenwald-Khanna sketches merged
    across partitions) of `value` per `group`."""
    data = df.where(F.col(value).isNotNull())
    agg = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("__q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "line_count", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def greatest_before(rows: DataFrame, keys: Sequence[str], at: str, value: str, name: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """`rows` with `name`: the greatest `value` of a row with equal `keys` and a smaller `at`; NULL if there is none.

    One window pass per block of `at` gives each row the maximum before it within
    its block and the block's own maximum; a small window over the blocks then
    carries the maximum of all earlier blocks. So no task holds a whole key.
    """
    in_block = Window.partitionBy(*keys, "__blk").orderBy(at)
    within = rows.withColumn("__blk", F.floor(F.col(at) / block)).withColumns({
        "__prev": F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
        "__bmax": F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    carry = within.select(*keys, "__blk", "__bmax").distinct().withColumn(
        "__carry",
        F.max("__bmax").over(Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*keys, "__blk", "__carry")
    return within.join(carry, [*keys, "__blk"], "left").withColumn(name, F.greatest("__prev", "__carry")).select(*rows.columns, name)


def partition_report(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition): volume, tombstones, offsets and gaps, time range,
    late messages and producer retries."""
    tp = ["topic", "partition"]
    # One aggregation per distinct (topic, partition, key, value) serves both the
    # volume figures and the retry count; the roll-up per log partition is small.
    per_message = messages.groupBy(
        *tp, F.sha2(F.col("key"), 256).alias("__k"), F.sha2(F.col("value"), 256).alias("__v")
    ).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("offset").alias("__first"), F.max("offset").alias("__last"),
        F.min("timestamp").alias("__min_ts"), F.max("timestamp").alias("__max_ts"),
    )
    base = per_message.groupBy(*tp).agg(
        F.sum("__n").alias("messages"),
        F.sum(F.when(F.col("__v").isNull(), F.col("__n")).otherwise(0)).alias("tombstones"),
        F.min("__first").alias("first_offset"),
        F.max("__last").alias("last_offset"),
        F.min("__min_ts").alias("min_ts"),
        F.max("__max_ts").alias("max_ts"),
        F.sum(F.when(F.col("__k").isNotNull() & F.col("__v").isNotNull(), F.col("__n") - 1).otherwise(0)).alias("retries"),
    ).withColumn("offset_gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))

    late = (
        greatest_before(messages.select(*tp, "offset", "timestamp"), tp, "offset", "timestamp", "__before", block)
        .groupBy(*tp).agg(F.count(F.when(F.col("timestamp") < F.col("__before"), 1)).alias("late_messages"))
    )

    return (
        base.join(late, tp, "left")
        .select(*tp, F.col("messages").cast("bigint").alias("messages"),
                F.col("tombstones").cast("bigint").alias("tombstones"),
                "first_offset", "last_offset", F.col("offset_gaps").cast("bigint").alias("offset_gaps"),
                "min_ts", "max_ts",
                F.coalesce("late_messages", F.lit(0)).cast("bigint").alias("late_messages"),
                F.col("retries").cast("bigint").alias("retries"))
    )


def duplicate_messages(history: DataFrame) -> DataFrame:
    """Per history batch: rows, distinct payloads, payloads re-sent after an
    earlier load, and rows that repeat another row of the batch exactly.

    Payloads are told apart by their SHA-256, so no text is shuffled."""
    hashed = history.withColumn("payload", F.unhex(F.sha2("payload", 256)))
    per_row = hashed.groupBy("ld_jb_nr", "payload", "intgtn_fbrc_msg_id", "ins_gmt_ts").agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_payload = per_row.groupBy("ld_jb_nr", "payload").agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__full"),
        F.max("ins_gmt_ts").alias("__latest"), F.min("ins_gmt_ts").alias("__first"),
    )
    # A payload is re-sent in a batch when some copy anywhere is older than the
    # batch's newest copy of it. The window runs over per-(batch, payload) rows,
    # so a payload repeated everywhere still has at most one row per batch.
    marked = per_payload.withColumn("__earliest", F.min("__first").over(Window.partitionBy("payload")))
    return marked.groupBy("ld_jb_nr").agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.count(F.when(F.col("__earliest") < F.col("__latest"), 1)).alias("resent_payloads"),
        (F.sum("__rows") - F.sum("__full")).cast("bigint").alias("exact_repeat_rows"),
    )


def sales_by_tier(lines: DataFrame, versions: DataFrame, amount: str = "OPE_AVG_Rate_Amount_USD") -> DataFrame:
    """Lines and USD amounts per partner, fiscal month and the tier the partner had on the day of the order.

    The amount is NULL if no line has one; `unconverted_lines` counts those without.
    """
    keys = ["ptnr_id", "fiscal_year", "fiscal_month"]
    daily = lines.groupBy(*keys, "crt_dt").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(amount).alias("usd_amount"), F.count_if(F.col(amount).isNull()).alias("unconverted_lines"))
    return tier_at(daily, versions, "ptnr_id", "crt_dt").groupBy(*keys, "tier").agg(
        F.sum("line_count").alias("line_count"), F.sum("usd_amount").cast("decimal(30,2)").alias("usd_amount"),
        F.sum("unconverted_lines").alias("unconverted_lines"))
