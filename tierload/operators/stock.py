"""Stock that partners report, its age, and its split between sales channels.

A product is a sku without its last `-` and what follows. Everything is summed
per product before any join, so a product that makes up much of the sales or of
the stock is folded where it is read.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierload.operators.enrich import checked_broadcast

AGE_LIMITS = [30, 60, 90]  # the greatest age in days of each bucket but the last
BEYOND_SHIPMENTS = 0
SALES_DAYS = 90
NO_CHANNEL = "NONE"


def product_of(sku: str = "sku") -> Column:
    return F.regexp_replace(F.col(sku), r"-[^-]*\z", "")


def partner_stock(rows: DataFrame, day: date) -> DataFrame:
    """(product, stock) above 0, summed over each partner's latest snapshot up to `day`; repeated rows count once."""
    known = rows.where(F.col("snapshot_dt") <= F.lit(day)).distinct()
    latest = known.groupBy("ptnr_id").agg(F.max("snapshot_dt").alias("snapshot_dt"))
    stock = known.join(checked_broadcast(latest), ["ptnr_id", "snapshot_dt"]).groupBy(product_of().alias("product")).agg(
        F.sum(F.coalesce("on_hand_qty", F.lit(0))).cast("bigint").alias("stock"))
    return stock.where("stock > 0")


def aged_stock(stock: DataFrame, lines: DataFrame, day: date) -> DataFrame:
    """Each product's stock by the age of the newest shipments that account for it.

    `lines` are current order lines. Buckets are numbered from 1, the newest;
    stock beyond all shipments is in bucket 0. As the buckets follow each other
    in time, their shipped totals are enough: each takes what newer ones left.
    """
    age = F.date_diff(F.lit(day), "crt_dt")
    floors, tops = [None, *AGE_LIMITS], [*AGE_LIMITS, None]
    inside = [(F.lit(True) if low is None else age > low) & (F.lit(True) if top is None else age <= top) for low, top in zip(floors, tops)]
    shipped = lines.where(F.col("ship_flg") & (F.col("qty") > 0) & (F.col("net_amt") > 0) & (F.col("crt_dt") <= F.lit(day))) \
        .groupBy(product_of().alias("product")).agg(*[F.sum(F.when(b, F.col("qty"))).alias(f"shipped_{i}") for i, b in enumerate(inside, 1)])
    totals = [F.coalesce(f"shipped_{i}", F.lit(0)) for i in range(1, len(inside) + 1)]
    left = lambda i: F.greatest(F.lit(0), reduce(lambda rest, total: rest - total, totals[:i], F.col("stock")))
    buckets = [(i + 1, F.least(total, left(i))) for i, total in enumerate(totals)] + [(BEYOND_SHIPMENTS, left(len(totals)))]
    rows = F.array(*[F.struct(F.lit(n).alias("bucket_nr"), qty.cast("bigint").alias("stock_qty")) for n, qty in buckets])
    return stock.join(shipped, "product", "left").select("product", F.inline(rows)).where("stock_qty > 0")


def channel_shares(stock: DataFrame, lines: DataFrame, partners: DataFrame, day: date) -> DataFrame:
    """(product, channel, coefficient, stock): each channel's share of a stocked product's sales in the last 90 days.

    A line's channel is its partner's current tier, or NONE. Products without
    sales take the shares of all sales together; without any sales there are no rows.
    """
    sold = lines.where((F.col("qty") > 0) & (F.col("net_amt") > 0) & F.col("crt_dt").between(F.date_sub(F.lit(day), SALES_DAYS - 1), F.lit(day))) \
        .groupBy(product_of().alias("product"), "ptnr_id").agg(F.sum("qty").alias("qty"))
    tiers = checked_broadcast(partners.select(F.col("partner_id").alias("ptnr_id"), "tier"))
    by_channel = sold.join(tiers, "ptnr_id", "left").groupBy("product", F.coalesce("tier", F.lit(NO_CHANNEL)).alias("channel")).agg(F.sum("qty").alias("qty"))

    # There are as many channels as tiers, so the shares of one product fit in a row.
    shares = F.transform(F.collect_list(F.struct("channel", "qty")), lambda c: F.struct(
        c["channel"].alias("channel"), c["qty"].cast("double").alias("qty")))
    own = by_channel.groupBy("product").agg(shares.alias("own"), F.sum("qty").alias("total"))
    everything = by_channel.groupBy("channel").agg(F.sum("qty").alias("qty")).agg(F.struct(shares.alias("own"), F.sum("qty").alias("total"))).scalar()
    chosen = F.when(F.col("own").isNotNull(), F.struct("own", "total")).otherwise(everything)
    return stock.join(own, "product", "left").select("product", "stock", chosen.alias("sales")) \
        .select("product", "stock", "sales.total", F.inline("sales.own")) \
        .select("product", "channel", (F.col("qty") / F.col("total")).alias("coefficient"), "stock")
