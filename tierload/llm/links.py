"""Classes of similar items, from shared buckets to connected components.

Items that may be similar share a bucket. Each bucket has a hub, the member
that shares most buckets with others: in a group of edited copies that is the
original or a copy close to it. All members are compared with the hub first,
and what is found similar that way is one class from then on. Only members that
stayed outside the hub's class are compared with the rest of their bucket, and
only where a short sketch allows it. So no link between classes is lost, and a
group of many copies is not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierload.llm.common import forget, sized, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b): every linked node but the smallest of its component, and that smallest one.

    Alternates the large-star and small-star steps, which turn each component
    into a star in a logarithmic number of rounds; every round is written out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        before, edges = edges, stored(small.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                       .unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "links")
        forget(before)


def linked_classes(items: DataFrame, verify: Callable[[DataFrame], DataFrame], close: Callable[[Column, Column], Column]) -> DataFrame:
    """Classes of the items (node, buckets, sketch) as (node, root), see `components`.

    `items` should be stored, as it is read again. `verify` takes distinct pairs
    (a, b) and returns those that are similar, stored. `close` tells from two sketches
    (arrays of 64-bit numbers) whether their items can be similar.
    """
    entries = items.select(F.explode("buckets").alias("bucket"), "node")
    shared = stored(entries.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n"))
                    .where("a < b"), "buckets")
    # The two ends of a bucket are all of it, unless it has more entries.
    crowded = shared.where("n > 2").select("bucket", "n")
    inmates = stored(entries.join(sized(crowded, 24), "bucket").distinct(), "bucket-members")
    company = stored(inmates.groupBy("node").agg(F.sum("n").alias("company")), "company")
    hubs = stored(inmates.join(sized(company, 24), "node")
                  .groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("most")).select("bucket", F.col("most.node").alias("hub")), "hubs")
    members = inmates.join(sized(hubs, 24), "bucket")
    pairs = stored(shared.where("n = 2").select("a", "b").unionByName(
        members.where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))).distinct(), "pairs")
    similar = verify(pairs)
    forget(shared, company, pairs)
    classes = components(similar)

    labelled = members.join(sized(classes, 24), "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
    main = labelled.where("node = hub").select("bucket", F.col("label").alias("main"))
    labels = stored(labelled.where("node <> hub").join(main, "bucket"), "bucket-labels")
    outside = labels.where("label <> main")
    inside = labels.join(outside.select("bucket").distinct(), "bucket", "left_semi")
    unsettled = stored(inside.select("node").distinct(), "open-nodes")
    about = stored(items.join(sized(unsettled, 16), "node", "left_semi").dropDuplicates(["node"]), "open-items")
    x, y = outside.join(about, "node").alias("x"), inside.join(about, "node").alias("y")
    # A pair that shares several buckets is compared in the smallest one.
    rest = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.label") != F.col("y.label"))
                  & ((F.col("y.label") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
                  & close(F.col("x.sketch"), F.col("y.sketch"))
                  & (F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.bucket")))
    rest = stored(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "pairs")
    more = verify(rest)
    forget(similar, inmates, hubs, labels, unsettled, about, rest)
    if more.isEmpty():
        forget(more)
        return classes
    whole = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    forget(classes, more)
    return whole


def similar_pairs(pairs: DataFrame, texts: DataFrame, same: Callable[[str, str], Column]) -> DataFrame:
    """The pairs (a, b) whose texts are similar by `same`, stored. `texts` (node, text) may repeat a node with the same text."""
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "pair-nodes")
    found = stored(texts.join(sized(nodes, 16), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), "pair-texts")
    both = pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a") \
                .join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    out = stored(both.where(same("text_a", "text_b")).select("a", "b"), "verified")
    forget(nodes, found)
    return out
