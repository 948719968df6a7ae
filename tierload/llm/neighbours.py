"""Approximate nearest neighbours by largest inner product: NN-descent and greedy graph search.

Every vector gets a list of its nearest known others. First lists come from
cells of vectors that point alike. NN-descent then improves them: whoever stands
in one vector's list, or has it in its own, is introduced to the others there,
because neighbours of neighbours are likely neighbours. A query walks the
graph: it keeps a pool of the best vectors seen and looks up the lists of those
it has not looked up yet, until none is left.

Lists and lookups are Spark joins on one-byte codes of the vectors; only the
final pools are scored on the original vectors. An extra component gives all
codes the same length, so the largest inner product is also the nearest code.
The longest vectors can be near a query whatever their direction, where no list
leads, so they are scored for every query. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.common import column, stored
from tierload.sources.tables import read_parquet_table

LIST = 32               # neighbours kept per vector
BACK = 16               # vectors that list it, chosen by hash, that join them
ROUNDS = 5              # of NN-descent
CELLS = 4               # first cells per vector
CELL_SIZE = 600         # vectors per cell, about
POOL = 120              # vectors a query keeps in view
LONGEST = 64            # longest vectors, scored for every query
OFFERS = 4              # new neighbours one introduction may offer to a vector
FOUND = "node bigint, ids array<bigint>, sims array<float>, fresh array<boolean>"


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vec) with vectors of doubles: neither null nor zero, all components finite, of the most common length."""
    rows = vectors.select(column(vectors, key).cast("long").alias("vec_id"), column(vectors, vector).cast("array<double>").alias("vec"))
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.forall("vec", good) & F.exists("vec", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vec") == (length["length"] if length else 0))


def _length() -> Column:
    return F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))


def _codes(nodes: DataFrame) -> DataFrame:
    """(node, code): each vector's direction in signed bytes of its own scale, then its length as a float.

    Lengths are relative to one that few vectors exceed, so that a very long one does not flatten the others.
    """
    usual = nodes.agg(F.percentile_approx(_length(), 0.99, 10_000)).first()[0]
    if not usual:
        return nodes.select("node", F.lit(None).cast("binary").alias("code"))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vec"])
            packed = np.rint(x / np.abs(x).max(1, keepdims=True) * 127).astype(np.int8)
            length = (np.linalg.norm(x, axis=1) / usual).astype(np.float32)
            yield pd.DataFrame({"node": batch["node"], "code": [a.tobytes() + b.tobytes() for a, b in zip(packed, length)]}, batch.index)

    return nodes.select("node", "vec").mapInPandas(code, "node bigint, code binary")


def _vectors(codes) -> tuple[np.ndarray, np.ndarray]:
    """Directions of length one, and the lengths as a column."""
    raw = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    x = raw[:, :-4].astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True), np.ascontiguousarray(raw[:, -4:]).view(np.float32)


def _matrix(codes) -> np.ndarray:
    """Vectors as the graph compares them: a last component gives all length one; what is longer than usual counts as usual."""
    x, length = _vectors(codes)
    length = np.minimum(length, 1)
    return np.hstack([x * length, np.sqrt(1 - length ** 2)])


def _best(ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
    """Places of the `most` greatest similarities, each id once, best first."""
    order = np.lexsort((ids, -sims))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:most]]


def _first_lists(codes: DataFrame, n: int) -> DataFrame:
    """Lists from cells: a vector's cell is the direction, among random ones, that it is nearest to, level by level."""
    cells = max(1.0, n / CELL_SIZE)
    depth = max(1, int(np.ceil(np.log(cells) / np.log(64))))
    width = int(np.ceil(cells ** (1 / depth) / 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["code"])
            draw = np.random.default_rng(5)
            for table in range(CELLS):
                cell = np.full(len(x), table)
                for _ in range(depth):
                    at = x @ draw.standard_normal((x.shape[1], width)).astype(np.float32)
                    cell = cell * 2 * width + np.hstack([at, -at]).argmax(1)
                yield pd.DataFrame({"cell": cell * CELLS + table, "node": batch["node"].to_numpy(), "code": batch["code"].to_numpy()})

    placed = stored(codes.mapInPandas(place, "cell bigint, node bigint, code binary"), "cells")
    # A crowded cell is dealt out to parts of bounded size.
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (3 * CELL_SIZE)).alias("parts"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(cell["code"]), cell["node"].to_numpy()
        sims = x @ x.T
        np.fill_diagonal(sims, -np.inf)
        k = min(LIST, len(ids) - 1)
        top = np.argpartition(-sims, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
        return pd.DataFrame({"node": ids, "ids": list(ids[top]), "sims": list(np.take_along_axis(sims, top, 1)),
                             "fresh": list(np.ones(top.shape, bool))})

    return placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node", "cell"), F.col("parts"))) \
                 .select("cell", "part", "node", "code").groupBy("cell", "part").applyInPandas(compare, FOUND)


def _merge(found: DataFrame, most: int) -> DataFrame:
    """One list per node from several: the best `most`; a neighbour is fresh if no old list had it."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lists in batch["lists"]:
                ids = np.concatenate([x["ids"] for x in lists]).astype(np.int64)
                sims = np.concatenate([x["sims"] for x in lists]).astype(np.float32)
                fresh = np.concatenate([x["fresh"] for x in lists]).astype(bool)
                at = _best(ids, sims, most)
                rows.append((ids[at], sims[at], fresh[at] & ~np.isin(ids[at], ids[~fresh])))
            yield pd.DataFrame({"node": batch["node"], **{c: pd.Series([r[i] for r in rows], batch.index, object)
                                                          for i, c in enumerate(("ids", "sims", "fresh"))}})

    return found.groupBy("node").agg(F.collect_list(F.struct("ids", "sims", "fresh")).alias("lists")).mapInPandas(merge, FOUND)


def _meetings(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """(place, guests): for each node, those in its list and some that list it, with code, freshness and weakest neighbour."""
    edges = graph.select(F.col("node").alias("place"), F.explode(F.arrays_zip("ids", "fresh")).alias("e")) \
                 .select("place", F.col("e.ids").alias("node"), F.col("e.fresh").alias("fresh"))
    order = Window.partitionBy("place").orderBy(F.xxhash64("node", "place"))
    back = edges.select(F.col("node").alias("place"), F.col("place").alias("node"), "fresh") \
                .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= BACK).drop("turn")
    weakest = graph.select("node", F.when(F.size("sims") >= LIST, F.array_min("sims")).otherwise(float("-inf")).cast("float").alias("weakest"))
    guests = edges.unionByName(back).groupBy("place", "node").agg(F.max("fresh").alias("fresh"))
    return guests.join(codes.join(weakest, "node"), "node") \
                 .groupBy("place").agg(F.collect_list(F.struct("node", "fresh", "weakest", "code")).alias("guests"))


def _introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Offers to each guest of a meeting the best others there, if one of the two is fresh and they are nearer than its weakest."""
    for batch in batches:
        out = []
        for guests in batch["guests"]:
            ids, fresh = np.array([g["node"] for g in guests]), np.array([g["fresh"] for g in guests])
            x = _matrix([g["code"] for g in guests])
            sims = x @ x.T
            sims[~(fresh[:, None] | fresh) | (sims <= np.array([g["weakest"] for g in guests])[:, None])] = -np.inf
            np.fill_diagonal(sims, -np.inf)
            top = np.argpartition(-sims, min(OFFERS, len(ids)) - 1, axis=1)[:, :OFFERS]
            best = np.take_along_axis(sims, top, 1)
            who, which = np.nonzero(best > -np.inf)
            out.append((ids[who], ids[top[who, which]], best[who, which]))
        yield pd.DataFrame({c: np.concatenate([o[i] for o in out]) for i, c in enumerate(("node", "id", "sim"))})


def neighbour_graph(codes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, ids, sims, fresh): each node's list after `rounds` of NN-descent."""
    graph = stored(_merge(_first_lists(codes, codes.count()), LIST), "graph")
    for _ in range(rounds):
        offers = _meetings(graph, codes).mapInPandas(_introduce, "node bigint, id bigint, sim float") \
            .groupBy("node").agg(F.collect_list("id").alias("ids"), F.collect_list("sim").alias("sims")) \
            .withColumn("fresh", F.transform("ids", lambda _: F.lit(True)))
        old = graph.withColumn("fresh", F.transform("ids", lambda _: F.lit(False)))
        graph = stored(_merge(old.unionByName(offers), LIST), "graph")
    return graph


def walk(graph: DataFrame, codes: DataFrame, starts: DataFrame, most_rounds: int = 12) -> DataFrame:
    """(query, id): the pool of each query (query, code, start) after a greedy search from the node `start`."""
    lists = stored(_meetings(graph, codes).select("place", F.col("guests.node").alias("near"), F.col("guests.code").alias("codes")), "lists")
    pool = starts.select("query", "code", F.array("start").alias("ids"), F.array(F.lit(float("inf")).cast("float")).alias("sims"),
                         F.array(F.lit(True)).alias("fresh"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sims = []
            for codes, code in zip(batch["codes"], batch["code"]):
                x, length = _vectors(codes)
                sims.append(x @ _vectors([code])[0][0] * length[:, 0])
            yield pd.DataFrame({"node": batch["query"], "ids": batch["near"], "sims": pd.Series(sims, batch.index, object)})

    for _ in range(most_rounds):
        pool = stored(pool, "pools")
        asked = pool.select("query", "code", F.explode(F.arrays_zip("ids", "fresh")).alias("e")).where("e.fresh") \
                    .select("query", "code", F.col("e.ids").alias("place"))
        if asked.isEmpty():
            break
        seen = asked.join(lists, "place").mapInPandas(look, "node bigint, ids array<bigint>, sims array<float>") \
                    .withColumn("fresh", F.transform("ids", lambda _: F.lit(True)))
        old = pool.select(F.col("query").alias("node"), "ids", "sims", F.transform("ids", lambda _: F.lit(False)).alias("fresh"))
        pool = _merge(old.unionByName(seen), POOL).withColumnRenamed("node", "query").join(pool.select("query", "code"), "query")
    return pool.select("query", F.explode("ids").alias("id"))


def nearest(vectors: DataFrame, every: int, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row whose key is divisible by `every`, its `k` nearest others by inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    original vectors in double precision; equal scores are ordered by vec_id.
    Vectors that are null, zero or of another length than most, and those with
    null or infinite components, take no part. With fewer others than `k` all
    that the search finds are returned. A repeated key counts as often as its
    vectors differ.
    """
    rows = stored(usable(vectors, key, vector).distinct(), "vectors")
    kinds = stored(rows.select(F.xxhash64("vec").alias("node"), "vec").dropDuplicates(["node"]), "vector-kinds")
    same = Window.partitionBy("node").orderBy("vec_id")
    named = rows.select("vec_id", F.xxhash64("vec").alias("node"))
    # More than k equal vectors can't all be among the k nearest: the smallest ids come first.
    members = named.withColumn("turn", F.row_number().over(same)).where(F.col("turn") <= k + 1).drop("turn")
    codes = stored(_codes(kinds), "codes")
    asking = named.where(F.col("vec_id") % every == 0)
    asked = codes.join(asking.select("node").distinct(), "node", "left_semi")
    starts = asked.select(F.col("node").alias("query"), "code", F.col("node").alias("start"))
    longest = kinds.orderBy(F.desc(_length()), "node").limit(LONGEST).select(F.col("node").alias("id"))
    pools = walk(neighbour_graph(codes), codes, starts).unionByName(starts.select("query").crossJoin(F.broadcast(longest))).distinct()
    product = F.aggregate(F.zip_with("q.vec", "c.vec", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pools.join(kinds.alias("q"), F.col("query") == F.col("q.node")).join(kinds.alias("c"), F.col("id") == F.col("c.node")) \
                  .select("query", "id", product.alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.join(asking.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "query") \
                 .join(members.withColumnRenamed("node", "id"), "id").where("vec_id <> query_id") \
                 .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
                 .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest(read_parquet_table(spark, tables_dir, "embeddings"), every=20, k=20)
