"""Exact k-means that reads again only the vectors whose cluster may have changed.

From time to time all vectors are compared with all centroids. That pass stores
each vector's cluster and its slack: how much further off its second nearest
centroid is than its nearest. Once the centroids have moved, a vector still
belongs to its cluster if the slack exceeds what its own centroid may have moved
away from it and what any other may have come nearer.

A centroid's full drift would be a safe limit for the latter, but a loose one.
The vectors of a cluster lie in a sphere, and a centroid only comes nearer to
them as far as it moves towards that sphere. The widest angle at which any point
of the sphere can lie ahead is found in the plane of the sphere's centre and the
centroid's path. Rows are stored in order of slack, so the filter for those in
doubt skips most of the file; they are compared exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import stored
from tierload.llm.integers import distances, matrix, sums_by, table_sums, whole_vectors
from tierload.sources.tables import read_parquet_table

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024            # steps per unit of a component
SEED = 3
PIECES = 16             # of a centroid's path, each with its own angle


def approach(sphere: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """At most how much nearer a centroid comes to any point of a sphere by moving from `old` to `new`; negative if it leaves all behind.

    Moving a little way d brings it nearer to a point by d times the cosine of the
    angle between its path and the point. That angle only grows along the path, so
    the one at the start of each piece is a safe limit for the piece.
    """
    path = new - old
    drift = float(np.linalg.norm(path))
    if drift == 0:
        return 0.0
    nearer = 0.0
    for i in range(PIECES):
        to = sphere - (old + path * (i / PIECES))
        away = float(np.linalg.norm(to))
        if away <= radius:
            nearer += 1
        else:
            centre = np.arccos(np.clip(to @ path / (away * drift), -1, 1))
            nearer += np.cos(max(0.0, centre - np.arcsin(radius / away)))
    return drift * nearer / PIECES


@dataclass(frozen=True)
class Assigned:
    """All vectors as they were assigned to `centers`: stored rows (vec_id, vec, cluster, slack), and what each cluster holds."""

    rows: DataFrame
    centers: np.ndarray
    radius: np.ndarray
    sums: np.ndarray        # per cluster, how many vectors it has, followed by their sum

    def needed(self, centers: np.ndarray) -> np.ndarray:
        """Per cluster, the slack above which its vectors have kept their cluster now that the centroids are at `centers`."""
        old, new = self.centers.astype(float), centers.astype(float)
        out = np.full(len(old), -1.0)
        for i in range(len(old)):
            others = [approach(old[i], self.radius[i], old[j], new[j]) for j in range(len(old)) if j != i]
            if others:
                out[i] = np.linalg.norm(new[i] - old[i]) + max(others)
        # Rounding of floats must never make a vector look safe.
        return out + 1e-9 * (1 + np.abs(old).max() + np.abs(new).max() + self.radius.max()) * old.shape[1]

    def doubtful(self, centers: np.ndarray) -> Column:
        """Whether a vector may have changed its cluster."""
        out = F.lit(False)
        for i, slack in enumerate(self.needed(centers)):
            out = out | ((F.col("cluster") == i) & (F.col("slack") <= float(slack)))
        return out


def assign(rows: DataFrame, centers: np.ndarray) -> Assigned:
    """Compare every one of `rows` (vec_id, vec) with all of `centers`; of equally near ones the first counts."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(matrix(batch.column("vec")), centers)
            cluster = far.argmin(1)
            two = np.sqrt(np.sort(far, 1)[:, :2].astype(float))
            slack = two[:, 1] - two[:, 0] if len(centers) > 1 else np.full(len(far), np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vec"), pa.array(cluster.astype(np.int32)), pa.array(slack), pa.array(two[:, 0])],
                ["vec_id", "vec", "cluster", "slack", "far"])

    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, vec array<int>, cluster int, slack double, far double"
    out = stored(rows.select("vec_id", "vec").mapInArrow(nearest, schema).sortWithinPartitions("cluster", "slack"), "assigned")
    radius = np.zeros(len(centers))
    for r in out.groupBy("cluster").agg(F.max("far").alias("far")).collect():
        radius[r["cluster"]] = r["far"]
    sums = table_sums(out.select("vec", "cluster"), lambda b: sums_by(b.column("cluster").to_numpy(), matrix(b.column("vec")), len(centers)),
                      (len(centers), centers.shape[1] + 1))
    return Assigned(out, centers, radius, sums)


def _changes(doubtful: DataFrame, centers: np.ndarray) -> np.ndarray:
    """What the vectors in doubt add to the sums of their new clusters and take from those of their old ones."""

    def of_batch(batch: pa.RecordBatch) -> np.ndarray:
        x, old = matrix(batch.column("vec")), batch.column("cluster").to_numpy()
        new = distances(x, centers).argmin(1)
        moved = new != old
        return sums_by(new[moved], x[moved], len(centers)) - sums_by(old[moved], x[moved], len(centers))

    return table_sums(doubtful.select("vec", "cluster"), of_batch, (len(centers), centers.shape[1] + 1))


def _final(state: Assigned, centers: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) at `centers`; only vectors in doubt are compared with all of them."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cluster = matrix(batch.column("vec")), batch.column("cluster").to_numpy().copy()
            doubt = batch.column("doubt").to_numpy(zero_copy_only=False)
            cluster[doubt] = distances(x[doubt], centers).argmin(1)
            apart = x - centers[cluster]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array((apart * apart).sum(1))],
                                             ["vec_id", "cluster", "distance"])

    return state.rows.select("vec_id", "vec", "cluster", state.doubtful(centers).alias("doubt")) \
                .mapInArrow(finish, f"vec_id {dict(state.rows.dtypes)['vec_id']}, cluster int, distance bigint")


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
            components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Rows (vec_id, cluster, distance) and the final centroids, in whole numbers of 1/`scale`.

    Only vectors with exactly so many `components`, none null or non-finite, take
    part. The first centroids are the vectors whose ids have the smallest hashes
    with `seed` (null ids last; of equal ids, the smaller vector). An empty cluster keeps its centroid. Distances are squared.
    With fewer vectors than `clusters` there are as many clusters as vectors; repeated rows each count.
    """
    rows = whole_vectors(vectors, key, vector, scale).where(F.size("vec") == components).select("vec_id", "vec")
    rows = stored(rows, "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vec").limit(clusters).collect()
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, components), np.int64)
    centers = np.array([r["vec"] for r in first], np.int64)
    state = None
    for _ in range(rounds):
        doubtful = None if state is None else state.rows.where(state.doubtful(centers))
        if state is None or 2 * doubtful.count() > state.sums[:, 0].sum():
            state = assign(rows, centers)
            sums = state.sums
        else:
            sums = state.sums + _changes(doubtful, centers)
        count = sums[:, :1]
        centers = np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), centers)
    return _final(state or assign(rows, centers), centers), centers


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, the distances summed per cluster and over all, and a digest of its centroid."""
    found, centers = cluster(read_parquet_table(spark, tables_dir, "embeddings"))
    found = stored(found, "clusters")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    all_sum = found.agg(F.try_sum("distance")).first()[0]
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centers)], "cluster int, components string") \
                   .select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    # One row per cluster on either side.
    return found.join(F.broadcast(sums), "cluster").join(F.broadcast(digests), "cluster") \
                .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(all_sum).cast("bigint").alias("inertia"), "centroid_sha256")
