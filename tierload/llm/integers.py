"""Vectors of whole numbers, with distances between them that are exact.

A product of float matrices is fast, but only exact while every sum stays below
2^53. So numbers too large for that are cut into limbs, groups of bits whose
products stay below it; the parts are put together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierload.llm.common import column

EXACT = 1 << 53         # floats hold every whole number up to this one
LARGEST = 1 << 24       # components are held to this; squared distances of 8,192 components then fit into 64 bits


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, label: str | None = None) -> DataFrame:
    """(vec_id, vec, label): each component x as floor(scale * x), without vectors that are null or hold null or non-finite ones.

    Numbers beyond 2^24 either way count as 2^24. `label` is any column that the rows carry along.
    """
    wide = F.lit(float(LARGEST))
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(column(vectors, key).alias("vec_id"), column(vectors, vector).cast("array<double>").alias("vec"),
                          column(vectors, label).alias("label") if label else F.lit(None).cast("string").alias("label"))
    return rows.where(F.col("vec").isNotNull() & F.forall("vec", good)) \
               .withColumn("vec", F.transform("vec", lambda x: F.greatest(-wide, F.least(wide, F.floor(x * scale))).cast("int")))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y.T of 64-bit integers by products of floats, exact as long as the result fits into 64 bits."""
    room = EXACT // (max(1, x.shape[1]) * max(1, int(np.abs(y).max(initial=0))))
    bits = max(1, room.bit_length() - 1)
    right, out, shift = y.T.astype(float), np.zeros((len(x), len(y)), np.int64), 0
    while np.abs(x).max(initial=0) > room:
        out += ((x & ((1 << bits) - 1)).astype(float) @ right).astype(np.int64) << shift
        x, shift = x >> bits, shift + bits
    return out + ((x.astype(float) @ right).astype(np.int64) << shift)


def distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each row of `x` to each of `centers`."""
    return (x * x).sum(1)[:, None] - 2 * products(x, centers) + (centers * centers).sum(1)


def sums_by(group: np.ndarray, x: np.ndarray, groups: int) -> np.ndarray:
    """Per group number, how many rows of `x` it has, followed by their sum."""
    member = (group == np.arange(groups)[:, None]).astype(np.int64)
    return np.hstack([member.sum(1)[:, None], products(member, np.ascontiguousarray(x.T))])


def table_sums(rows: DataFrame, of_batch, shape: Sequence[int]) -> np.ndarray:
    """The sum of `of_batch(record batch)`, an array of integers of this shape, over all of `rows`.

    Each task adds up its own batches, so what is shuffled and fetched is as large as the result.
    """
    size = int(np.prod(shape))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += of_batch(batch).ravel()
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

    out = np.zeros(size, np.int64)
    for r in rows.mapInArrow(add, "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r["place"]] = r["value"]
    return out.reshape(shape)
