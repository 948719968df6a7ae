"""Vectors compressed to a few bytes: one code per part, learned as exact k-means on whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. All distances are exact integers (see
`integers`), and of equally near entries the first counts, so codebooks and codes
do not depend on how the rows are divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import sized, stored
from tierload.llm.integers import distances, matrix, sums_by, table_sums, whole_vectors
from tierload.sources.tables import read_parquet_table

PARTS = 4
ENTRIES = 256           # per codebook; at most 256, as a code is one byte
ROUNDS = 4
SCALE = 1024            # steps per unit of a component


def _near(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and part, the first nearest entry and its squared distance."""
    far = [distances(part, book) for part, book in zip(np.split(x, len(books), 1), books)]
    code = np.stack([f.argmin(1) for f in far], 1)
    return code, np.stack([f[np.arange(len(x)), c] for f, c in zip(far, code.T)], 1)


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for stored `rows` (vec_id, vec) of one length, a multiple of `parts`.

    They start as the parts of the rows with the smallest vec_id (of equal ids, the
    smaller vector). In each round every entry becomes the mean, rounded down, of the
    parts nearest to it. Entries that are nearest to none stay. Without rows there are no entries.
    """
    first = rows.select("vec_id", "vec").orderBy(F.col("vec_id").asc_nulls_last(), "vec").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([r["vec"] for r in first], np.int64)
    books = np.stack(np.split(start, parts, 1))
    for _ in range(rounds):
        def of_batch(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            x = matrix(batch.column("vec"))
            code, _ = _near(x, books)
            return np.stack([sums_by(c, part, books.shape[1]) for c, part in zip(code.T, np.split(x, parts, 1))])

        sums = table_sums(rows.select("vec"), of_batch, (parts, books.shape[1], books.shape[2] + 1))
        count = sums[:, :, :1]
        books = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): one byte per part, and the squared distances to the entries summed over the parts."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, far = _near(matrix(batch.column("vec")), books)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                 pa.array(far.sum(1))], ["vec_id", "label", "code", "error"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(codes, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error bigint")


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector of whole numbers that a code stands for."""
    return np.concatenate([book[c] for c, book in zip(code, books)])


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str | None = None,
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """`encode`d rows and the codebooks learned from them.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors than the longest, or than a multiple of `parts`, count as
    if filled up with zeros. Repeated rows stay, and other columns play no part.
    """
    rows = whole_vectors(vectors, key, vector, scale, label)
    longest = rows.agg(F.max(F.size("vec"))).first()[0] or 1
    length = -(-max(longest, 1) // parts) * parts
    filled = F.concat("vec", F.array_repeat(F.lit(0), F.lit(length) - F.size("vec")))
    rows = stored(rows.withColumn("vec", filled), "whole-vectors")
    books = learn_codebooks(rows, parts, entries, rounds)
    return encode(rows, books), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding in hex, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, books = compress(read_parquet_table(spark, tables_dir, "embeddings"), label="label")
    codes = stored(codes, "vector-codes")
    per_label = stored(codes.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return codes.join(sized(per_label.withColumnRenamed("label", "of"), 64), F.col("label").eqNullSafe(F.col("of"))) \
                .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
