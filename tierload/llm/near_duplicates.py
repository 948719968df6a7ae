"""Near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles, each weighted by how often it
occurs. Every shingle sends arrivals of a Poisson process whose rate is its
weight; an arrival hits a register drawn at random, and a register keeps the
shingle that hit it first. Two documents agree in a register with a chance
equal to their probability Jaccard similarity. A shingle stops as soon as its
next arrival is later than all registers' first ones, so a document costs about
its own length plus a constant. Bands of registers give the buckets in which
candidates meet, and candidates are verified on their full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column, row_key, sized, stored
from tierload.llm.links import linked_classes, similar_pairs
from tierload.llm.words import Words, blocks, mix
from tierload.sources.tables import read_parquet_table

SHINGLE = 5             # words
SIMILARITY = 0.8
REGISTERS = 512         # all of them estimate similarity, the first BANDS * BAND find candidates
BANDS, BAND = 42, 6     # documents of similarity 0.8 share a band all but 3 times in a million
SKETCH_BITS = 4         # of each register are kept to tell pairs that cannot be similar
_ID_BITS = 44


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of a block of texts; a text of fewer than five words is one shingle."""
    at = np.flatnonzero(words.whole(SHINGLE))
    texts, ids = np.searchsorted(words.firsts, at, "right") - 1, words.grams(SHINGLE)[at]
    sizes = np.diff(words.firsts)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(sizes == n)
        if len(short):
            texts, ids = np.concatenate([texts, short]), np.concatenate([ids, words.grams(n)[words.firsts[short]]])
    packed = np.sort(texts.astype(np.uint64) << np.uint64(_ID_BITS) | ids >> np.uint64(64 - _ID_BITS))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(packed)))
    return (packed[first] >> np.uint64(_ID_BITS)).astype(np.int64), packed[first] & np.uint64((1 << _ID_BITS) - 1), count


def registers(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The shingle (32 bits of it) that hits each register first, per text."""
    free = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full(n_texts * REGISTERS, free)  # arrival time above, shingle below
    seed, mark = mix(shingle), mix(shingle ^ np.uint64(0xA5A5A5A5)) & np.uint64(0xFFFFFFFF)
    time, rate, done, step = np.zeros(len(text)), weight.astype(float), 0, 1
    while len(text):
        number = np.arange(done + 1, done + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = mix(seed[:, None] + number)
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / rate[:, None]
        times = time[:, None] + np.cumsum(gap, axis=1)
        place = text[:, None] * REGISTERS + (mix(draw) & np.uint64(REGISTERS - 1)).astype(np.int64)
        packed = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mark[:, None]
        np.minimum.at(first, place.ravel(), packed.ravel())
        last = (first.reshape(n_texts, REGISTERS).max(1) >> np.uint64(32)).astype(np.uint32)
        latest = np.where(last == 0xFFFFFFFF, np.inf, last.view(np.float32).astype(float))
        time = times[:, -1]
        going = time <= latest[text]
        text, seed, mark, time, rate = text[going], seed[going], mark[going], time[going], rate[going]
        done, step = done + step, min(done + step, 256)
    return (first & np.uint64(0xFFFFFFFF)).reshape(n_texts, REGISTERS)


def _signatures(texts: list[str | None]) -> tuple[list, list]:
    """Buckets and sketch per text; both None for a text without words."""
    words = Words(texts)
    kept = registers(*shingles(words), len(texts))
    bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for j in range(BAND):
        bands = mix(bands ^ kept[:, j:BANDS * BAND:BAND])
    bits = np.concatenate([np.packbits((mix(kept) >> np.uint64(j) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                           for j in range(SKETCH_BITS)], axis=1)
    some = np.diff(words.firsts) > 0
    return ([b if s else None for b, s in zip(bands.view(np.int64), some)], [b if s else None for b, s in zip(bits, some)])


def probability_jaccard(x: np.ndarray, x_weight: np.ndarray, y: np.ndarray, y_weight: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets of sorted ids."""
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    # The sum over all elements of max(x', y' * ratio), from sums over the elements in order of x' / y'.
    ratio = x_weight[i] / y_weight[j]
    order = np.argsort(ratio)
    inner, xs, ys = ratio[order], x_weight[i][order], y_weight[j][order]
    only_x, only_y = x_weight.sum() - xs.sum(), y_weight.sum() - ys.sum()
    cut = np.searchsorted(inner, ratio, "left")
    x_above = only_x + xs.sum() - np.concatenate([[0], np.cumsum(xs)])[cut]
    y_below = only_y + np.concatenate([[0], np.cumsum(ys)])[cut]
    return float(np.sum(x_weight[i] / (x_above + ratio * y_below)))


def similarity(a: str | None, b: str | None) -> float:
    """Probability Jaccard similarity of the shingles of two texts."""
    text, ids, count = shingles(Words([a, b]))
    cut = int(np.searchsorted(text, 1))
    return probability_jaccard(ids[:cut], count[:cut].astype(float), ids[cut:], count[cut:].astype(float))


def can_be_similar(threshold: float) -> Callable[[Column, Column], Column]:
    """Whether two sketches differ in no more registers than `threshold` leaves unequal, and four standard deviations."""
    apart = (1 - threshold) * (1 - 0.5 ** SKETCH_BITS)
    most = int(REGISTERS * apart + 4 * (REGISTERS * apart * (1 - apart)) ** 0.5)
    words = REGISTERS // 64

    def close(x: Column, y: Column) -> Column:
        unequal = [reduce(Column.bitwiseOR, [x[i + j * words].bitwiseXOR(y[i + j * words]) for j in range(SKETCH_BITS)]) for i in range(words)]
        return sum(map(F.bit_count, unequal)) <= most

    return close


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """The class of each document: documents linked by a similarity of `threshold` or more, directly or in a chain.

    Returns per row of `docs`: row (its key, see `row_key`), doc_id, class_id
    (the smallest doc_id of the class) and kept (whether it is the one document
    of its class to keep). Equal texts are one class. Null texts are alike, and
    so are texts without words only if equal. Case and punctuation do not count.
    Rows equal in key and text have the same result. An empty table gives none.
    """
    kind = dict(docs.select(column(docs, key).alias("doc_id")).dtypes)["doc_id"]
    rows = docs.select(row_key(docs, key, text).alias("row"), column(docs, key).alias("doc_id"),
                       row_key(docs, text).alias("node"), column(docs, text).alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in blocks(batch["text"].tolist()):
                part = batch.iloc[a:z]
                buckets, sketch = _signatures(part["text"].tolist())
                yield part[["row", "doc_id", "node"]].assign(buckets=pd.Series(buckets, part.index, object),
                                                             sketch=pd.Series(sketch, part.index, object))

    signed = stored(rows.mapInPandas(sign, f"row bigint, doc_id {kind}, node bigint, buckets array<bigint>, sketch array<bigint>"), "signatures")

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)

    def verify(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, rows.select("node", "text"), lambda a, b: alike(a, b) >= threshold)

    classes = linked_classes(signed.select("node", "buckets", "sketch"), verify, can_be_similar(threshold))
    labelled = signed.select("row", "doc_id", "node").join(sized(classes, 24), "node", "left") \
                     .select("row", "doc_id", F.coalesce("root", "node").alias("class"))
    firsts = labelled.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return labelled.join(firsts, "class").select("row", "doc_id", "class_id", (F.col("row") == F.col("first.row")).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns; of repeated rows one stays."""
    kept = near_duplicates(docs, key, text, threshold).where("kept").select(F.col("row").alias("kept_row")).distinct()
    row = row_key(docs, key, text)
    names = docs.columns
    found = docs.select(F.struct(*[column(docs, c) for c in names]).alias("doc"), row.alias("row")) \
                .join(stored(kept, "kept-rows"), F.col("row") == F.col("kept_row"), "left_semi")
    return found.groupBy("row").agg(F.first("doc").alias("doc")).select("doc.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_parquet_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "kept")
