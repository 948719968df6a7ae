"""Benchmark decontamination by winnowing.

A benchmark item counts as present in a document where 13 consecutive words of
it occur (an item of fewer words: where all of it occurs). Of every run of 13
words, winnowing keeps the smallest hash among its word 8-grams. Equal runs
keep equal hashes, so every shared run shows up as an equal fingerprint,
though only about two in seven positions are kept. Fingerprints of documents
are joined with those of the items; each carries the few words around it, which
is enough to extend the match to every run of 13 that holds it, word by word.

Document fingerprints are first looked up in a bitmap of fixed size that marks
the items' fingerprints, so what is shuffled follows the matches, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierload.llm.common import column, free_name, row_key, sized, stored
from tierload.llm.words import Words, blocks
from tierload.sources.tables import read_parquet_table

RUN = 13                # words that must be shared
GRAM = 8                # words per fingerprint
AROUND = RUN - GRAM     # words on either side that a run holding the fingerprint can reach
BITMAP_BITS = 24        # the bitmap has two to this many bits
HIT = "struct<n:int,print:bigint,at:int,back:int,words:array<string>>"


def _winnow(words: Words) -> np.ndarray:
    """Positions of the 8-grams that are smallest in some run of 13 words of one text."""
    grams, whole = words.grams(GRAM), words.whole(RUN)
    size, steps = len(whole), RUN - GRAM + 1
    if not size:
        return np.zeros(0, np.int64)
    least = grams[:size].copy()
    for j in range(1, steps):
        np.minimum(least, grams[j:j + size], out=least)
    kept = np.zeros(len(grams), bool)
    for j in range(steps):
        kept[j:j + size] |= whole & (grams[j:j + size] == least)
    return np.flatnonzero(kept)


def _prints(words: Words, lengths: list[int], bitmap: np.ndarray | None) -> list[list[dict]]:
    """Fingerprints per text: winnowed ones (n = 0), and whole runs of each of `lengths` words."""
    found: list[list[dict]] = [[] for _ in range(len(words.firsts) - 1)]
    for n in [0, *lengths]:
        grams = words.grams(n or GRAM)
        at = np.flatnonzero(words.whole(n)) if n else _winnow(words)
        values = grams[at]
        if bitmap is not None:
            bit = values & np.uint64((1 << BITMAP_BITS) - 1)
            seen = (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            at, values = at[seen], values[seen]
        texts = np.searchsorted(words.firsts, at, "right") - 1
        for p, t, value in zip(at.tolist(), texts.tolist(), values.view(np.int64).tolist()):
            low, high = int(words.firsts[t]), int(words.firsts[t + 1])
            a, z = (p, p + n) if n else (max(low, p - AROUND), min(high, p + RUN))
            found[t].append({"n": n, "print": value, "at": p - low, "back": p - a, "words": words.spell(a, z)})
    return found


def _item_prints(items: DataFrame) -> DataFrame:
    """(item, n, print, item_back, item_words) for items (item, text): their fingerprints, or their whole run if short."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in blocks(batch["text"].tolist()):
                part = batch.iloc[a:z]
                words = Words(part["text"].tolist())
                n = np.diff(words.firsts)
                hits = _prints(words, sorted({int(x) for x in n if 0 < x < RUN}), None)
                hits = [[h for h in own if h["n"] in (0, size)] for own, size in zip(hits, n)]
                yield pd.DataFrame({"item": part["item"], "hits": pd.Series(hits, part.index, object)})

    found = items.mapInPandas(scan, f"item string, hits array<{HIT}>").select("item", F.explode("hits").alias("h"))
    return found.select("item", F.col("h.n").alias("n"), F.col("h.print").alias("print"),
                        F.col("h.back").alias("item_back"), F.col("h.words").alias("item_words"))


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document lie in a run shared with a benchmark item.

    Returns per row of `docs`: row (its key, see `row_key`), doc_id, n_words,
    n_hit (words in shared runs) and items (sorted ids, as text, of the items
    found). Null and empty texts have no words; repeated rows are judged alike;
    items without words are never found; an item without an id is listed as
    empty text. With no items or no documents the result has no hits or no rows.
    """
    spark = docs.sparkSession
    prints = stored(_item_prints(items.select(F.coalesce(column(items, item_key).cast("string"), F.lit("")).alias("item"),
                                              column(items, item_text).alias("text"))), "item-prints")
    lengths = sorted(r["n"] for r in prints.where("n > 0").select("n").distinct().collect())
    bit = F.col("print").bitwiseAND((1 << BITMAP_BITS) - 1)
    marks = prints.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")) \
                  .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in blocks(batch["text"].tolist()):
                part = batch.iloc[a:z]
                words = Words(part["text"].tolist())
                hits = _prints(words, lengths, shared.value)
                yield part[["row", "doc_id"]].assign(n_words=np.diff(words.firsts), hits=pd.Series(hits, part.index, object))

    kind = dict(docs.select(column(docs, key).alias("doc_id")).dtypes)["doc_id"]
    seen = docs.select(row_key(docs, key, text).alias("row"), column(docs, key).alias("doc_id"), column(docs, text).alias("text")) \
               .mapInPandas(scan, f"row bigint, doc_id {kind}, n_words bigint, hits array<{HIT}>")
    seen = stored(seen, "document-prints")

    hits = seen.select("row", F.explode("hits").alias("h")).select("row", "h.*").distinct()
    pairs = hits.join(sized(prints, 400), ["n", "print"])
    ahead = _equal_run(F.expr("slice(words, back + 1, size(words))"), F.expr("slice(item_words, item_back + 1, size(item_words))"))
    behind = _equal_run(F.expr("reverse(slice(words, 1, back))"), F.expr("reverse(slice(item_words, 1, item_back))"))
    runs = pairs.withColumn("ahead", ahead).withColumn("behind", behind) \
                .where(F.when(F.col("n") > 0, F.col("ahead") == F.col("n")).otherwise(F.col("ahead") + F.col("behind") >= RUN)) \
                .select("row", "item", (F.col("at") - F.col("behind")).alias("start"), (F.col("at") + F.col("ahead")).alias("end"))
    runs = stored(runs, "shared-runs")
    found = runs.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    spans = runs.groupBy("row", "start").agg(F.max("end").alias("end"))
    past = F.max("end").over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    covered = spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(past, "start")))) \
                   .groupBy("row").agg(F.sum("new").alias("n_hit"))
    both = stored(found.join(covered, "row"), "contamination")
    return seen.select("row", "doc_id", "n_words").join(sized(both, 200), "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least a twentieth of the words lie in shared runs."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    row = free_name(docs, "row")
    bad = stored(contamination(docs, items, key, text).where(is_contaminated()).select(F.col("row").alias(row)).distinct(), "contaminated")
    return docs.join(sized(bad, 16), row_key(docs, key, text) == F.col(row), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document against every benchmark item."""
    found = contamination(read_parquet_table(spark, tables_dir, "documents"), read_parquet_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
