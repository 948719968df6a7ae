"""Language identification as a mixture of languages.

Each language is a distribution over hashed four-byte n-grams, learned from
labelled documents. A document's n-grams are taken as drawn from a mixture of
these distributions, and expectation-maximisation estimates the proportions.
The set of languages is then grown from the strongest on: a further language is
taken only if the gain in likelihood exceeds a penalty that grows with the
number of n-grams, so a few borrowed words do not make a document bilingual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column, uniform
from tierload.sources.tables import read_parquet_table

BUCKETS = 1 << 16       # n-gram hash buckets
PER_LANGUAGE = 3000     # labelled documents per language to learn from, on average
STEPS = 12              # of expectation-maximisation
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")  # also finds numerals such as a half, see `has_letters`
_bytes = np.arange(256)
_PLAIN = np.where((_bytes >= 128) | ((_bytes >= 97) & (_bytes <= 122)), _bytes, 32).astype(np.uint32)


def has_letters(text: str | None) -> bool:
    return any(m.group().isalpha() for m in _LETTER.finditer(text or ""))


def gram_codes(text: str | None) -> np.ndarray:
    """Buckets of the four-byte n-grams of a text in lower case, with all but letters as spaces."""
    data = np.frombuffer(f"  {text or ''}  ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    b = _PLAIN[data]
    b = b[np.concatenate([[True], (b[1:] != 32) | (b[:-1] != 32)])]  # one space between words
    if len(b) < 4:
        b = np.pad(b, (0, 4 - len(b)), constant_values=32)
    code = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Names of the languages and, per n-gram bucket, its probability in each of them."""

    names: list[str]
    table: np.ndarray  # (BUCKETS, languages)

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first; none if it has no letters."""
        if not self.names or not has_letters(text):
            return []
        codes = gram_codes(text)
        if len(codes) > BUCKETS:
            n = np.bincount(codes, minlength=BUCKETS)
            codes = np.flatnonzero(n)
            n = n[codes].astype(np.float32)
        else:
            n = np.ones(len(codes), np.float32)
        p = self.table[codes]
        share, _ = _estimate(p, n)
        order = np.argsort(-share, kind="stable")
        chosen, share_of, fit = order[:1], np.ones(1), float(n @ np.log(p[:, order[0]]))
        for k in range(1, len(order)):
            wider = order[:k + 1]
            shares, better = _estimate(p[:, wider], n)
            if better - fit <= 4 * np.log(n.sum()):  # neighbouring n-grams share bytes: one in four is new
                break
            chosen, share_of, fit = wider, shares, better
        best = sorted(zip(-share_of, chosen))
        return [(self.names[i], float(-s)) for s, i in best]

    def known(self, text: str | None) -> float:
        """The share of a text's n-grams that its languages explain, beside a source that draws all n-grams alike."""
        if not self.names or not has_letters(text):
            return 0.0
        n = np.bincount(gram_codes(text), minlength=BUCKETS)
        codes = np.flatnonzero(n)
        p = np.hstack([self.table[codes], np.full((len(codes), 1), 1 / BUCKETS, np.float32)])
        return 1 - float(_estimate(p, n[codes].astype(np.float32))[0][-1])


def _estimate(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    share = np.full(p.shape[1], 1 / p.shape[1], np.float32)
    total = n.sum()
    for _ in range(STEPS):
        share = share * ((n / (p @ share)) @ p) / total
    return share / share.sum(), float(n @ np.log(p @ share))


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about `per_language` documents of each language, chosen by a hash of their key.

    Rows with a null language or text are not used. All n-grams of the chosen
    documents are counted on the executors; only the table comes to the driver.
    """
    rows = labelled.select(column(labelled, key).alias("key"), column(labelled, text).alias("text"),
                           column(labelled, lang).cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    part = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))])
    chosen = rows.where(uniform(F.lit("languages"), F.col("key")) < part[F.col("lang")])
    tasks = max(1, -(-min(sum(sizes.values()), per_language * len(sizes)) // 2000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                seen[name] = seen.get(name, 0) + np.bincount(gram_codes(body), minlength=BUCKETS)
        for name, n in seen.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": n[at]})

    counts = chosen.select("lang", "text").repartition(tasks).mapInPandas(count, "lang string, bucket int, n bigint") \
                   .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    names = sorted(sizes)
    table = np.zeros((BUCKETS, len(names)))
    table[counts["bucket"], [names.index(x) for x in counts["lang"]]] = counts["n"]
    everywhere = table.sum(1, keepdims=True) + 0.5
    table += 20_000 * everywhere / everywhere.sum()  # unseen n-grams follow all languages together
    return LanguageModel(names, (table / table.sum(0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred (the largest share, ties by name), score (that share) and lang_mix (lang, share).

    A null text, one without letters, or a model without languages gives `und`,
    0 and an empty mix. Columns of `docs` with these names are replaced; all
    others are kept, in all rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def mixture(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": n, "share": s} for n, s in shared.value.mixture(t)] for t in texts], dtype=object)

    return docs.withColumn("lang_mix", mixture(column(docs, text))).withColumns({
        "lang_pred": F.coalesce(F.try_element_at("lang_mix", F.lit(1))["lang"], F.lit(UNKNOWN)),
        "score": F.coalesce(F.try_element_at("lang_mix", F.lit(1))["share"], F.lit(0.0))})


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by CRC-32 of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """A model of the documents' languages that leaves the held-out quarter unseen."""
    return learn_languages(docs.where(~held_out(F.col("doc_id"))))


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """The documents of which one known language holds at least the share `least`, with their own columns.

    What no known language explains, such as another script or encoded data, counts as part of the document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.known(t) for t in texts], dtype=float)

    found = identify_languages(docs.select(F.struct("*").alias("doc"), column(docs, "text").alias("text")), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") * known("text") >= least)).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_parquet_table(spark, tables_dir, "documents")
    out = identify_languages(docs.select("doc_id", "text"), learn_from_documents(docs))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_mix")
