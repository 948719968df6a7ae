"""Toxicity grades by cumulative-link ordinal regression.

A text is a sparse vector: which words and which five-letter pieces of words
occur in it. One weight per feature is shared by all grades; ordered thresholds
along the weighted sum tell a grade from the next. The result is the expected
grade, so a text between two grades gets a value between them.

Pieces of words catch inflected and disguised forms. Only features whose
presence shifts the mean grade far beyond chance are kept, so a long harmless
text does not gather points by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column, stored, uniform
from tierload.llm.words import IS_WORD, LOWER, Words, blocks, mix
from tierload.sources.tables import read_parquet_table

PER_GRADE = 4000        # labelled documents per grade to learn from, on average
LEAST_DOCUMENTS = 5     # in which a feature must occur
LEAST_SHIFT = 5.0       # of a feature's mean grade from that of all, in standard errors
PIECE = 5
TABLE_BITS = 22


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every word and word piece of a block of texts, with repeats."""
    words = Words(texts)
    plain = np.where(IS_WORD[words.raw], LOWER[words.raw], 32).astype(np.uint64)
    size = max(0, len(plain) - PIECE + 1)
    code = np.zeros(size, np.uint64)
    for j in range(PIECE):
        code = code << np.uint64(8) | plain[j:j + size]
    # A piece lies in one word; a space may only stand before or after it.
    gaps = np.concatenate([[0], np.cumsum(plain == 32)])
    at = np.flatnonzero(gaps[PIECE - 1:PIECE - 1 + size] == gaps[1:1 + size])
    ends = np.cumsum([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts])
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(words.firsts)), np.searchsorted(ends, at, "right")])
    return text, np.concatenate([words.hashes, mix(code[at])])


@dataclass
class OrdinalModel:
    """Grades in order, the thresholds between them, and the features (sorted) with their weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << TABLE_BITS, bool)  # a quick first test for the many features that have no weight
        self._maybe[self.features & np.uint64((1 << TABLE_BITS) - 1)] = True

    def match(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text, index of a model feature), each once."""
        text, feature = features(texts)
        some = np.flatnonzero(self._maybe[feature & np.uint64((1 << TABLE_BITS) - 1)])
        text, feature = text[some], feature[some]
        at = np.minimum(np.searchsorted(self.features, feature), max(0, len(self.features) - 1))
        same = self.features[at] == feature if len(self.features) else np.zeros(len(feature), bool)
        both = np.unique(text[same] * max(1, len(self.features)) + at[same])
        return both // max(1, len(self.features)), both % max(1, len(self.features))

    def expected(self, score: np.ndarray) -> np.ndarray:
        """Expected grade for sums of weights."""
        above = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))
        return self.grades[0] + above @ np.diff(self.grades)

    def severity(self, texts: list[str | None]) -> np.ndarray:
        text, at = self.match(texts)
        return self.expected(np.bincount(text, self.weights[at], len(texts)))


def fit_ordinal(row: np.ndarray, at: np.ndarray, n_features: int, grade: np.ndarray, importance: np.ndarray, n_grades: int,
                steps: int = 600, rate: float = 0.05, shrink: float = 2e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model of binary features (row, at)."""
    weights, share = np.zeros(n_features), importance / importance.sum()
    below = np.cumsum(np.bincount(grade, share, n_grades))[:-1].clip(1e-6, 1 - 1e-6)
    thresholds = np.log(below / (1 - below))
    first = second = np.zeros(n_features + n_grades - 1)
    n = len(grade)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[at], n)
        under = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]), -50, 50)))
        low, high = under[np.arange(n), grade], under[np.arange(n), grade + 1]
        low, high = np.where(grade == 0, 0, low), np.where(grade == n_grades - 1, 1, high)
        chance = np.maximum(high - low, 1e-12)
        slope = np.bincount(at, (share * (1 - high - low))[row], n_features) + shrink * weights
        moves = (np.bincount(grade, share * low * (1 - low) / chance, n_grades)[1:]
                 - np.bincount(grade, share * high * (1 - high) / chance, n_grades)[:-1])
        slope = np.concatenate([slope, moves])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        change = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, thresholds = weights - change[:n_features], np.maximum.accumulate(thresholds - change[n_features:])
    return weights, thresholds


def learn_severity(docs: DataFrame, labels: DataFrame, grade: str, key: str = "doc_id", text: str = "text",
                   per_grade: int = PER_GRADE) -> OrdinalModel:
    """Learn from about `per_grade` labelled documents of each grade, chosen by a hash of their key.

    Documents with a null key, text or grade are not used. Rarer choices weigh
    more, so the model knows how frequent each grade is among all labels.
    """
    known = labels.select(column(labels, key).alias("key"), column(labels, grade).cast("double").alias("grade")) \
                  .where("key is not null and grade is not null").distinct()
    sizes = dict(known.groupBy("grade").count().orderBy("grade").collect())
    grades = np.array(list(sizes))
    if len(grades) < 2:
        return OrdinalModel(grades if len(grades) else np.zeros(1), np.zeros(0), np.zeros(0, np.uint64), np.zeros(0))
    part = F.create_map(*[F.lit(x) for g, n in sizes.items() for x in (g, min(1.0, per_grade / n))])
    chosen = stored(known.where(uniform(F.lit("severity"), F.col("key")) < part[F.col("grade")]), "labelled-keys")
    rows = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text")).where("text is not null")
    tasks = max(1, per_grade * len(grades) // 500)
    sample = stored(rows.join(F.broadcast(chosen), "key").select("grade", "text").repartition(tasks), "labelled-texts")

    def occurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in blocks(batch["text"].tolist()):
                found = pd.DataFrame(dict(zip(("text", "feature"), features(batch["text"].iloc[a:z].tolist())))).drop_duplicates()
                marks = batch["grade"].to_numpy()[a:z][found["text"]]
                sums = pd.DataFrame({"feature": found["feature"].to_numpy().view(np.int64), "n": 1, "grades": marks})
                yield sums.groupby("feature", as_index=False).sum()

    mean, spread = sample.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if not spread:
        return OrdinalModel(grades[:1], np.zeros(0), np.zeros(0, np.uint64), np.zeros(0))
    shift = F.abs(F.col("grades") - F.col("n") * mean) / (F.sqrt("n") * spread)
    telling = sample.mapInPandas(occurring, "feature bigint, n bigint, grades double") \
                    .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("grades").alias("grades")) \
                    .where((F.col("n") >= LEAST_DOCUMENTS) & (shift >= LEAST_SHIFT)) \
                    .select("feature").toArrow()  # at most what the bounded sample of labelled texts holds
    model = OrdinalModel(grades, np.zeros(len(grades) - 1), np.sort(telling["feature"].to_numpy().view(np.uint64)), np.zeros(len(telling)))

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in blocks(batch["text"].tolist()):
                text, at = model.match(batch["text"].iloc[a:z].tolist())
                own = np.split(at, np.searchsorted(text, np.arange(1, z - a)))
                yield pd.DataFrame({"grade": batch["grade"].iloc[a:z].to_numpy(), "at": own})

    table = sample.mapInPandas(rows_of, "grade double, at array<int>").toArrow().to_pandas()
    grade_no = np.searchsorted(grades, table["grade"].to_numpy())
    row = np.repeat(np.arange(len(table)), table["at"].map(len))
    at = np.concatenate([*table["at"], np.zeros(0, np.int64)]).astype(np.int64)
    rarity = np.array([max(1.0, n / per_grade) for n in sizes.values()])
    model.weights, model.thresholds = fit_ordinal(row, at, len(model.features), grade_no, rarity[grade_no], len(grades))
    return model


def grade_severity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """`docs` with `severity`, the expected grade of each text.

    A null text, and one without any telling feature, gets what the grades'
    frequencies alone suggest. All rows stay; a column named severity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series(np.concatenate([np.zeros(0), *[shared.value.severity(values[a:z]) for a, z in blocks(values)]]))

    return docs.withColumn("severity", severity(column(docs, text)))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity of every document, learned from the labelled ones; toxic from half a grade on."""
    docs = read_parquet_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_severity(docs, read_parquet_table(spark, tables_dir, "labels"), "toxic")
    return grade_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
