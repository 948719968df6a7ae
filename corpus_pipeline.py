"""The document corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns copies in training order.
`run` writes every stage to the cluster's shared folder, so a stage starts from
files and a lost executor never costs more than its own tasks. A stage's files
go once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column, forget, stored
from tierload.llm.decontaminate import without_contaminated
from tierload.llm.language import in_known_language, learn_from_documents
from tierload.llm.line_dedup import dedup_lines
from tierload.llm.mixing import mix_sources
from tierload.llm.near_duplicates import without_near_duplicates
from tierload.sources.tables import read_parquet_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those of which no known language holds a fair share."""
    return in_known_language(docs, learn_from_documents(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that repeat an earlier line, and documents of which nothing is left then; null texts stay. `n_chars` follows, if there."""
    out = dedup_lines(docs)
    removed = column(out, out.columns[-1])
    out = out.where((removed == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(removed == 0, F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*[column(docs, c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return without_contaminated(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents towards the target shares of their sources, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        forget(before)
    return docs
