"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate, its target share of the corpus over its
present share. A document's number of copies is drawn from the Poisson
distribution with that mean by inverting its distribution function at a number
hashed from the seed and the document, so the draw needs no state, no order and
no second pass, and a re-run task draws the same again. Copies are then dealt
to partitions and ordered by another hash, which mixes the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import BROADCAST_BYTES, column, free_name, stored, uniform
from tierload.sources.tables import read_parquet_table


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function of mean `rate` at 0, 1, 2, ... until it rounds to 1.

    Probabilities are followed as logarithms, so large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])) \
            .otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                 source: str = "source", text: str = "text") -> DataFrame:
    """Repetition rate per source: (source, rate), measured in characters of text.

    `weights` are target shares (any scale); a source they do not name gets
    none. Without them the target share of a source is its present share to the
    power `flatten`: 1 keeps the mix, 0 makes all sources equal. The rates keep
    the corpus at its present size on average.
    """
    size = stored(docs.groupBy(column(docs, source).alias("source")).agg(
        F.sum(F.coalesce(F.length(column(docs, text)), F.lit(0)) + F.lit(1)).cast("double").alias("size")), "source-sizes")
    if weights is None:
        want = F.pow("size", F.lit(float(flatten)))
    elif weights:
        wanted = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        want = F.coalesce(F.try_element_at(wanted, F.coalesce("source", F.lit(""))), F.lit(0.0))
    else:
        raise ValueError("weights name no source")
    all_size, all_want = size.agg(F.sum("size"), F.sum(want)).first()
    scale = (all_size or 0.0) / all_want if all_want else 0.0
    return size.select("source", (want * scale / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 17,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The corpus with each document repeated as its source's rate asks, in random order.

    Returns all columns of `docs` and `copy` (int, from 0). A document whose
    draw is 0 is absent; that is how a source shrinks. Rows with a null source
    form a source of their own; null and empty texts count as one character; a
    row with a null key is drawn by its text; rows equal in the key are drawn
    alike. An empty table stays empty. If `docs` has a column `copy`, the new
    one gets underscores appended.
    """
    rates = stored(source_rates(docs, weights, flatten, source, text)
                   .withColumn("steps", poisson_steps(F.col("rate"))), "source-rates")
    size = rates.agg(F.sum(F.coalesce(F.length("source"), F.lit(0)) * 4 + F.size("steps") * 8 + 64)).first()[0] or 0
    near, steps, copy = free_name(docs, "mix_source"), free_name(docs, "mix_steps"), free_name(docs, "copy")
    rates = rates.select(F.col("source").alias(near), F.col("steps").alias(steps))
    if size <= BROADCAST_BYTES:
        rates = F.broadcast(rates)
    row = (column(docs, key), F.when(column(docs, key).isNull(), column(docs, text)))
    copies = F.size(F.filter(F.col(steps), lambda p: p <= uniform(F.lit(seed), *row)))
    out = docs.join(rates, column(docs, source).eqNullSafe(F.col(near))) \
              .withColumn(steps, copies).where(F.col(steps) > 0) \
              .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col(steps) - 1))).drop(near, steps)
    place = free_name(out, "mix_place")
    return out.withColumn(place, F.xxhash64(F.lit(seed + 1), *row, column(out, copy))) \
              .repartition(F.col(place)).sortWithinPartitions(place).drop(place)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table with its sources moved halfway (on a log scale) towards equal shares."""
    return mix_sources(read_parquet_table(spark, tables_dir, "documents"))
