"""Upkeep of tables whose parts are replaced one by one: partner versions merged by key, history files merged by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.operators import versions as vs
from tierload.plans.loads import HISTORY_SCHEMA
from tierload.sources.parts import PART, PartedTable, compact

PARTNER_PARTS = 64
TARGET_BYTES = 128 * 1024 * 1024


def partner_table(root: str, schema: T.StructType, parts: int = PARTNER_PARTS) -> PartedTable:
    """The versioned partner table, divided by a hash of the partner id."""
    return PartedTable(root, schema, f"pmod(xxhash64({vs.PARTNER_KEY}), {parts})")


def merge_partners(spark: SparkSession, table: PartedTable, incoming: DataFrame, run_time: datetime,
                   after: int | None = None, version: int | None = None) -> None:
    """Merge partner changes into the table; only parts that hold an arriving partner are read and written.

    `after` and `version` make a merge repeatable: it starts from the table as
    it stood after one version and writes the other. Without changes nothing is written.
    """
    touched = [r[0] for r in incoming.select(table.part_of()).distinct().collect()]  # as many as the table has parts, at most
    if touched:
        table.replace(spark, vs.partner_merge(table.read(spark, touched, after), incoming, run_time), version=version)


def history_by_month(root: str) -> PartedTable:
    """The history table divided by the UTC month of loading."""
    return PartedTable(root, HISTORY_SCHEMA, "date_format(ins_gmt_ts, 'yyyy-MM')")


def compact_history(spark: SparkSession, table: PartedTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each load month into files near the target size.

    Returns per month: load_month, row_count, payload_bytes, and how many files it had before and has now.
    """
    count = lambda name: table.files(spark).groupBy(PART).agg(F.count(F.lit(1)).alias(name))
    before = spark.createDataFrame(count("files_before").collect(), f"{PART} string, files_before bigint")  # one row per month
    compact(spark, table, target_bytes)
    rows = table.stored(spark).groupBy(PART).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.octet_length("payload")).cast("bigint").alias("payload_bytes"))
    return rows.join(before, PART).join(count("files_after"), PART) \
               .select(F.to_date(PART, "yyyy-MM").alias("load_month"), "row_count", "payload_bytes", "files_before", "files_after")
