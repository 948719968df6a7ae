"""Tables whose parts are replaced one by one.

The rows are divided by an expression over their columns. A write stores whole
parts in a version folder of its own, and a part's rows are those of the newest
finished version that holds it. So a write leaves the files of all other parts
alone, no reader sees half of one, and what a failed write left never counts.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.sources.tables import conform, list_dirs, path_exists

VERSION, PART, PIECE = "version", "part", "piece"
EMPTY = "__empty"  # the piece that marks a part without rows


@dataclass(frozen=True)
class PartedTable:
    """A Parquet table under `root`, divided by the SQL expression `part`, which gives short text without NULL."""

    root: str
    schema: T.StructType
    part: str

    def part_of(self) -> Column:
        return F.expr(self.part).cast("string")

    def versions(self, spark: SparkSession) -> list[int]:
        """The finished versions, oldest first."""
        numbers = sorted(int(d.split("=")[1]) for d in list_dirs(spark, self.root) if d.startswith(f"{VERSION}="))
        return [n for n in numbers if self.finished(spark, n)]

    def finished(self, spark: SparkSession, version: int) -> bool:
        return path_exists(spark, f"{self.root}/{VERSION}={version}/_SUCCESS")

    def current(self, spark: SparkSession, upto: int | None = None) -> dict[str, int]:
        """The version that holds each part's rows, now or after version `upto`."""
        found = {}
        for n in self.versions(spark):
            if upto is None or n <= upto:
                found |= {unquote(d.split("=", 1)[1]): n for d in list_dirs(spark, f"{self.root}/{VERSION}={n}") if d.startswith(f"{PART}=")}
        return found

    def stored(self, spark: SparkSession, parts: Collection[str] | None = None, upto: int | None = None) -> DataFrame:
        """The rows with their `part`; only the folders of the `parts` asked for are read."""
        held = [f"{p}/{n}" for p, n in self.current(spark, upto).items() if parts is None or p in parts]
        names = self.schema.fields + [T.StructField(VERSION, T.IntegerType()), T.StructField(PART, T.StringType()), T.StructField(PIECE, T.StringType())]
        if not held:
            return spark.createDataFrame([], T.StructType(names)).drop(VERSION, PIECE)
        return spark.read.schema(T.StructType(names)).parquet(self.root) \
                    .where(F.concat_ws("/", PART, VERSION).isin(held) & (F.col(PIECE) != EMPTY)).drop(VERSION, PIECE)

    def read(self, spark: SparkSession, parts: Collection[str] | None = None, upto: int | None = None) -> DataFrame:
        return self.stored(spark, parts, upto).drop(PART)

    def replace(self, spark: SparkSession, rows: DataFrame, piece: Column | None = None, version: int | None = None,
                emptied: Collection[str] = ()) -> int:
        """Make `rows` the whole content of every part that they belong to; returns the number of the new version.

        Rows of a part that share a `piece` make one file. Parts named in
        `emptied` have no rows any more. An explicit version
        makes the write repeatable: a retry rewrites what the failed attempt left.
        """
        if version is None:
            version = max([int(d.split("=")[1]) for d in list_dirs(spark, self.root) if d.startswith(f"{VERSION}=")], default=0) + 1
        placed = rows.select("*", self.part_of().alias(PART), (F.lit("0") if piece is None else piece.cast("string")).alias(PIECE))
        if emptied:
            marks = spark.createDataFrame([(p, EMPTY) for p in emptied], f"{PART} string, {PIECE} string")
            placed = placed.unionByName(marks, allowMissingColumns=True)
        content = conform(placed, T.StructType(self.schema.fields + [T.StructField(PART, T.StringType()), T.StructField(PIECE, T.StringType())]))
        content.repartition(PART, PIECE).write.mode("overwrite").option("partitionOverwriteMode", "static") \
               .partitionBy(PART, PIECE).parquet(f"{self.root}/{VERSION}={version}")
        return version

    def files(self, spark: SparkSession) -> DataFrame:
        """(part, file_path, file_size) of all current files, read from the executors."""
        return self.stored(spark).select(PART, "_metadata.file_path", "_metadata.file_size").distinct()


def remove_rows(spark: SparkSession, table: PartedTable, marked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write the parts that hold rows to remove anew without them; returns (part, removed_rows, kept_rows) of those parts.

    `marked` adds the boolean column `remove` to rows. All other parts keep
    their files. The new version counts once it is finished, so a failed run
    changes nothing. Earlier versions stay in their folders.
    """
    rows = table.stored(spark)  # its folders are listed once for both passes
    counts = marked(rows).groupBy(PART).agg(
        F.count_if("remove").alias("removed_rows"), F.count_if(~F.col("remove")).alias("kept_rows")).where("removed_rows > 0")
    found = counts.collect()  # one row per part
    if found:
        kept = marked(rows.where(F.col(PART).isin([r[PART] for r in found])).drop(PART)).where(~F.col("remove")).drop("remove")
        table.replace(spark, kept, emptied=[r[PART] for r in found if not r["kept_rows"]])
    return spark.createDataFrame(found, f"{PART} string, removed_rows bigint, kept_rows bigint")


def compact(spark: SparkSession, table: PartedTable, target_bytes: int) -> int | None:
    """Merge the files of each part into files near `target_bytes`, without changing a row.

    A part stays as it is if none of its files exceeds twice the target and at
    most one is smaller than half of it. The number of files follows from the
    part's measured bytes. Returns the new version, or None if all parts fit.
    """
    sizes = table.files(spark).groupBy(PART).agg(
        F.sum("file_size").alias("bytes"), F.max("file_size").alias("largest"), F.count_if(F.col("file_size") * 2 < target_bytes).alias("small"))
    # One row per part, not per file.
    unfit = {r[PART]: max(1, round(r["bytes"] / target_bytes)) for r in sizes.where((F.col("largest") > 2 * target_bytes) | (F.col("small") > 1)).collect()}
    if not unfit:
        return None
    count = F.create_map(*[F.lit(x) for pair in unfit.items() for x in pair])[F.col(PART)]
    # Rows are dealt out by their place in the files read, which is the same if a task runs again.
    rows = table.stored(spark, unfit).withColumn("__file", F.monotonically_increasing_id() % count)
    return table.replace(spark, rows.drop(PART), F.col("__file"))
