"""Path-based tables: reading with a declared schema, idempotent appends and
versioned rewrites.

A layer table is a Parquet folder partitioned by batch id. Appending a batch
overwrites only that batch's partition (dynamic partition overwrite), so a
retry with the same batch id replaces its own earlier attempt instead of
adding duplicates. A batch that runs again after a success writes a further
numbered part and leaves the earlier ones alone. A table rewritten as a whole (the versioned partner table)
gets a new version folder per write; the new version becomes current only
once Spark's commit has written its success marker, and the files being read
are never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.functions.batch import utc_from_micros


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of `schema` in its order with its types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


DAY_COLUMN = "ld_dt"
PART_COLUMN = "ld_part"
BATCH_COLUMN = "ld_batch"


@dataclass(frozen=True)
class LayerTable:
    """A Parquet table partitioned by batch (or other) columns.

    With `day_from`, rows are also partitioned by the UTC day of that timestamp
    column (`ld_dt`, first level), so an incremental read "since a mark" lists
    and opens only the days at or after the mark. A table whose own columns do
    not tell the batch has no `partition_by`; the writer names the batch then.
    """

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ("ld_jb_nr",)
    day_from: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def layout(self) -> tuple[str, ...]:
        return ((DAY_COLUMN,) if self.day_from else ()) + (tuple(self.partition_by) or (BATCH_COLUMN,)) + (PART_COLUMN,)

    def _stored_schema(self) -> T.StructType:
        day = [T.StructField(DAY_COLUMN, T.DateType())] if self.day_from else []
        batch = [] if self.partition_by else [T.StructField(BATCH_COLUMN, T.StringType())]
        return T.StructType(self.schema.fields + day + batch + [T.StructField(PART_COLUMN, T.IntegerType())])

    def read(self, spark: SparkSession, since=None) -> DataFrame:
        """The table's rows; with `since` (a UTC datetime) only the day
        partitions that can hold rows stamped after it are read."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        df = spark.read.schema(self._stored_schema()).parquet(self.path)
        if since is not None and self.day_from:
            df = df.where(F.col(DAY_COLUMN) >= F.lit(since.date()))
        return df.select(*self.columns)

    def first_stamp(self, spark: SparkSession, batch: str, part: int, stamp: str = "ins_gmt_ts",
                    batch_column: str = "ld_jb_nr") -> datetime | None:
        """The earliest `stamp` that a part of a batch holds already, from that part's files only."""
        if not path_exists(spark, self.path):
            return None
        rows = spark.read.schema(self._stored_schema()).parquet(self.path) \
                    .where((F.col(batch_column) == batch) & (F.col(PART_COLUMN) == part))
        return utc_from_micros(rows.agg(F.unix_micros(F.min(stamp))).first()[0])

    def free_part(self, spark: SparkSession, batch: str, batch_column: str = "ld_jb_nr") -> int:
        """The number after the last part that a batch has written, whether or not its run succeeded."""
        if not path_exists(spark, self.path):
            return 0
        rows = spark.read.schema(self._stored_schema()).parquet(self.path).where(F.col(batch_column) == batch)
        last = rows.agg(F.max(PART_COLUMN)).first()[0]
        return 0 if last is None else last + 1

    def _stored(self, df: DataFrame, part: int = 0, batch: str | None = None) -> DataFrame:
        out = conform(df, self.schema).withColumn(PART_COLUMN, F.lit(part))
        if not self.partition_by:
            out = out.withColumn(BATCH_COLUMN, F.lit(batch).cast("string"))
        if self.day_from:
            out = out.withColumn(DAY_COLUMN, F.to_date(F.col(self.day_from)))
        return out

    def write_batches(self, df: DataFrame, rebalance: bool = False, part: int = 0, batch: str | None = None) -> None:
        """Replace the partitions present in `df`, in this part of their batch; others are untouched.

        A load writes one batch, so each task writes one file and no shuffle is
        needed; `rebalance` spreads a write that spans many partition values.
        """
        out = self._stored(df, part, batch)
        if rebalance:
            out = out.hint("rebalance", *self.layout)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.layout).parquet(self.path))

    def count(self, spark: SparkSession) -> int:
        return self.read(spark).count()

    def truncate(self, spark: SparkSession) -> None:
        """Empty the table on request and keep its schema (an existing folder is
        overwritten with no rows; a missing one is created). Loads never call
        this; it is the explicit operation for resetting a table."""
        (self._stored(spark.createDataFrame([], self.schema)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*self.layout).parquet(self.path))


VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class VersionedTable:
    """A table rewritten whole; each write is a new version folder."""

    root: str
    schema: T.StructType

    def versions(self, spark: SparkSession) -> list[str]:
        done = []
        for d in list_dirs(spark, self.root):
            if d.startswith(VERSION_PREFIX) and path_exists(spark, f"{self.root}/{d}/_SUCCESS"):
                done.append(d)
        return done

    def current_path(self, spark: SparkSession) -> str | None:
        v = self.versions(spark)
        return f"{self.root}/{v[-1]}" if v else None

    def read(self, spark: SparkSession) -> DataFrame:
        p = self.current_path(spark)
        if p is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(p)

    def version_path(self, number: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{number:08d}"

    def committed(self, spark: SparkSession, number: int) -> bool:
        return path_exists(spark, f"{self.version_path(number)}/_SUCCESS")

    def write_version(self, spark: SparkSession, df: DataFrame, number: int | None = None) -> str:
        """Write `df` as a version (by default the next one); it is current once committed.

        An explicit number makes the write repeatable: a retry rewrites the same
        uncommitted version folder, which no reader uses.
        """
        if number is None:
            n = len(VERSION_PREFIX)
            existing = [int(d[n:]) for d in list_dirs(spark, self.root) if d.startswith(VERSION_PREFIX) and d[n:].isdigit()]
            number = (max(existing) + 1) if existing else 1
        path = self.version_path(number)
        conform(df, self.schema).write.mode("overwrite").parquet(path)
        return path

    def read_version(self, spark: SparkSession, number: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.version_path(number))
