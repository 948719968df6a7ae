"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: later steps that read the result several times do not
    compute it again, and a lost executor costs a re-read, not a re-run.
    """
    path = new_work_dir(df.sparkSession, name)
    with _short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def forget(*frames: DataFrame) -> None:
    """Remove the files behind results of `stored` that nothing will read any more; other frames are left alone."""
    for df in frames:
        path = _folders.pop(df, None)
        if path:
            spark = df.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the writes inside go when each ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with `base` that `df` does not use in any case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """The column called `name`, which may hold dots or other odd characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) drawn from the hash of `keys`; the same keys always give the same number."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


# Key sets up to this size are copied to every executor; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 * 1024 * 1024


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """`df`, marked for broadcast if its counted rows of about `row_bytes` fit; count a stored table, not a plan."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def row_key(df: DataFrame, *names: str) -> Column:
    """A 64-bit key of a row's `names`; rows equal in them share it, nulls included."""
    return F.xxhash64(*[x for n in names for x in (column(df, n).isNull(), column(df, n))])
