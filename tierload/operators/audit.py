"""Audit log: incremental-load marks, audit rows and reconciliation reports.

The audit log has one row per hop run. A hop's mark is the greatest load time
of its successful runs that wrote rows; the next run reads only rows stamped
strictly after it. The mark is one scalar, fetched to the driver and applied as
a typed literal so that the filter is pushed into the scan of the layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.context import NEVER_LOADED, RunContext
from tierload.functions.batch import batch_time, utc_from_micros

AUDIT_SCHEMA = T.StructType([
    T.StructField("btch_id", T.StringType()),
    T.StructField("appl_nm", T.StringType()),
    T.StructField("obj_nm", T.StringType()),
    T.StructField("dta_lyr_nm", T.StringType()),
    T.StructField("jb_stts_cd", T.StringType()),
    T.StructField("jb_cmpltn_ts", T.TimestampType()),
    T.StructField("ld_ts", T.TimestampType()),
    T.StructField("src_rec_qty", T.LongType()),
    T.StructField("tgt_rec_qty", T.LongType()),
    T.StructField("err_rec_qty", T.LongType()),
    T.StructField("crtd_by_nm", T.StringType()),
    T.StructField("jb_strt_ts", T.TimestampType()),
    T.StructField("jb_durtn_tm_ss", T.LongType()),
    T.StructField("fl_nm", T.StringType()),
    T.StructField("sys_btch_nr", T.StringType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

FILE_LAYER, RAW_LAYER, REFINED_LAYER = "fl_hist", "hist_rw", "rw_ref"
SUCCESS, FAILED = "success", "failed"
OPEN_LOAD_DAY = "9999-12-31"  # load time of runs that have not finished loading


def qualifies(audit: DataFrame | None = None) -> Column:
    """A run counts for the mark: success in any case, rows written, a real load time."""
    return (
        (F.lower(F.col("jb_stts_cd")) == SUCCESS)
        & (F.col("tgt_rec_qty") > 0)
        & (F.to_date(F.col("ld_ts")) != F.lit(OPEN_LOAD_DAY).cast("date"))
    )


def high_water_marks(audit: DataFrame) -> DataFrame:
    """Mark per (object, layer) present in the log; 1900-01-01 when none qualifies."""
    return audit.groupBy("obj_nm", "dta_lyr_nm").agg(
        F.coalesce(F.max(F.when(qualifies(), F.col("ld_ts"))), F.lit(NEVER_LOADED).cast("timestamp")).alias("mark")
    )


def high_water_mark(audit: DataFrame, object_name: str, layer: str) -> datetime:
    """The mark of one object and layer, as a UTC datetime (a scalar)."""
    row = (
        audit.where((F.col("obj_nm") == object_name) & (F.col("dta_lyr_nm") == layer) & qualifies())
        .agg(F.unix_micros(F.max("ld_ts")).alias("m"))
        .first()
    )
    return utc_from_micros(row["m"]) or NEVER_LOADED


def successes(audit: DataFrame, object_name: str, layer: str, batch: str) -> int:
    """How often a batch has moved the mark in a hop: the number of the part its next run writes.

    A run that wrote only rejects leaves the mark, so the next one reads the same rows again and replaces its part.
    """
    return audit.where((F.col("obj_nm") == object_name) & (F.col("dta_lyr_nm") == layer) & (F.col("btch_id") == batch)
                       & qualifies()).count()


def after_mark(df: DataFrame, mark: datetime, ts: str = "ins_gmt_ts") -> DataFrame:
    """Rows stamped strictly after the mark; a literal, so it reaches the scan."""
    return df.where(F.col(ts) > F.lit(mark))


def audit_values(ctx: RunContext, layer: str, status: str, started: datetime, finished: datetime, load_time: datetime | None,
                 src: int, tgt: int, err: int, file_name: str | None = None) -> tuple:
    """The values of one audit row for a hop run, in the order of `AUDIT_SCHEMA`."""
    return (
        ctx.batch_id, ctx.application, ctx.object_name, layer, status, finished,
        load_time, int(src), int(tgt), int(err), ctx.created_by, started,
        int((finished - started).total_seconds()), file_name or "", ctx.batch_id,
    )


def audit_row(spark: SparkSession, ctx: RunContext, layer: str, status: str, started: datetime,
              finished: datetime, load_time: datetime | None, src: int, tgt: int, err: int,
              file_name: str | None = None) -> DataFrame:
    """One typed audit row for a hop run."""
    return spark.createDataFrame([audit_values(ctx, layer, status, started, finished, load_time, src, tgt, err, file_name)], AUDIT_SCHEMA)


def load_reconciliation(audit: DataFrame, history: DataFrame, object_name: str = "ord_orders") -> DataFrame:
    """Audited file-to-history target counts next to the history rows per batch."""
    audited = (
        audit.where((F.col("obj_nm") == object_name) & (F.col("dta_lyr_nm") == FILE_LAYER)
                    & (F.lower(F.col("jb_stts_cd")) == SUCCESS))
        .groupBy(F.col("btch_id").alias("batch_id")).agg(F.sum("tgt_rec_qty").alias("audited_rows"))
    )
    present = history.groupBy(F.col("ld_jb_nr").alias("batch_id")).agg(F.count(F.lit(1)).alias("history_rows"))
    joined = audited.join(present, "batch_id", "full_outer")
    return joined.select(
        "batch_id",
        F.col("audited_rows").cast("bigint").alias("audited_rows"),
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
        (F.coalesce(F.col("history_rows"), F.lit(0)) - F.col("audited_rows")).cast("bigint").alias("difference"),
    )


def late_arrivals(raw: DataFrame, mark: datetime) -> DataFrame:
    """Batches loaded after the mark that hold rows stamped at or before it.

    Those rows are never promoted by the incremental rule.
    """
    bt = batch_time("ld_jb_nr")
    stamped = raw.select("ld_jb_nr", "ins_gmt_ts").withColumn("batch_time", bt).where(
        F.col("batch_time") > F.lit(mark)
    )
    per_batch = stamped.groupBy("ld_jb_nr").agg(
        F.first("batch_time").alias("batch_time"),
        F.min("ins_gmt_ts").alias("min_ins_gmt_ts"),
        F.count(F.when(F.col("ins_gmt_ts") <= F.lit(mark), 1)).alias("missed_rows"),
    )
    return per_batch.where(F.col("missed_rows") > 0)


def files_not_loaded(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Landing files with no successful audited file load, and their line counts."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.join(loaded_files(audit), "file_name", "left_anti")


def loaded_files(audit: DataFrame) -> DataFrame:
    """(file_name) of the landing files that a successful file load has taken."""
    return audit.where((F.col("dta_lyr_nm") == FILE_LAYER) & (F.lower(F.col("jb_stts_cd")) == SUCCESS)) \
                .select(F.col("fl_nm").alias("file_name")).distinct()


def per_file(row: DataFrame, counts: DataFrame) -> DataFrame:
    """The audit row repeated for each landed file (file_name, n), with its name and line count."""
    times = {f.name for f in AUDIT_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)}
    values = row.select(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in AUDIT_COLUMNS]).first()
    out = {c: F.timestamp_micros(F.lit(values[c])) if c in times else F.lit(values[c]) for c in AUDIT_COLUMNS}
    out |= {"fl_nm": F.col("file_name"), "src_rec_qty": F.col("n"), "tgt_rec_qty": F.col("n")}
    return counts.select(*[v.alias(c) for c, v in out.items()])


def refined_reconciliation(raw: DataFrame, refined: DataFrame, audit: DataFrame, columns: Sequence[str],
                           object_name: str = "ord_orders") -> DataFrame:
    """Per raw batch, the rows of both tables and the copies that only one of them holds.

    Copies missing from the refined table are lost if stamped at or before the
    current mark, as no promotion will read them again, else pending. Rows are
    due if stamped after the mark that stood when their batch was loaded.
    """
    runs = audit.where((F.col("obj_nm") == object_name) & (F.col("dta_lyr_nm") == REFINED_LAYER) & qualifies())
    mark = F.lit(high_water_mark(audit, object_name, REFINED_LAYER))
    floor = F.lit(NEVER_LOADED).cast("timestamp")

    sides = [df.select(*columns, F.lit(r).alias("in_raw"), F.lit(1 - r).alias("in_refined")) for df, r in ((raw, 1), (refined, 0))]
    copies = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("in_raw").alias("r"), F.sum("in_refined").alias("f"))
    more = lambda a, b: F.greatest(F.col(a) - F.col(b), F.lit(0))
    stamps = copies.groupBy("ld_jb_nr", "ins_gmt_ts").agg(
        F.sum("r").alias("r"), F.sum("f").alias("f"), F.sum(more("r", "f")).alias("missing"), F.sum(more("f", "r")).alias("surplus"))

    # One row per batch and per promotion, in order of time; a promotion at a batch's own time comes after it.
    batches = raw.select("ld_jb_nr").union(refined.select("ld_jb_nr")).distinct()
    times = batches.select("ld_jb_nr", batch_time("ld_jb_nr").alias("at"), F.lit(None).cast("timestamp").alias("mark")).unionByName(
        runs.select(F.lit(None).cast("string").alias("ld_jb_nr"), F.col("ld_ts").alias("at"), F.col("ld_ts").alias("mark")))
    before = Window.orderBy("at", F.col("mark").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = times.withColumn("mark_before", F.coalesce(F.max("mark").over(before), floor)).where("ld_jb_nr is not null")

    total = lambda value, name: F.sum(value).cast("bigint").alias(name)
    when = lambda condition, name: F.when(condition, F.col(name)).otherwise(0)
    return stamps.join(marks.select("ld_jb_nr", "mark_before"), "ld_jb_nr").groupBy("ld_jb_nr", "mark_before").agg(
        total("r", "raw_rows"), total(when(F.col("ins_gmt_ts") > F.col("mark_before"), "r"), "due_rows"), total("f", "refined_rows"),
        total(when(F.col("ins_gmt_ts") <= mark, "missing"), "lost_rows"), total(when(F.col("ins_gmt_ts") > mark, "missing"), "pending_rows"),
        total("surplus", "surplus_rows"))


def select_audit(df: DataFrame, columns: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields if f.name in columns])
