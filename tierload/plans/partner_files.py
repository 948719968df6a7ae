"""Load of comma-separated partner inventory files with drifting headers.

Files are read as text with a declared schema (never inferred). Each file's
first line is its header; data lines are aligned to the target columns by
their own file's header, validated, typed, and split into the raw table and
the error table (error code 100); the hop is audited with source, target and
error counts taken from the writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.context import RunContext
from tierload.operators import audit as au
from tierload.operators import delimited as dl
from tierload.operators.quality import ERROR_CODE
from tierload.plans.loads import AUDIT_PARTITIONS, HopOutcome, utc_now
from tierload.sources.files import first_line_per_file, read_text_lines, write_delimited
from tierload.sources.tables import LayerTable

PARTNER_LAYER = "fl_rw"
PARTNER_OBJECT = "ptnr_inventory"
_S = T.StringType()
PARTNER_RAW_SCHEMA = T.StructType([
    T.StructField("ptnr_id", _S), T.StructField("sku", _S), T.StructField("snapshot_dt", T.DateType()),
    T.StructField("on_hand_qty", T.IntegerType()), T.StructField("unit_cost", T.DoubleType()),
    T.StructField("crncy", _S), T.StructField("warehouse", _S), T.StructField("file_name", _S),
    T.StructField("ins_gmt_ts", T.TimestampType()), T.StructField("ld_jb_nr", _S),
])
PARTNER_RAW_COLUMNS = [f.name for f in PARTNER_RAW_SCHEMA.fields][:8]
PARTNER_ERROR_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in [*dl.PARTNER_TARGETS, "file_name"]]
    + [T.StructField("ins_gmt_ts", T.TimestampType()), T.StructField("ld_jb_nr", _S),
       T.StructField("err_msg", _S), T.StructField("err_cd", _S)]
)


@dataclass(frozen=True)
class PartnerTables:
    raw: LayerTable
    error: LayerTable
    audit: LayerTable

    @staticmethod
    def under(root: str) -> "PartnerTables":
        root = root.rstrip("/")
        return PartnerTables(
            raw=LayerTable(f"{root}/partner_raw", PARTNER_RAW_SCHEMA),
            error=LayerTable(f"{root}/partner_error", PARTNER_ERROR_SCHEMA),
            audit=LayerTable(f"{root}/audit", au.AUDIT_SCHEMA, AUDIT_PARTITIONS),
        )


def checked_partner_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned data lines of every file in `folder` with `is_valid` and `err_msg`; lines may end in CR LF."""
    lines = read_text_lines(spark, folder).withColumn("value", F.regexp_replace("value", r"\r\z", "")).withColumnRenamed("value", "line")
    headers = first_line_per_file(lines, "line")
    aligned = dl.align(lines, headers, keep=("file_name",))
    return dl.partner_rules(aligned)


REJECT_COLUMNS = [*dl.PARTNER_TARGETS, "file_name", "err_cd", "err_msg"]


def load_partner_files(spark: SparkSession, folder: str, tables: PartnerTables, ctx: RunContext,
                       reject_folder: str | None = None) -> HopOutcome:
    """Validate and load every partner file of `folder`; audit the hop.

    With `reject_folder`, the rejected lines (aligned text, file name, error
    code and the failed rules) are also written there as CSV reject files with
    a header, for the partner to correct and resend.
    """
    started = utc_now()
    ctx = ctx.with_(object_name=PARTNER_OBJECT)
    try:
        checked = checked_partner_lines(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stamp = [F.lit(ctx.run_time).cast("timestamp").alias("ins_gmt_ts"), F.lit(ctx.batch_id).alias("ld_jb_nr")]
            raw_obs, err_obs = Observation("partner_raw"), Observation("partner_err")
            valid = dl.type_partner_rows(checked.where(F.col("is_valid"))).select("*", *stamp)
            tables.raw.write_batches(valid.observe(raw_obs, F.count(F.lit(1)).alias("n")))
            invalid = checked.where(~F.col("is_valid")).select(
                *dl.PARTNER_TARGETS, "file_name", *stamp, "err_msg", F.lit(ERROR_CODE).alias("err_cd")
            )
            tables.error.write_batches(invalid.observe(err_obs, F.count(F.lit(1)).alias("n")))
            if reject_folder:
                write_delimited(invalid.select(*REJECT_COLUMNS), reject_folder, sep=",")
        finally:
            checked.unpersist()
        tgt, err = int(raw_obs.get["n"]), int(err_obs.get["n"])
    except Exception:
        tables.audit.write_batches(au.audit_row(spark, ctx, PARTNER_LAYER, au.FAILED, started, utc_now(), None, 0, 0, 0))
        raise
    tables.audit.write_batches(
        au.audit_row(spark, ctx, PARTNER_LAYER, au.SUCCESS, started, utc_now(), ctx.run_time, tgt + err, tgt, err)
    )
    return HopOutcome(PARTNER_LAYER, True, tgt + err, tgt, err, ctx.run_time)
