"""The audited layered load of order documents, hop by hop.

    landing files --fl_hist--> history --hist_rw--> raw + error --rw_ref--> refined

Each hop reads only what is new (rows stamped after its audit mark), writes
its batch into its own partition, then appends its audit row. A retry after a
failure replaces what the failed attempt left, under that attempt's load time;
a batch that runs again after a success adds a further part with its own audit
row, so no rows and no audit rows are lost. Counts in the audit row
come from `Observation`s on the writes themselves, not from re-reading. A
failing hop appends a `failed` audit row and re-raises, which stops the run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.context import FILE_MESSAGE_ID, RunContext
from tierload.operators import audit as au
from tierload.operators.dedup import dedup_payload
from tierload.operators.documents import PREVIEW_CHARS, flatten, to_staging
from tierload.functions.batch import utc_from_micros
from tierload.functions.json import is_json_object
from tierload.operators.quality import ERROR_CODE, validate
from tierload.plans.objects import ORDERS, RETURNS, SHIPMENTS, LoadObject
from tierload.sources.catalog import CatalogTable
from tierload.sources.files import read_text_lines
from tierload.session import ensure_checkpoint_dir, spread
from tierload.sources.tables import LayerTable

BUSINESS_COLUMNS = ORDERS.columns
_S, _TS = T.StringType(), T.TimestampType()
LINEAGE = T.StructType([
    T.StructField("intgtn_fbrc_msg_id", _S), T.StructField("src_sys_upd_ts", _TS), T.StructField("src_sys_ky", _S),
    T.StructField("lgcl_dlt_ind", _S), T.StructField("ins_gmt_ts", _TS), T.StructField("upd_gmt_ts", _TS),
    T.StructField("src_sys_extrc_gmt_ts", _TS), T.StructField("src_sys_btch_nr", _S), T.StructField("fl_nm", _S),
    T.StructField("ld_jb_nr", _S),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("payload", _S), T.StructField("intgtn_fbrc_msg_id", T.LongType()),
    T.StructField("ins_gmt_ts", _TS), T.StructField("ld_jb_nr", _S),
])


def raw_schema(obj: LoadObject) -> T.StructType:
    return T.StructType(obj.schema.fields + LINEAGE.fields)


def error_schema(obj: LoadObject) -> T.StructType:
    texts = lambda names: [T.StructField(c, _S) for c in names]
    return T.StructType(texts([*obj.columns, "intgtn_fbrc_msg_id"]) + [T.StructField("ins_gmt_ts", _TS)]
                        + texts(["ld_jb_nr", "err_msg", "err_cd", "payload"]))


def refined_schema(obj: LoadObject) -> T.StructType:
    return T.StructType(obj.schema.fields + [T.StructField("ins_gmt_ts", _TS), T.StructField("ld_jb_nr", _S),
                                             T.StructField("ref_btch_id", _S)])


RAW_SCHEMA = raw_schema(ORDERS)
ERROR_COLUMNS = error_schema(ORDERS).fieldNames()[:-1]
REFINED_COLUMNS = refined_schema(ORDERS).fieldNames()[:-1]
AUDIT_PARTITIONS = ("obj_nm", "dta_lyr_nm", "btch_id", "jb_stts_cd")
QUARANTINE_MESSAGE = "payload is not a valid JSON document"
NOT_AVAILABLE = "N/A"


@dataclass(frozen=True)
class LoadTables:
    """Where one object's layers live: in folders of their own, or in tables that the catalog holds already."""

    history: LayerTable | CatalogTable
    raw: LayerTable | CatalogTable
    error: LayerTable | CatalogTable
    refined: LayerTable | CatalogTable
    audit: LayerTable
    obj: LoadObject = ORDERS

    @staticmethod
    def under(root: str, obj: LoadObject = ORDERS) -> "LoadTables":
        root = root.rstrip("/")
        return LoadTables(
            history=LayerTable(f"{root}/history", HISTORY_SCHEMA, day_from="ins_gmt_ts"),
            raw=LayerTable(f"{root}/raw", raw_schema(obj), day_from="ins_gmt_ts"),
            error=LayerTable(f"{root}/error", error_schema(obj), day_from="ins_gmt_ts"),
            refined=LayerTable(f"{root}/refined", refined_schema(obj), ("ref_btch_id",)),
            audit=LayerTable(f"{root}/audit", au.AUDIT_SCHEMA, AUDIT_PARTITIONS),
            obj=obj,
        )


@dataclass
class HopOutcome:
    layer: str
    ran: bool
    src: int = 0
    tgt: int = 0
    err: int = 0
    load_time: datetime | None = None
    files: DataFrame | None = None  # (file_name, n) where each landed file has an audit row of its own


def next_part(spark: SparkSession, tables: LoadTables, ctx: RunContext, layer: str) -> int:
    return au.successes(tables.audit.read(spark), ctx.object_name, layer, ctx.batch_id)


def resumed(spark: SparkSession, ctx: RunContext, part: int, *tables: LayerTable) -> RunContext:
    """The run's context with the load time of an earlier attempt at the same part, if one left rows in any of `tables`."""
    for table in tables:
        first = table.first_stamp(spark, ctx.batch_id, part)
        if first is not None:
            return ctx.with_(run_time=first, batch=ctx.batch_id)
    return ctx


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def audited(spark: SparkSession, tables: LoadTables, ctx: RunContext, layer: str,
            body: Callable[[], HopOutcome], file_name: str | None = None, part: int = 0) -> HopOutcome:
    """Run a hop; append its audit row after its data, or a failed row and re-raise."""
    started = utc_now()
    try:
        outcome = body()
    except Exception:
        row = au.audit_row(spark, ctx, layer, au.FAILED, started, utc_now(), None, 0, 0, 0, file_name)
        tables.audit.write_batches(row, part=part)
        raise
    if outcome.ran:
        row = au.audit_row(spark, ctx, layer, au.SUCCESS, started, utc_now(), outcome.load_time,
                           outcome.src, outcome.tgt, outcome.err, file_name)
        row = row if outcome.files is None else au.per_file(row, outcome.files)
        tables.audit.write_batches(row, part=part)
    return outcome


# ---------------------------------------------------------------- fl_hist


def land_lines(lines: DataFrame, ctx: RunContext, value: str = "value", message_id: str | None = None) -> DataFrame:
    """History rows for landed lines, stamped with the run's values; nothing is
    parsed or filtered. Lines of files have no message id of their own."""
    return lines.select(
        F.col(value).alias("payload"),
        (F.col(message_id) if message_id else F.lit(FILE_MESSAGE_ID)).cast("bigint").alias("intgtn_fbrc_msg_id"),
        F.lit(ctx.run_time).cast("timestamp").alias("ins_gmt_ts"),
        F.lit(ctx.batch_id).alias("ld_jb_nr"),
    )


def file_to_history(spark: SparkSession, landing_folder: str, tables: LoadTables, ctx: RunContext) -> HopOutcome:
    """Land every line of the landing folder into history and audit `fl_hist`.

    The folder is read whole, so landing a batch again replaces it, on whatever day."""
    ctx = resumed(spark, ctx, 0, tables.history)

    def body() -> HopOutcome:
        n = _written(land_lines(read_text_lines(spark, landing_folder), ctx), tables.history)
        return HopOutcome(au.FILE_LAYER, True, n, n, 0, ctx.run_time)

    return audited(spark, tables, ctx, au.FILE_LAYER, body, file_name=landing_folder.rstrip("/").split("/")[-1])


def _written(rows: DataFrame, table: LayerTable, part: int = 0) -> int:
    """Write rows of a batch and return how many there were, counted on the write."""
    obs = Observation()
    table.write_batches(rows.observe(obs, F.count(F.lit(1)).alias("n")), part=part)
    return int(obs.get.get("n", 0) or 0)


def messages_to_history(spark: SparkSession, messages: DataFrame, tables: LoadTables, ctx: RunContext) -> HopOutcome:
    """Land the object's messages that have a value into history, with the offset as message id, and audit `fl_hist`.

    Landing a batch again replaces it. Without such messages nothing lands and there is no audit row.
    They are counted as they are written, as a look for the first one can read the whole log.
    """
    ctx = resumed(spark, ctx, 0, tables.history)
    own = messages.where((F.col("topic") == tables.obj.topic) & F.col("value").isNotNull())

    def body() -> HopOutcome:
        rows = land_lines(own.select(F.col("value").cast("string").alias("value"), "offset"), ctx, message_id="offset")
        n = _written(rows, tables.history)
        return HopOutcome(au.FILE_LAYER, n > 0, n, n, 0, ctx.run_time)

    return audited(spark, tables, ctx, au.FILE_LAYER, body)


def new_files_to_history(spark: SparkSession, landing_folder: str, tables: LoadTables, ctx: RunContext,
                         earlier_audit: DataFrame | None = None) -> HopOutcome:
    """Land the files that no successful load has taken, and audit each one under its name.

    A failed run is retried under its batch id: it takes the files again and
    replaces what the failed attempt left. With no new file nothing is written.
    """
    part = next_part(spark, tables, ctx, au.FILE_LAYER)
    ctx = resumed(spark, ctx, part, tables.history)
    ensure_checkpoint_dir(spark)

    def body() -> HopOutcome:
        taken = au.loaded_files(audit_log(spark, tables, earlier_audit))
        lines = read_text_lines(spark, landing_folder).join(taken, "file_name", "left_anti")
        files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        if files.isEmpty():
            return HopOutcome(au.FILE_LAYER, False)
        n = _written(land_lines(lines, ctx), tables.history, part)
        return HopOutcome(au.FILE_LAYER, True, n, n, 0, ctx.run_time, files)

    return audited(spark, tables, ctx, au.FILE_LAYER, body, part=part)


# ---------------------------------------------------------------- hist_rw


def order_rows(survivors: DataFrame, carry: tuple[str, ...] = (), obj: LoadObject = ORDERS) -> DataFrame:
    """Flatten, map and validate surviving payloads into one tagged frame.

    Every output row is either a valid staged line (`__kind = raw`), an
    invalid one, or a payload that is not a JSON document (both `error`).
    One pass over the survivors: a payload that is not a document is handed to
    the flattener as NULL, which yields exactly one row, and becomes the
    quarantine row (preview as order id, `N/A` elsewhere, whole payload kept).
    """
    doc = F.col("__doc")
    prepared = survivors.select(*carry, "intgtn_fbrc_msg_id", is_json_object("payload").alias("__doc"), "payload")
    prepared = prepared.select(
        *carry, "intgtn_fbrc_msg_id", "__doc",
        F.when(~doc, F.col("payload")).alias("__bad"),
        F.when(doc, F.col("payload")).alias("payload"),
    )
    flat = flatten(prepared, obj.layout, keep=["intgtn_fbrc_msg_id", "__doc", "__bad", *carry], valid_only=False)
    staged = to_staging(flat.withColumn("intgtn_fbrc_msg_id", F.col("intgtn_fbrc_msg_id").cast("string")),
                        obj.mapping, [*obj.staged, "intgtn_fbrc_msg_id"], extra=(*carry, "__doc", "__bad"))
    checked_lines = validate(staged, obj.rules)
    business = [
        F.when(doc, F.col(obj.columns[0])).otherwise(F.substring("__bad", 1, PREVIEW_CHARS)).alias(obj.columns[0]),
        *[F.when(doc, F.col(c)).otherwise(F.lit(NOT_AVAILABLE)).alias(c) for c in obj.columns[1:]],
    ]
    return checked_lines.select(
        *carry,
        F.when(doc & F.col("is_valid"), F.lit("raw")).otherwise(F.lit("error")).alias("__kind"),
        *business,
        "intgtn_fbrc_msg_id",
        F.when(doc, F.col("err_msg")).otherwise(F.lit(QUARANTINE_MESSAGE)).alias("err_msg"),
        F.when(doc, F.col("err_cd")).otherwise(F.lit(ERROR_CODE)).alias("err_cd"),
        F.col("__bad").alias("payload"),
    )


def raw_rows(tagged: DataFrame, ctx: RunContext, obj: LoadObject = ORDERS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw lines with lineage for the valid rows of `order_rows`, and the columns they carry along."""
    typed = tagged.where(F.col("__kind") == "raw").select(*carry, *obj.typed(), F.nullif("intgtn_fbrc_msg_id", F.lit("")).alias("intgtn_fbrc_msg_id"))
    lineage = {
        "src_sys_upd_ts": F.lit(None).cast("timestamp"),
        "src_sys_ky": F.lit(ctx.source_key).cast("string"),
        "lgcl_dlt_ind": F.lit(None).cast("string"),
        "ins_gmt_ts": F.lit(ctx.run_time).cast("timestamp"),
        "upd_gmt_ts": F.lit(None).cast("timestamp"),
        "src_sys_extrc_gmt_ts": F.lit(None).cast("timestamp"),
        "src_sys_btch_nr": F.lit(None).cast("string"),
        "fl_nm": F.lit(ctx.file_name).cast("string"),
        "ld_jb_nr": F.lit(ctx.batch_id),
    }
    return typed.select(*carry, *obj.columns, "intgtn_fbrc_msg_id", *[v.alias(k) for k, v in lineage.items()]).select(
        *raw_schema(obj).fieldNames(), *carry
    )


def error_rows(tagged: DataFrame, ctx: RunContext, obj: LoadObject = ORDERS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Untyped error rows (empty text as NULL) with code, message and run stamps."""
    errs = tagged.where(F.col("__kind") == "error")
    return errs.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in obj.columns],
        "intgtn_fbrc_msg_id",
        F.lit(ctx.run_time).cast("timestamp").alias("ins_gmt_ts"),
        F.lit(ctx.batch_id).alias("ld_jb_nr"),
        "err_msg", "err_cd", "payload", *carry,
    )


def history_increment(history: DataFrame, audit: DataFrame, ctx: RunContext) -> DataFrame:
    mark = au.high_water_mark(audit, ctx.object_name, au.RAW_LAYER)
    return au.after_mark(history, mark)


def transform_history(increment: DataFrame, ctx: RunContext,
                      custom_sql: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(survivors, raw rows, error rows) of a history increment, lazily.

    With `custom_sql`, the raw rows are what that SQL returns when the typed
    valid rows are visible as `temp_view`.
    """
    survivors = dedup_payload(increment)
    tagged = order_rows(survivors)
    raw = raw_rows(tagged, ctx)
    if custom_sql:
        raw.createOrReplaceTempView("temp_view")
        raw = increment.sparkSession.sql(custom_sql)
    return survivors, raw, error_rows(tagged, ctx)


def audit_log(spark: SparkSession, tables: LoadTables, earlier: DataFrame | None) -> DataFrame:
    """The audit rows a hop sees: the audit table plus an earlier log kept elsewhere."""
    own = tables.audit.read(spark)
    return own if earlier is None else au.select_audit(earlier).unionByName(own)


def sql_result_table(path: str, schema: T.StructType) -> LayerTable:
    """The table that holds the results of a load's own SQL: its columns only, stored by batch."""
    return LayerTable(path, schema, ())


def history_to_raw(spark: SparkSession, tables: LoadTables, ctx: RunContext,
                   history: DataFrame | None = None, custom_sql: str | None = None,
                   sql_table: str | None = None, earlier_audit: DataFrame | None = None,
                   earlier_history: DataFrame | None = None, mark: datetime | None = None) -> HopOutcome:
    """Turn history rows after the `hist_rw` mark (or an explicit `mark`) into raw and error rows.

    Without an explicit `history`, the hop reads its own history table from the
    mark's day on (partition pruning), plus `earlier_history` kept elsewhere.
    `custom_sql` sees the typed valid rows as `temp_view`, and its result is
    what is stored and counted: in a table of the result's own columns at
    `sql_table` (see `sql_result_table`), else in the raw table.
    With nothing new there is no write and no audit row.
    """

    def source(mark: datetime) -> DataFrame:
        if history is not None:
            return history
        own = tables.history.read(spark, since=mark)
        if earlier_history is not None:
            own = earlier_history.select(*[f.name for f in HISTORY_SCHEMA.fields]).unionByName(own)
        return own

    def body() -> HopOutcome:
        after = mark or au.high_water_mark(audit_log(spark, tables, earlier_audit), ctx.object_name, au.RAW_LAYER)
        increment = au.after_mark(source(after), after)
        if increment.isEmpty():
            return HopOutcome(au.RAW_LAYER, False)
        # Spread once it is known to hold rows: what is spread is read whole even to find its first row.
        increment = increment if history is not None else spread(increment)
        run, obj = resumed(spark, ctx, part, tables.raw, tables.error), tables.obj
        new_obs, src_obs, raw_obs, err_obs = Observation("new"), Observation("src"), Observation("raw"), Observation("err")
        # The mark moves past re-sent payloads too, so it is taken before they are dropped.
        increment = increment.observe(new_obs, F.unix_micros(F.max("ins_gmt_ts")).alias("latest"))
        survivors = dedup_payload(increment).observe(src_obs, F.count(F.lit(1)).alias("n"))
        tagged = order_rows(survivors, obj=obj).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            raw, target = raw_rows(tagged, run, obj), tables.raw
            if custom_sql:
                raw.createOrReplaceTempView("temp_view")
                raw = spark.sql(custom_sql)
                target = sql_result_table(sql_table, raw.schema) if sql_table else target
            target.write_batches(raw.observe(raw_obs, F.count(F.lit(1)).alias("n")), part=part, batch=run.batch_id)
            tables.error.write_batches(error_rows(tagged, run, obj).observe(err_obs, F.count(F.lit(1)).alias("n")), part=part)
        finally:
            tagged.unpersist()
        src = src_obs.get
        return HopOutcome(au.RAW_LAYER, True, int(src["n"]), int(raw_obs.get["n"]), int(err_obs.get["n"]),
                          utc_from_micros(new_obs.get["latest"]))

    part = next_part(spark, tables, ctx, au.RAW_LAYER)
    return audited(spark, tables, ctx, au.RAW_LAYER, body, part=part)


# ---------------------------------------------------------------- rw_ref


def raw_to_refined(spark: SparkSession, tables: LoadTables, ctx: RunContext,
                   raw: DataFrame | None = None, earlier_audit: DataFrame | None = None,
                   earlier_raw: DataFrame | None = None, mark: datetime | None = None) -> HopOutcome:
    """Append raw rows stamped after the `rw_ref` mark (or an explicit `mark`) to the refined table.

    Without an explicit `raw`, the hop reads its own raw table from the mark's
    day on, plus `earlier_raw` kept elsewhere.
    """

    def source(mark: datetime) -> DataFrame:
        if raw is not None:
            return raw
        own = tables.raw.read(spark, since=mark)
        if earlier_raw is not None:
            own = earlier_raw.select(*tables.raw.columns).unionByName(own)
        return own

    def body() -> HopOutcome:
        after = mark or au.high_water_mark(audit_log(spark, tables, earlier_audit), ctx.object_name, au.REFINED_LAYER)
        new = au.after_mark(source(after), after)
        if new.isEmpty():
            return HopOutcome(au.REFINED_LAYER, False)
        obs = Observation("rw_ref")
        rows = new.select(*refined_schema(tables.obj).fieldNames()[:-1]).withColumn("ref_btch_id", F.lit(ctx.batch_id)).observe(
            obs, F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("ins_gmt_ts")).alias("latest")
        )
        tables.refined.write_batches(rows, part=part)
        got = obs.get
        return HopOutcome(au.REFINED_LAYER, True, int(got["n"]), int(got["n"]), 0, utc_from_micros(got["latest"]))

    part = next_part(spark, tables, ctx, au.REFINED_LAYER)
    return audited(spark, tables, ctx, au.REFINED_LAYER, body, part=part)


def refined_backfill(spark: SparkSession, tables: LoadTables, ctx: RunContext, earlier_audit: DataFrame | None = None,
                     earlier_raw: DataFrame | None = None, earlier_refined: DataFrame | None = None) -> HopOutcome:
    """Append the raw rows up to the `rw_ref` mark that the refined table holds less often than the raw table.

    The audit row repeats the mark, so the next promotion starts where it would
    have. Each attempt writes a part of its own, and rows that an attempt left
    count as promoted, so a retry adds only what is still missing.
    """
    columns = tables.refined.columns[:-1]

    def all_rows(table: LayerTable, earlier: DataFrame | None) -> DataFrame:
        own = table.read(spark).select(*columns)
        return own if earlier is None else earlier.select(*columns).unionByName(own)

    def body() -> HopOutcome:
        mark = au.high_water_mark(audit_log(spark, tables, earlier_audit), ctx.object_name, au.REFINED_LAYER)
        due = all_rows(tables.raw, earlier_raw).where(F.col("ins_gmt_ts") <= F.lit(mark))
        missing = due.exceptAll(all_rows(tables.refined, earlier_refined)).withColumn("ref_btch_id", F.lit(ctx.batch_id))
        n = _written(missing, tables.refined, tables.refined.free_part(spark, ctx.batch_id, "ref_btch_id"))
        return HopOutcome(au.REFINED_LAYER, n > 0, n, n, 0, mark)

    return audited(spark, tables, ctx, au.REFINED_LAYER, body, part=next_part(spark, tables, ctx, au.REFINED_LAYER))


def layered_load(spark: SparkSession, landing_folder: str, tables: LoadTables, ctx: RunContext,
                 custom_sql: str | None = None, earlier_history: DataFrame | None = None,
                 earlier_raw: DataFrame | None = None, earlier_audit: DataFrame | None = None) -> list[HopOutcome]:
    """file_to_history, history_to_raw, raw_to_refined in order; a failure stops the run.

    `earlier_*` are layers kept elsewhere (read-only) that count as part of the
    history, raw and audit tables; each later hop sees what earlier hops wrote.
    """
    return [
        file_to_history(spark, landing_folder, tables, ctx),
        history_to_raw(spark, tables, ctx, custom_sql=custom_sql, earlier_audit=earlier_audit,
                       earlier_history=earlier_history),
        raw_to_refined(spark, tables, ctx, earlier_audit=earlier_audit, earlier_raw=earlier_raw),
    ]


def load_objects(spark: SparkSession, messages: DataFrame, root: str, ctx: RunContext,
                 objects: Sequence[LoadObject] = (ORDERS, SHIPMENTS, RETURNS)) -> LayerTable:
    """Load each object from its topic through all layers; returns the audit table they share.

    Each object has its own tables under `root`. A failing hop is audited and stops the run.
    """
    audit = LoadTables.under(root).audit
    for obj in objects:
        tables = replace(LoadTables.under(f"{root}/{obj.name}", obj), audit=audit)
        run = ctx.with_(object_name=obj.name)
        messages_to_history(spark, messages, tables, run)
        history_to_raw(spark, tables, run)
        raw_to_refined(spark, tables, run)
    return audit


def audit_rows_of_run(spark: SparkSession, tables: LoadTables, ctx: RunContext) -> DataFrame:
    return tables.audit.read(spark).where(F.col("btch_id") == ctx.batch_id)
