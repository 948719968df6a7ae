"""Runnable jobs over a folder of tables (`<folder>/<table>.parquet`).

Each job takes `(spark, tables_dir)`, reads the tables it needs, and returns
its result as a DataFrame; jobs that store results write them under a fresh
folder inside the session's shared checkpoint folder and return what they
wrote, read back. Parameters that a scheduler would pass (run time, batch id,
source key) are the module constants below.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierload.context import RunContext
from tierload.functions.keys import crc32_text, md5_key, record_text
from tierload.functions.text import is_blank, split_delimited
from tierload.operators import audit as au
from tierload.operators import delimited as dl
from tierload.operators import dedup as dd
from tierload.operators import documents as doc
from tierload.operators import enrich as en
from tierload.operators import quality as qa
from tierload.operators import reports as rp
from tierload.operators import reshape as rs
from tierload.operators import stock as sk
from tierload.operators import versions as vs
from tierload.plans import loads
from tierload.plans.replay import replay_batches
from tierload.plans.routing import read_routed, route_topics
from tierload.session import new_work_dir, spread, use_utc
from tierload.sources.files import read_delimited, read_lines_without_header, string_schema, write_delimited
from tierload.sources.tables import LayerTable, VersionedTable, read_parquet_table

RUN_TIME = datetime(2024, 7, 15, tzinfo=timezone.utc)
ORDER_CONTEXT = RunContext(job_name="ORDJB900", run_time=RUN_TIME, object_name="ord_orders",
                           source_key="ORD_ORDERS", file_name="ord_orders_history")
PARTNER_AS_OF = datetime(2023, 12, 1, tzinfo=timezone.utc)
STOCK_DAY = date(2024, 7, 1)
LANDING_MARKER = "heartbeat"
COLUMN_MAP = [
    ("ord_id", "order_id"), ("ln_nr", "line_nr"), ("sold_to_id", "account_id"),
    ("upper(crncy)", "currency"), (None, "region_cd"), ("src_sys", "source_system"),
]
CUSTOM_SQL = ("SELECT ord_id, ln_nr, upper(crncy) AS crncy, net_amt, ld_jb_nr "
              "FROM temp_view WHERE ord_typ <> 'ZFD'")
ORDER_TOTALS_SQL = """
SELECT ord_id, upper(crncy) AS crncy, count(*) AS line_count, sum(qty) AS total_qty, sum(qty * unit_prc) AS gross_amt
FROM temp_view GROUP BY ord_id, upper(crncy)
"""
LOOKUP_STEP_1 = """
SELECT r.net_amt, c.fiscal_year, c.fiscal_quarter, x.party_id
FROM temp_view r
LEFT JOIN fiscal_calendar c ON c.day = r.crt_dt
LEFT JOIN (SELECT DISTINCT * FROM party_xref) x
  ON x.source_system = r.src_sys AND trim(x.legacy_id) = trim(r.sold_to_id)
WHERE r.ord_sts IN ('F', 'C')
"""
LOOKUP_STEP_2 = """
SELECT fiscal_year, fiscal_quarter, party_id, count(*) AS line_count,
       CAST(sum(net_amt) AS DECIMAL(28,2)) AS net_amt_sum
FROM temp_view GROUP BY fiscal_year, fiscal_quarter, party_id
"""
REFINED_KEYS = [
    en.KeyCheck("party_xref", ["src_sys", "sold_to_id"], ["source_system", "legacy_id"]),
    en.KeyCheck("order_raw", ["ord_id", "ln_nr", "ld_jb_nr"], ["ord_id", "ln_nr", "ld_jb_nr"]),
    en.KeyCheck("partner_versions", ["ptnr_id"], ["partner_id"]),
]
EXPORT_COLUMNS = [("ord_id", "ORDER_ID"), ("ln_nr", "LINE_NR"), ("crncy", "CURRENCY"), ("net_amt", "AMOUNT"),
                  ("crt_dt", "CREATED")]
EXPORT_CONDITION = "ord_sts = 'F'"
TOPIC_TABLES = {"ord-orders": "hist_orders", "ord-shipments": "hist_shipments", "ord-returns": "hist_returns"}
TOPIC_LIST = ["ord-orders", "ord-shipments", "ord-returns"]


def _table(spark: SparkSession, tables_dir: str, name: str, heavy: bool = False) -> DataFrame:
    """A table of the folder; `heavy` marks per-row CPU work (JSON, patterns) that
    should use every core even when the table arrives as a single split."""
    use_utc(spark)
    df = read_parquet_table(spark, tables_dir, name)
    return spread(df) if heavy else df


# ------------------------------------------------------------ landing and staging


def clean_landing_lines(spark, tables_dir):
    """Landed lines without blank lines and lines holding the marker text."""
    lines = _table(spark, tables_dir, "landing_lines")
    return rs.drop_blank_lines(rs.drop_matching_lines(lines, LANDING_MARKER)).select("file_name", "line_no", "value")


def column_map(spark, tables_dir):
    """Staging columns selected and renamed by an ordered source-to-target map."""
    return rs.map_columns(_table(spark, tables_dir, "order_staging"), COLUMN_MAP)


def cast_currency(spark, tables_dir):
    """Each distinct source money text with its signed decimal amount."""
    return qa.cast_currency(_table(spark, tables_dir, "order_staging"))


def cast_staging_types(spark, tables_dir):
    """Staging order lines typed by pattern; text failing its rule becomes NULL."""
    return qa.cast_staging_types(_table(spark, tables_dir, "order_staging", heavy=True).select(*qa.STAGING_COLUMNS))


def nullify_empty(spark, tables_dir):
    """Staging rows with zero-length text turned into NULL (spaces kept)."""
    return qa.nullify_empty(_table(spark, tables_dir, "order_staging").select(*qa.STAGING_COLUMNS))


def key_check(spark, tables_dir):
    """Staging rows flagged valid when order id and line number hold real values."""
    return qa.key_check(_table(spark, tables_dir, "order_staging").select(*qa.STAGING_COLUMNS), ["ord_id", "ln_nr"])


def domain_check(spark, tables_dir):
    """Staging rows flagged valid when order type and status are allowed values."""
    st = _table(spark, tables_dir, "order_staging").select(*qa.STAGING_COLUMNS)
    return qa.domain_check(st, {"ord_typ": qa.ORDER_TYPES, "ord_sts": qa.ORDER_STATUSES})


def validate_staging_rows(spark, tables_dir):
    """Every data-quality rule applied to staging rows, with error code and message."""
    return qa.validate(_table(spark, tables_dir, "order_staging", heavy=True).select(*qa.STAGING_COLUMNS))


def reject_summary(spark, tables_dir):
    """Failures per rule and column with their share, so source teams see where rejects come from."""
    return qa.reject_summary(_table(spark, tables_dir, "order_staging", heavy=True))


def record_fingerprint(spark, tables_dir):
    """One comparable key per distinct staging record text, with its copy count."""
    st = _table(spark, tables_dir, "order_staging", heavy=True)
    texts = st.select(record_text(qa.STAGING_COLUMNS).alias("record_text"))
    per_text = texts.groupBy("record_text").agg(F.count(F.lit(1)).alias("copies"))
    return per_text.select("record_text", md5_key("record_text").alias("fingerprint"), "copies")


def reject_file_export(spark, tables_dir):
    """Rejected staging rows written as CSV reject files, read back."""
    st = qa.validate(_table(spark, tables_dir, "order_staging").select(*qa.STAGING_COLUMNS))
    rejects = st.where(~F.col("is_valid")).select(*qa.STAGING_COLUMNS, "err_cd")
    path = new_work_dir(spark, "reject_files")
    write_delimited(rejects, path, sep=",")
    return read_delimited(spark, path, string_schema([*qa.STAGING_COLUMNS, "err_cd"]))


# ------------------------------------------------------------ raw layer


def md5_key_job(spark, tables_dir):
    """Stable non-negative 64-bit surrogate key per order line key text."""
    raw = _table(spark, tables_dir, "order_raw").select("ord_id", "ln_nr").distinct()
    text = F.concat(F.col("ord_id"), F.lit("|"), F.col("ln_nr").cast("string"))
    return raw.select("ord_id", "ln_nr", text.alias("key_text"), md5_key(text).alias("sk"))


def crc32_key(spark, tables_dir):
    """Short, non-unique CRC-32 key per distinct SKU."""
    raw = _table(spark, tables_dir, "order_raw").select("sku").distinct()
    return raw.select("sku", crc32_text("sku").alias("crc"))


def dedup_rows(spark, tables_dir):
    """Raw rows repeating in everything but message id and insert time, collapsed to the first."""
    return dd.dedup_rows(_table(spark, tables_dir, "order_raw"))


def dedup_keys(spark, tables_dir):
    """One raw row per order line key: the first one loaded."""
    return dd.dedup_keys(_table(spark, tables_dir, "order_raw"), ["ord_id", "ln_nr"])


def order_current_state(spark, tables_dir):
    """Latest loaded version of every order line, with how many batches loaded it."""
    raw = _table(spark, tables_dir, "order_raw")
    cols = [*loads.BUSINESS_COLUMNS, "ins_gmt_ts", "ld_jb_nr"]
    return dd.latest_with_load_count(raw, ["ord_id", "ln_nr"], ["ins_gmt_ts", "ld_jb_nr", "intgtn_fbrc_msg_id"], cols)


def currency_convert(spark, tables_dir):
    """SPOT and AVG exchange rates, USD amounts and validity flags per raw line."""
    raw = _table(spark, tables_dir, "order_raw").select("ord_id", "ln_nr", "crncy", "crt_dt", "net_amt", "ld_jb_nr")
    return en.currency_convert(raw, _table(spark, tables_dir, "exchange_rates"))


def missing_rate_report(spark, tables_dir):
    """Currency and month pairs of raw lines with no average rate, with counts and sums."""
    raw = _table(spark, tables_dir, "order_raw").select("crncy", "crt_dt", "net_amt")
    return en.missing_rates(raw, _table(spark, tables_dir, "exchange_rates"))


def legacy_id_map(spark, tables_dir):
    """Master party id of each raw line's source system and legacy account."""
    raw = _table(spark, tables_dir, "order_raw").select("ord_id", "ln_nr", "src_sys", "sold_to_id", "ld_jb_nr")
    return en.legacy_id_map(raw, _table(spark, tables_dir, "party_xref"))


def sold_to_party_coverage(spark, tables_dir):
    """Share of raw lines per source system that map to a master party."""
    return en.party_coverage(_table(spark, tables_dir, "order_raw"), _table(spark, tables_dir, "party_xref"))


def calendar_enrich(spark, tables_dir):
    """Fiscal year, quarter and month of each raw line's creation date."""
    raw = _table(spark, tables_dir, "order_raw").select("ord_id", "ln_nr", "crt_dt", "ld_jb_nr")
    return en.calendar_enrich(raw, _table(spark, tables_dir, "fiscal_calendar"))


def usd_amount_by_fiscal_period(spark, tables_dir):
    """USD amounts per fiscal period and source system, with unconverted lines."""
    return en.usd_by_fiscal_period(_table(spark, tables_dir, "order_raw"), _table(spark, tables_dir, "exchange_rates"),
                                   _table(spark, tables_dir, "fiscal_calendar"))


def foreign_key_check(spark, tables_dir):
    """Partner ids of raw lines missing from the partner table; empty means the check passes."""
    return en.orphan_keys(_table(spark, tables_dir, "order_raw"), "ptnr_id",
                          _table(spark, tables_dir, "partner_versions"), "partner_id")


def refined_key_integrity(spark, tables_dir):
    """Keys of refined order lines, single and composite, that the account, raw or partner table lacks."""
    parents = {c.parent: _table(spark, tables_dir, c.parent) for c in REFINED_KEYS}
    return en.missing_keys(_table(spark, tables_dir, "order_refined"), parents, REFINED_KEYS)


def lookup_sql_chain(spark, tables_dir):
    """Two user SQL steps with lookup tables over raw lines, the second reading the first."""
    lookups = {"party_xref": _table(spark, tables_dir, "party_xref"),
               "fiscal_calendar": _table(spark, tables_dir, "fiscal_calendar")}
    return en.run_sql_steps(spark, _table(spark, tables_dir, "order_raw"), [LOOKUP_STEP_1, LOOKUP_STEP_2], lookups)


def custom_sql_transform(spark, tables_dir):
    """User SQL over the valid typed rows; its result is what is stored and
    counted (the count goes to a `hist_rw` audit row), and is returned as stored."""
    result = en.run_sql_steps(spark, _table(spark, tables_dir, "order_raw"), [CUSTOM_SQL])
    root = new_work_dir(spark, "custom_sql")
    obs = Observation("custom_sql_rows")
    started = loads.utc_now()
    result.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{root}/result")
    n = int(obs.get["n"])
    audit = LayerTable(f"{root}/audit", au.AUDIT_SCHEMA, loads.AUDIT_PARTITIONS)
    audit.write_batches(au.audit_row(spark, ORDER_CONTEXT, au.RAW_LAYER, au.SUCCESS, started, loads.utc_now(),
                                     RUN_TIME, n, n, 0))
    return spark.read.schema(result.schema).parquet(f"{root}/result")


def approx_price_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile unit price per currency."""
    return rp.approx_quantiles(_table(spark, tables_dir, "order_raw"), "unit_prc", "crncy")


def delimited_export(spark, tables_dir):
    """Filtered raw lines exported as pipe-delimited files with a header, read back."""
    raw = _table(spark, tables_dir, "order_raw")
    out = raw.where(EXPORT_CONDITION).select(*[F.col(s).alias(t) for s, t in EXPORT_COLUMNS])
    path = new_work_dir(spark, "export")
    write_delimited(out, path, sep="|", quote_when_needed=False)
    return read_lines_without_header(spark, path, "|".join(t for _, t in EXPORT_COLUMNS))


# ------------------------------------------------------------ history layer


def dedup_payload(spark, tables_dir):
    """One history row per exact payload text: the earliest loaded copy."""
    return dd.dedup_payload(_table(spark, tables_dir, "msg_history"))


def json_flatten(spark, tables_dir):
    """One flat text row per order item of every valid history payload."""
    hist = _table(spark, tables_dir, "msg_history", heavy=True)
    return doc.flatten_documents(hist, keep=["intgtn_fbrc_msg_id", "ld_jb_nr"])


def json_quarantine(spark, tables_dir):
    """History rows whose payload is not one JSON object, written to a quarantine
    error table (by batch) and returned as stored."""
    hist = _table(spark, tables_dir, "msg_history", heavy=True)
    rows = doc.quarantine(hist, keep=["intgtn_fbrc_msg_id", "ins_gmt_ts", "ld_jb_nr"])
    table = LayerTable(new_work_dir(spark, "quarantine"), rows.schema)
    table.write_batches(rows, rebalance=True)  # rows of all batches at once
    return table.read(spark)


def payload_path_inventory(spark, tables_dir):
    """Every leaf path in the distinct valid payloads, with how many payloads use it."""
    return doc.payload_paths(_table(spark, tables_dir, "msg_history", heavy=True))


def duplicate_message_report(spark, tables_dir):
    """Rows, distinct, re-sent and exactly repeated payloads per history batch."""
    return rp.duplicate_messages(_table(spark, tables_dir, "msg_history"))


def _history_hop(spark, tables_dir, name):
    """Run the hist_rw hop over the given history and audit log; outputs go to a new folder."""
    tables = loads.LoadTables.under(new_work_dir(spark, name))
    outcome = loads.history_to_raw(spark, tables, ORDER_CONTEXT, history=_table(spark, tables_dir, "msg_history", heavy=True),
                                   earlier_audit=_table(spark, tables_dir, "load_audit"))
    return tables, outcome


def history_to_raw(spark, tables_dir):
    """The raw rows the hist_rw hop writes."""
    tables, _ = _history_hop(spark, tables_dir, "history_to_raw")
    return tables.raw.read(spark)


def history_to_error(spark, tables_dir):
    """The error rows the hist_rw hop writes."""
    tables, _ = _history_hop(spark, tables_dir, "history_to_error")
    return tables.error.read(spark).select(*loads.ERROR_COLUMNS)


def load_metrics(spark, tables_dir):
    """The source, target and error counts the hist_rw hop audits."""
    _, out = _history_hop(spark, tables_dir, "load_metrics")
    return spark.createDataFrame([(out.src, out.tgt, out.err)], "src_rec_qty bigint, tgt_rec_qty bigint, err_rec_qty bigint")


def raw_to_refined(spark, tables_dir):
    """The rows the rw_ref hop appends to the refined table."""
    tables = loads.LoadTables.under(new_work_dir(spark, "raw_to_refined"))
    loads.raw_to_refined(spark, tables, ORDER_CONTEXT, raw=_table(spark, tables_dir, "order_raw"),
                         earlier_audit=_table(spark, tables_dir, "load_audit"))
    return tables.refined.read(spark).select(*loads.REFINED_COLUMNS)


def refined_backfill(spark, tables_dir):
    """Raw rows that the incremental promotion passed over, appended to the refined table."""
    tables = loads.LoadTables.under(new_work_dir(spark, "refined_backfill"))
    loads.refined_backfill(spark, tables, ORDER_CONTEXT, earlier_audit=_table(spark, tables_dir, "load_audit"),
                           earlier_raw=_table(spark, tables_dir, "order_raw"), earlier_refined=_table(spark, tables_dir, "order_refined"))
    return tables.refined.read(spark).select(*loads.REFINED_COLUMNS)


def refined_vs_raw_reconciliation(spark, tables_dir):
    """Per raw batch, order lines due for promotion, promoted, lost and pending."""
    return au.refined_reconciliation(_table(spark, tables_dir, "order_raw"), _table(spark, tables_dir, "order_refined"),
                                     _table(spark, tables_dir, "load_audit"), loads.REFINED_COLUMNS)


def refined_to_enriched(spark, tables_dir):
    """The latest version of every refined line with party, fiscal period and USD amount, written as the enriched table."""
    lines = dd.keep_first(_table(spark, tables_dir, "order_refined"), ["ord_id", "ln_nr"], ["ins_gmt_ts", "ld_jb_nr"], latest=True)
    lines = en.legacy_id_map(lines, _table(spark, tables_dir, "party_xref"))
    lines = en.calendar_enrich(lines, _table(spark, tables_dir, "fiscal_calendar"))
    lines = en.currency_convert(lines, _table(spark, tables_dir, "exchange_rates"), ["AVG"])
    table = VersionedTable(new_work_dir(spark, "order_enriched"), lines.schema)
    table.write_version(spark, lines)
    return table.read(spark)


def partner_compensation_base(spark, tables_dir):
    """Refined sales in USD per partner and fiscal month, at the tier the partner had when the order was created."""
    lines = dd.keep_first(_table(spark, tables_dir, "order_refined"), ["ord_id", "ln_nr"], ["ins_gmt_ts", "ld_jb_nr"], latest=True)
    lines = en.calendar_enrich(lines, _table(spark, tables_dir, "fiscal_calendar"), fields=["fiscal_year", "fiscal_month"])
    lines = en.currency_convert(lines, _table(spark, tables_dir, "exchange_rates"), ["AVG"])
    return rp.sales_by_tier(lines, _table(spark, tables_dir, "partner_versions"))


def custom_sql_load(spark, tables_dir):
    """The history-to-raw load storing what a user's SQL makes of the valid rows, in a table of its own columns."""
    history, audit = _table(spark, tables_dir, "msg_history", heavy=True), _table(spark, tables_dir, "load_audit")
    root = new_work_dir(spark, "custom_sql_load")
    loads.history_to_raw(spark, loads.LoadTables.under(root), ORDER_CONTEXT, history=history, earlier_audit=audit,
                         custom_sql=ORDER_TOTALS_SQL, sql_table=f"{root}/order_totals")
    _, result, _ = loads.transform_history(history, ORDER_CONTEXT, ORDER_TOTALS_SQL)
    return loads.sql_result_table(f"{root}/order_totals", result.schema).read(spark)


def multi_object_load(spark, tables_dir):
    """Orders, shipments and returns loaded from their topics through all layers; the audit rows of the run."""
    audit = loads.load_objects(spark, _table(spark, tables_dir, "topic_messages", heavy=True), new_work_dir(spark, "objects"), ORDER_CONTEXT)
    return audit.read(spark).select("obj_nm", "dta_lyr_nm", "jb_stts_cd", "src_rec_qty", "tgt_rec_qty", "err_rec_qty")


def batch_replay_history(spark, tables_dir):
    """Which history batches the incremental rule processes or skips, in arrival order."""
    return replay_batches(_table(spark, tables_dir, "msg_history", heavy=True), ORDER_CONTEXT)


# ------------------------------------------------------------ audit log


def high_water_mark(spark, tables_dir):
    """Incremental-load mark of every object and layer in the audit log."""
    return au.high_water_marks(_table(spark, tables_dir, "load_audit"))


def load_reconciliation(spark, tables_dir):
    """Audited file-load target counts next to the history rows actually present, per batch."""
    return au.load_reconciliation(_table(spark, tables_dir, "load_audit"), _table(spark, tables_dir, "msg_history"))


def late_arrival_report(spark, tables_dir):
    """Raw batches loaded after the refined mark but stamped at or before it (never promoted)."""
    mark = au.high_water_mark(_table(spark, tables_dir, "load_audit"), "ord_orders", au.REFINED_LAYER)
    return au.late_arrivals(_table(spark, tables_dir, "order_raw"), mark)


def new_files_only(spark, tables_dir):
    """Landing files that no successful audited file load has taken yet."""
    return au.files_not_loaded(_table(spark, tables_dir, "landing_lines"), _table(spark, tables_dir, "load_audit"))


# ------------------------------------------------------------ partner master


def partner_current_snapshot(spark, tables_dir):
    """One current version per partner, exposing partners with conflicting current rows."""
    return vs.current_snapshot(_table(spark, tables_dir, "partner_versions"))


def partner_as_of(spark, tables_dir):
    """Each partner's version as it stood at the as-of time."""
    return vs.as_of(_table(spark, tables_dir, "partner_versions"), PARTNER_AS_OF)


def partner_changes_not_in_master(spark, tables_dir):
    """Incoming partner records whose values are not already a current version."""
    cols = [vs.PARTNER_KEY, *vs.PARTNER_ATTRS]
    return vs.not_current(_table(spark, tables_dir, "partner_changes"), _table(spark, tables_dir, "partner_versions"), cols)


def _versioned_partners(spark, name: str, seed: DataFrame) -> VersionedTable:
    table = VersionedTable(new_work_dir(spark, name), seed.schema)
    table.write_version(spark, seed)
    return table


def partner_scd2_merge(spark, tables_dir):
    """Merge partner changes at the run time; the new version is written beside
    the one being read and becomes current when committed."""
    versions = _table(spark, tables_dir, "partner_versions")
    table = _versioned_partners(spark, "partner_versions", versions)
    merged = vs.partner_merge(table.read(spark), _table(spark, tables_dir, "partner_changes"), RUN_TIME)
    table.write_version(spark, merged)
    return table.read(spark)


def scd2_replay(spark, tables_dir):
    """The versioned partner table after applying incoming records day by day."""
    versions = _table(spark, tables_dir, "partner_versions")
    return vs.partner_replay_by_day(versions, _table(spark, tables_dir, "partner_changes"))


# ------------------------------------------------------------ partner files


def _feed(spark, tables_dir):
    lines = _table(spark, tables_dir, "partner_feed_lines", heavy=True)
    return lines, dl.first_lines(lines)


def split_record(spark, tables_dir):
    """Partner file lines split into fields, honouring quotes and escaped quotes."""
    lines = _table(spark, tables_dir, "partner_feed_lines")
    return lines.where(~is_blank("line")).select("file_name", "line_no", split_delimited("line").alias("fields"))


def align_to_schema(spark, tables_dir):
    """Partner data lines aligned to the target columns by their own file's header."""
    lines, headers = _feed(spark, tables_dir)
    return dl.align(lines, headers)


def drift_projection(spark, tables_dir):
    """Partner data lines of every header variant projected onto one common schema."""
    lines, headers = _feed(spark, tables_dir)
    return dl.drift_projection(lines, headers)


def missing_columns(spark, tables_dir):
    """Mapped columns each distinct partner header lacks, with its file count."""
    _, headers = _feed(spark, tables_dir)
    return dl.missing_columns(headers)


def normalize_headers(spark, tables_dir):
    """Partner header field names normalized into safe column names."""
    _, headers = _feed(spark, tables_dir)
    return dl.normalized_headers(headers)


def schema_drift_report(spark, tables_dir):
    """Per partner file: header drift and line-shape counts, to catch damage before loading."""
    lines, headers = _feed(spark, tables_dir)
    return dl.drift_report(lines, headers)


def _stock_and_lines(spark, tables_dir):
    """Stock per product by the partners' valid inventory lines, and the current order lines."""
    checked = dl.partner_rules(dl.align(*_feed(spark, tables_dir)))
    stock = sk.partner_stock(dl.type_partner_rows(checked.where("is_valid")), STOCK_DAY)
    order = ["ins_gmt_ts", "ld_jb_nr", "intgtn_fbrc_msg_id"]
    raw = _table(spark, tables_dir, "order_raw").select(*loads.BUSINESS_COLUMNS, *order)
    return stock, dd.keep_first(raw, ["ord_id", "ln_nr"], order, latest=True)


def aged_inventory(spark, tables_dir):
    """Stock held by partners, by the age of the newest shipments that account for it."""
    return sk.aged_stock(*_stock_and_lines(spark, tables_dir), STOCK_DAY)


def channel_inventory_split(spark, tables_dir):
    """Stock held by partners, split between sales channels by what each sold in the last 90 days.

    The coefficients are written as a table, and the split is written from it."""
    partners = vs.current_snapshot(_table(spark, tables_dir, "partner_versions"))
    shares = sk.channel_shares(*_stock_and_lines(spark, tables_dir), partners, STOCK_DAY)
    root = new_work_dir(spark, "channel_inventory")
    coefficients = VersionedTable(f"{root}/coefficients", shares.schema)
    coefficients.write_version(spark, shares)
    split = coefficients.read(spark).select("product", "channel", "coefficient", (F.col("coefficient") * F.col("stock")).alias("split_qty"))
    table = VersionedTable(f"{root}/split", split.schema)
    table.write_version(spark, split)
    return table.read(spark)


# ------------------------------------------------------------ message log


def topic_route(spark, tables_dir):
    """Messages of listed topics routed to their history tables in one pass, read back."""
    root = new_work_dir(spark, "topic_route")
    route_topics(_table(spark, tables_dir, "topic_messages"), TOPIC_LIST, TOPIC_TABLES, root, ORDER_CONTEXT)
    return read_routed(spark, root).select("target_table", "payload", "intgtn_fbrc_msg_id")


def hot_account_report(spark, tables_dir):
    """Ten accounts sending the most messages per topic, with their share."""
    return rp.hot_accounts(_table(spark, tables_dir, "topic_messages"))


def topic_partition_report(spark, tables_dir):
    """Per log partition: volume, tombstones, offsets and gaps, time range, late messages, retries."""
    return rp.partition_report(_table(spark, tables_dir, "topic_messages"))


def approx_distinct_accounts(spark, tables_dir):
    """Estimated distinct sending accounts per topic and day."""
    return rp.approx_distinct_accounts(_table(spark, tables_dir, "topic_messages"))


def approx_hot_accounts(spark, tables_dir):
    """Accounts holding at least one percent of a topic's keyed messages."""
    return rp.heavy_hitters(_table(spark, tables_dir, "topic_messages"))
