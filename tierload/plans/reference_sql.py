"""Reference SQL (DuckDB dialect) for jobs in `tierload.plans.jobs`.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the matching job returns; the tests run both and
compare the results as multisets. Time values assume a UTC session.
"""

from tierload.operators.quality import STAGING_COLUMNS

_STAGING = ", ".join(STAGING_COLUMNS)
_SPACES = "' '"

HIGH_WATER_MARKS = """
SELECT obj_nm, dta_lyr_nm,
       coalesce(max(ld_ts) FILTER (WHERE lower(jb_stts_cd) = 'success' AND tgt_rec_qty > 0
                                     AND CAST(ld_ts AS DATE) <> DATE '9999-12-31'),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
FROM load_audit
GROUP BY obj_nm, dta_lyr_nm
"""

FILES_NOT_LOADED = """
SELECT file_name, count(*) AS line_count
FROM landing_lines
WHERE file_name NOT IN (SELECT fl_nm FROM load_audit
                        WHERE dta_lyr_nm = 'fl_hist' AND lower(jb_stts_cd) = 'success' AND fl_nm IS NOT NULL)
GROUP BY file_name
"""

LOAD_RECONCILIATION = """
WITH a AS (
  SELECT btch_id AS batch_id, CAST(sum(tgt_rec_qty) AS BIGINT) AS audited_rows
  FROM load_audit
  WHERE obj_nm = 'ord_orders' AND dta_lyr_nm = 'fl_hist' AND lower(jb_stts_cd) = 'success'
  GROUP BY btch_id),
h AS (SELECT ld_jb_nr AS batch_id, count(*) AS history_rows FROM msg_history GROUP BY ld_jb_nr)
SELECT coalesce(a.batch_id, h.batch_id) AS batch_id, a.audited_rows,
       coalesce(h.history_rows, 0) AS history_rows,
       coalesce(h.history_rows, 0) - a.audited_rows AS difference
FROM a FULL OUTER JOIN h ON a.batch_id = h.batch_id
"""

CLEAN_LANDING_LINES = f"""
SELECT file_name, line_no, value
FROM landing_lines
WHERE NOT contains(lower(value), 'heartbeat') AND length(trim(value, {_SPACES})) > 0
"""

COLUMN_MAP = """
SELECT ord_id AS order_id, ln_nr AS line_nr, sold_to_id AS account_id, upper(crncy) AS currency,
       CAST(NULL AS VARCHAR) AS region_cd, src_sys AS source_system
FROM order_staging
"""

NULLIFY_EMPTY = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in STAGING_COLUMNS) + " FROM order_staging"


def _bad_key(c: str) -> str:
    t = f"trim({c}, {_SPACES})"
    return f"({c} IS NULL OR {t} = '' OR {t} = '(null)' OR ends_with({t}, '?'))"


KEY_CHECK = f"""
SELECT {_STAGING}, NOT ({_bad_key('ord_id')} OR {_bad_key('ln_nr')}) AS is_valid
FROM order_staging
"""

DOMAIN_CHECK = f"""
SELECT {_STAGING},
       coalesce(upper(ord_typ) IN ('ZOR', 'ZRE', 'ZCR', 'ZFD', 'ZSO'), false)
       AND coalesce(upper(ord_sts) IN ('O', 'F', 'C', 'H', 'P'), false) AS is_valid
FROM order_staging
"""

DEDUP_PAYLOAD = """
SELECT payload, intgtn_fbrc_msg_id, ins_gmt_ts, ld_jb_nr
FROM (SELECT *, row_number() OVER (PARTITION BY payload
                                   ORDER BY ins_gmt_ts, intgtn_fbrc_msg_id, ld_jb_nr) AS rn
      FROM msg_history)
WHERE rn = 1
"""

_RAW_COLUMNS = ("ord_id, ln_nr, ord_typ, ord_sts, crt_dt, crncy, net_amt, sku, qty, unit_prc, ship_flg, sold_to_id, "
                "ptnr_id, src_sys, intgtn_fbrc_msg_id, src_sys_upd_ts, src_sys_ky, lgcl_dlt_ind, ins_gmt_ts, "
                "upd_gmt_ts, src_sys_extrc_gmt_ts, src_sys_btch_nr, fl_nm, ld_jb_nr")
_BUSINESS = "ord_id, ln_nr, ord_typ, ord_sts, crt_dt, crncy, net_amt, sku, qty, unit_prc, ship_flg, sold_to_id, ptnr_id, src_sys"

_ORDER_KEYS_SEQ = ("ord_id", "ln_nr", "ins_gmt_ts", "intgtn_fbrc_msg_id", "ld_jb_nr")
# Rows tied on the ordering columns are told apart by the remaining columns, NULL lowest.
_DEDUP_TIE_BREAK = ", ".join(
    f"{c.strip()} ASC NULLS FIRST" for c in _RAW_COLUMNS.split(",") if c.strip() not in _ORDER_KEYS_SEQ
)

DEDUP_KEYS = f"""
SELECT {_RAW_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY ord_id, ln_nr
                                   ORDER BY ins_gmt_ts, intgtn_fbrc_msg_id, ld_jb_nr, {_DEDUP_TIE_BREAK}) AS rn
      FROM order_raw)
WHERE rn = 1
"""

_LATEST_TIE_BREAK = ", ".join(
    f"{c.strip()} DESC NULLS LAST" for c in _BUSINESS.split(",") if c.strip() not in ("ord_id", "ln_nr")
)

ORDER_CURRENT_STATE = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY ord_id, ln_nr
                               ORDER BY ins_gmt_ts DESC, ld_jb_nr DESC, intgtn_fbrc_msg_id DESC,
                                        {_LATEST_TIE_BREAK}) AS rn
  FROM order_raw),
loads AS (SELECT ord_id, ln_nr, count(DISTINCT ld_jb_nr) AS load_count FROM order_raw GROUP BY ord_id, ln_nr)
SELECT {", ".join("l." + c.strip() for c in _BUSINESS.split(","))}, l.ins_gmt_ts, l.ld_jb_nr, loads.load_count
FROM latest l JOIN loads ON l.ord_id = loads.ord_id AND l.ln_nr = loads.ln_nr
WHERE l.rn = 1
"""

ORPHAN_PARTNER_IDS = """
SELECT ptnr_id, count(*) AS line_count
FROM order_raw r
WHERE NOT EXISTS (SELECT 1 FROM partner_versions p WHERE p.partner_id IS NOT DISTINCT FROM r.ptnr_id)
GROUP BY ptnr_id
"""

PARTNER_CHANGES_NOT_CURRENT = """
SELECT partner_id, partner_nm, ctry_cd, tier, sts FROM partner_changes
EXCEPT
SELECT partner_id, partner_nm, ctry_cd, tier, sts FROM partner_versions WHERE dl_load_flag = 'Y'
"""

_PARTNER_ORDER = ("dl_load_date DESC, src_sys_upd_ts DESC, partner_nm DESC NULLS LAST, ctry_cd DESC NULLS LAST, "
                  "tier DESC NULLS LAST, sts DESC NULLS LAST")

PARTNER_CURRENT_SNAPSHOT = f"""
WITH y AS (SELECT DISTINCT * FROM partner_versions WHERE dl_load_flag = 'Y' AND partner_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY {_PARTNER_ORDER}) AS rn,
             count(*) OVER (PARTITION BY partner_id) AS current_rows
      FROM y)
SELECT partner_id, partner_nm, ctry_cd, tier, sts, dl_load_date, current_rows FROM r WHERE rn = 1
"""

PARTNER_AS_OF = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY {_PARTNER_ORDER}) AS rn
           FROM partner_versions
           WHERE partner_id IS NOT NULL AND dl_load_date <= TIMESTAMPTZ '2023-12-01 00:00:00+00')
SELECT partner_id, partner_nm, ctry_cd, tier, sts, dl_load_date FROM r WHERE rn = 1
"""

CALENDAR_ENRICH = """
SELECT r.ord_id, r.ln_nr, r.crt_dt, r.ld_jb_nr, c.fiscal_year, c.fiscal_quarter, c.fiscal_month
FROM order_raw r LEFT JOIN fiscal_calendar c ON c.day = r.crt_dt
"""

_XREF = f"(SELECT DISTINCT source_system, trim(legacy_id, {_SPACES}) AS legacy_key, party_id FROM party_xref)"

LEGACY_ID_MAP = f"""
SELECT r.ord_id, r.ln_nr, r.src_sys, r.sold_to_id, r.ld_jb_nr, x.party_id
FROM order_raw r
LEFT JOIN {_XREF} x ON x.source_system = r.src_sys AND x.legacy_key = trim(r.sold_to_id, {_SPACES})
"""

SOLD_TO_PARTY_COVERAGE = f"""
WITH m AS (
  SELECT r.src_sys, r.sold_to_id, x.party_id
  FROM order_raw r
  LEFT JOIN {_XREF} x ON x.source_system = r.src_sys AND x.legacy_key = trim(r.sold_to_id, {_SPACES}))
SELECT src_sys, count(*) AS line_count, count(party_id) AS mapped_lines,
       CAST(count(party_id) AS DOUBLE) / count(*) AS coverage,
       count(DISTINCT sold_to_id) FILTER (WHERE party_id IS NULL) AS distinct_unmapped_accounts
FROM m GROUP BY src_sys
"""

_MONTH = "CAST(date_trunc('month', o.crt_dt) AS DATE)"
_RATE_KEY = f"upper(trim(o.crncy, {_SPACES}))"

CURRENCY_CONVERT = f"""
WITH r AS (SELECT DISTINCT currency, rate_type, period, rate FROM exchange_rates)
SELECT o.ord_id, o.ln_nr, o.crncy, o.crt_dt, o.net_amt, o.ld_jb_nr,
       s.currency IS NOT NULL AS SPOT_Currency_Rate_Valid, s.rate AS OPE_SPOT_Rate,
       CAST(round(o.net_amt * s.rate, 2) AS DECIMAL(20,2)) AS OPE_SPOT_Rate_Amount_USD,
       a.currency IS NOT NULL AS AVG_Currency_Rate_Valid, a.rate AS OPE_AVG_Rate,
       CAST(round(o.net_amt * a.rate, 2) AS DECIMAL(20,2)) AS OPE_AVG_Rate_Amount_USD
FROM order_raw o
LEFT JOIN r s ON s.rate_type = 'SPOT' AND s.currency = {_RATE_KEY} AND s.period = {_MONTH}
LEFT JOIN r a ON a.rate_type = 'AVG' AND a.currency = {_RATE_KEY} AND a.period = {_MONTH}
"""

MISSING_RATES = f"""
WITH r AS (SELECT DISTINCT currency, period FROM exchange_rates WHERE rate_type = 'AVG')
SELECT o.crncy, {_MONTH} AS period, count(*) AS line_count,
       CAST(sum(o.net_amt) AS DECIMAL(28,2)) AS net_amt_sum
FROM order_raw o
LEFT JOIN r ON r.currency = {_RATE_KEY} AND r.period = {_MONTH}
WHERE r.currency IS NULL
GROUP BY o.crncy, {_MONTH}
"""

USD_BY_FISCAL_PERIOD = f"""
WITH r AS (SELECT DISTINCT currency, period, rate FROM exchange_rates WHERE rate_type = 'AVG'),
e AS (
  SELECT o.src_sys, c.fiscal_year, c.fiscal_month,
         CAST(round(o.net_amt * r.rate, 2) AS DECIMAL(20,2)) AS usd
  FROM order_raw o
  LEFT JOIN r ON r.currency = {_RATE_KEY} AND r.period = {_MONTH}
  LEFT JOIN fiscal_calendar c ON c.day = o.crt_dt)
SELECT fiscal_year, fiscal_month, src_sys, count(*) AS line_count,
       CAST(sum(usd) AS DECIMAL(30,2)) AS usd_amount, count(*) - count(usd) AS unconverted_lines
FROM e GROUP BY fiscal_year, fiscal_month, src_sys
"""

LOOKUP_SQL_CHAIN = f"""
WITH s1 AS (
  SELECT r.net_amt, c.fiscal_year, c.fiscal_quarter, x.party_id
  FROM order_raw r
  LEFT JOIN fiscal_calendar c ON c.day = r.crt_dt
  LEFT JOIN (SELECT DISTINCT * FROM party_xref) x
    ON x.source_system = r.src_sys AND trim(x.legacy_id, {_SPACES}) = trim(r.sold_to_id, {_SPACES})
  WHERE r.ord_sts IN ('F', 'C'))
SELECT fiscal_year, fiscal_quarter, party_id, count(*) AS line_count,
       CAST(sum(net_amt) AS DECIMAL(28,2)) AS net_amt_sum
FROM s1 GROUP BY fiscal_year, fiscal_quarter, party_id
"""

CUSTOM_SQL_RESULT = """
SELECT ord_id, ln_nr, upper(crncy) AS crncy, net_amt, ld_jb_nr FROM order_raw WHERE ord_typ <> 'ZFD'
"""

HOT_ACCOUNTS = """
WITH c AS (SELECT topic, key, count(*) AS message_count FROM topic_messages WHERE key IS NOT NULL GROUP BY topic, key),
t AS (SELECT topic, sum(message_count) AS total FROM c GROUP BY topic),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.topic ORDER BY message_count DESC, key ASC) AS rnk FROM c)
SELECT r.topic, CAST(r.rnk AS INTEGER) AS rank, decode(r.key) AS account, r.message_count,
       CAST(r.message_count AS DOUBLE) / t.total AS share
FROM r JOIN t ON r.topic = t.topic
WHERE r.rnk <= 10
"""

TOPIC_PARTITIONS = """
WITH w AS (
  SELECT *,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS kv_rn
  FROM topic_messages)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE "timestamp" < prev_max) AS late_messages,
       count(*) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL AND kv_rn > 1) AS retries
FROM w GROUP BY topic, "partition"
"""

LATE_ARRIVALS = """
WITH m AS (
  SELECT coalesce(max(ld_ts) FILTER (WHERE lower(jb_stts_cd) = 'success' AND tgt_rec_qty > 0
                                       AND CAST(ld_ts AS DATE) <> DATE '9999-12-31'),
                  TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM load_audit WHERE obj_nm = 'ord_orders' AND dta_lyr_nm = 'rw_ref'),
b AS (
  SELECT ld_jb_nr, ins_gmt_ts,
         CASE WHEN regexp_matches(ld_jb_nr, '_[0-9]{14}$')
              THEN CAST(try_strptime(regexp_extract(ld_jb_nr, '_([0-9]{14})$', 1), '%Y%m%d%H%M%S') AS TIMESTAMPTZ)
         END AS batch_time
  FROM order_raw)
SELECT b.ld_jb_nr, b.batch_time, min(b.ins_gmt_ts) AS min_ins_gmt_ts,
       count(*) FILTER (WHERE b.ins_gmt_ts <= m.mark) AS missed_rows
FROM b CROSS JOIN m
WHERE b.batch_time > m.mark
GROUP BY b.ld_jb_nr, b.batch_time
HAVING count(*) FILTER (WHERE b.ins_gmt_ts <= m.mark) > 0
"""

DUPLICATE_MESSAGES = """
WITH e AS (SELECT payload, min(ins_gmt_ts) AS earliest FROM msg_history GROUP BY payload),
p AS (SELECT ld_jb_nr, payload, count(*) AS n, max(ins_gmt_ts) AS latest FROM msg_history GROUP BY ld_jb_nr, payload),
f AS (SELECT ld_jb_nr, count(*) AS full_rows
      FROM (SELECT DISTINCT ld_jb_nr, payload, intgtn_fbrc_msg_id, ins_gmt_ts FROM msg_history)
      GROUP BY ld_jb_nr)
SELECT p.ld_jb_nr, CAST(sum(p.n) AS BIGINT) AS row_count, count(*) AS distinct_payloads,
       count(*) FILTER (WHERE e.earliest < p.latest) AS resent_payloads,
       CAST(sum(p.n) - max(f.full_rows) AS BIGINT) AS exact_repeat_rows
FROM p JOIN e ON p.payload = e.payload JOIN f ON p.ld_jb_nr = f.ld_jb_nr
GROUP BY p.ld_jb_nr
"""

ROUTED_MESSAGES = """
SELECT CASE topic WHEN 'ord-orders' THEN 'hist_orders' WHEN 'ord-shipments' THEN 'hist_shipments'
                  WHEN 'ord-returns' THEN 'hist_returns' END AS target_table,
       decode(value) AS payload, "offset" AS intgtn_fbrc_msg_id
FROM topic_messages
WHERE topic IN ('ord-orders', 'ord-shipments', 'ord-returns') AND value IS NOT NULL
"""

NORMALIZED_HEADERS = """
SELECT DISTINCT line AS header, translate(line, '@:- ()', '____') AS normalized
FROM partner_feed_lines WHERE line_no = 1
"""

_MONEY = f"""CASE WHEN ends_with(m0, '-') AND length(m0) > 1 THEN '-' || left(m0, length(m0) - 1)
     WHEN starts_with(m0, '(') AND ends_with(m0, ')') AND length(m0) > 2 THEN '-' || substr(m0, 2, length(m0) - 2)
     ELSE m0 END"""
_M0 = f"regexp_replace(trim(net_amt, {_SPACES}), '[$,]', '', 'g')"

CAST_CURRENCY = f"""
WITH d AS (SELECT DISTINCT net_amt FROM order_staging),
m AS (SELECT net_amt, {_MONEY.replace('m0', _M0)} AS money FROM d)
SELECT net_amt,
       CASE WHEN regexp_full_match(money, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(money AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS amount
FROM m
"""


def _filled(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _int_bad(c: str) -> str:
    return (f"({_filled(c)} AND NOT coalesce(regexp_full_match({c}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({c} AS INTEGER) IS NOT NULL, false))")


def _double_bad(c: str, text: str) -> str:
    return (f"({_filled(c)} AND NOT coalesce(regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({text} AS DOUBLE)), false))")


_REJECT_RULES = [
    ("required", "ord_id", f"(ord_id IS NULL OR trim(ord_id, {_SPACES}) = '')"),
    ("required", "ln_nr", f"(ln_nr IS NULL OR trim(ln_nr, {_SPACES}) = '')"),
    ("required", "sold_to_id", f"(sold_to_id IS NULL OR trim(sold_to_id, {_SPACES}) = '')"),
    ("key", "ord_id", _bad_key("ord_id")),
    ("domain", "ord_typ", "NOT coalesce(upper(ord_typ) IN ('ZOR', 'ZRE', 'ZCR', 'ZFD', 'ZSO'), false)"),
    ("domain", "ord_sts", "NOT coalesce(upper(ord_sts) IN ('O', 'F', 'C', 'H', 'P'), false)"),
    ("length", "notes", f"({_filled('notes')} AND length(notes) > 4000)"),
    ("date", "crt_dt", f"({_filled('crt_dt')} AND NOT coalesce(regexp_full_match(crt_dt, '[0-9]{{8}}') "
                       "AND try_strptime(crt_dt, '%Y%m%d') IS NOT NULL, false))"),
    ("int", "ln_nr", _int_bad("ln_nr")),
    ("int", "qty", _int_bad("qty")),
    ("double", "unit_prc", _double_bad("unit_prc", "unit_prc")),
    ("double", "net_amt", _double_bad("net_amt", "money")),
    ("boolean", "ship_flg", f"({_filled('ship_flg')} AND lower(trim(ship_flg, {_SPACES})) NOT IN ('true', 'false'))"),
]

REJECT_SUMMARY = (
    f"WITH s AS (SELECT *, {_MONEY.replace('m0', _M0)} AS money FROM order_staging),\n"
    "a AS (SELECT count(*) AS total, "
    + ", ".join(f"count(*) FILTER (WHERE {cond}) AS f{i}" for i, (_, _, cond) in enumerate(_REJECT_RULES))
    + " FROM s)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{rule}' AS rule, '{col}' AS column_name, f{i} AS failed_rows, "
        f"CAST(f{i} AS DOUBLE) / total AS invalid_share FROM a"
        for i, (rule, col, _) in enumerate(_REJECT_RULES)
    )
)

VALIDATE_STAGING_ROWS = (
    f"WITH s AS (SELECT *, {_MONEY.replace('m0', _M0)} AS money FROM order_staging)\n"
    f"SELECT {_STAGING}, NOT ("
    + " OR ".join(cond for _, _, cond in _REJECT_RULES)
    + ") AS is_valid, CASE WHEN "
    + " OR ".join(cond for _, _, cond in _REJECT_RULES)
    + " THEN '100' END AS err_cd, nullif(concat_ws('; ', "
    + ", ".join(f"CASE WHEN {cond} THEN '{rule}:{col}' END" for rule, col, cond in _REJECT_RULES)
    + "), '') AS err_msg FROM s"
)

_INT_TEXT = "'[+-]?[0-9]+'"
_DOUBLE_TEXT = "'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'"

CAST_STAGING_TYPES = f"""
WITH s AS (SELECT *, {_MONEY.replace('m0', _M0)} AS money FROM order_staging)
SELECT nullif(ord_id, '') AS ord_id,
       CASE WHEN regexp_full_match(ln_nr, {_INT_TEXT}) THEN TRY_CAST(ln_nr AS INTEGER) END AS ln_nr,
       nullif(ord_typ, '') AS ord_typ, nullif(ord_sts, '') AS ord_sts,
       CASE WHEN regexp_full_match(crt_dt, '[0-9]{{8}}') THEN CAST(try_strptime(crt_dt, '%Y%m%d') AS DATE) END AS crt_dt,
       nullif(crncy, '') AS crncy,
       CASE WHEN regexp_full_match(money, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(money AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS net_amt,
       nullif(sku, '') AS sku,
       CASE WHEN regexp_full_match(qty, {_INT_TEXT}) THEN TRY_CAST(qty AS INTEGER) END AS qty,
       CASE WHEN regexp_full_match(unit_prc, {_DOUBLE_TEXT}) AND isfinite(TRY_CAST(unit_prc AS DOUBLE))
            THEN TRY_CAST(unit_prc AS DOUBLE) END AS unit_prc,
       CASE lower(trim(ship_flg, {_SPACES})) WHEN 'true' THEN true WHEN 'false' THEN false END AS ship_flg,
       nullif(sold_to_id, '') AS sold_to_id, nullif(ptnr_id, '') AS ptnr_id, nullif(src_sys, '') AS src_sys,
       nullif(notes, '') AS notes, nullif(intgtn_fbrc_msg_id, '') AS intgtn_fbrc_msg_id
FROM s
"""

_ROW_GROUP = ", ".join(c.strip() for c in _RAW_COLUMNS.split(",") if c.strip() not in ("intgtn_fbrc_msg_id", "ins_gmt_ts"))

DEDUP_ROWS = f"""
SELECT {_RAW_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY {_ROW_GROUP} ORDER BY ins_gmt_ts, intgtn_fbrc_msg_id) AS rn
      FROM order_raw)
WHERE rn = 1
"""

MISSING_COLUMNS = """
SELECT line AS header,
       list_filter(['ptnr_id', 'sku', 'snapshot_dt', 'on_hand_qty', 'unit_cost', 'crncy', 'warehouse'],
                   lambda x: NOT list_contains(string_split(line, ','), x)) AS missing,
       count(DISTINCT file_name) AS file_count
FROM partner_feed_lines WHERE line_no = 1
GROUP BY line
"""

DELIMITED_EXPORT_LINES = """
SELECT concat_ws('|', coalesce(ord_id, ''), coalesce(CAST(ln_nr AS VARCHAR), ''), coalesce(crncy, ''),
                 coalesce(CAST(net_amt AS VARCHAR), ''), coalesce(strftime(crt_dt, '%Y-%m-%d'), '')) AS line
FROM order_raw WHERE ord_sts = 'F'
"""

_PARTNER_COLS = "partner_id, partner_nm, ctry_cd, tier, sts, src_sys_upd_ts"
_ARRIVAL_ORDER = ("src_sys_upd_ts DESC, partner_nm DESC NULLS LAST, ctry_cd DESC NULLS LAST, "
                  "tier DESC NULLS LAST, sts DESC NULLS LAST")


def _partner_merge(load_date: str) -> str:
    return f"""
WITH inc AS (SELECT DISTINCT {_PARTNER_COLS} FROM partner_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY {_ARRIVAL_ORDER}) AS rn FROM inc),
k AS (SELECT DISTINCT partner_id FROM inc WHERE partner_id IS NOT NULL)
SELECT v.partner_id, v.partner_nm, v.ctry_cd, v.tier, v.sts, v.src_sys_upd_ts,
       CASE WHEN v.dl_load_flag = 'Y' AND k.partner_id IS NOT NULL THEN 'N' ELSE v.dl_load_flag END AS dl_load_flag,
       v.dl_load_date
FROM partner_versions v LEFT JOIN k ON v.partner_id = k.partner_id
UNION ALL
SELECT {_PARTNER_COLS}, CASE WHEN partner_id IS NULL OR rn = 1 THEN 'Y' ELSE 'N' END AS dl_load_flag,
       {load_date} AS dl_load_date
FROM w
"""


PARTNER_MERGE = _partner_merge("TIMESTAMPTZ '2024-07-15 00:00:00+00'")
# Replaying day by day ends with each key's greatest arrival current, and every
# arrival stamped with the midnight after its day.
PARTNER_REPLAY_BY_DAY = _partner_merge(
    "CAST(CAST(CAST(src_sys_upd_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS TIMESTAMPTZ)")


def _md5_key_sql(texts: str) -> str:
    """Recursive MD5 key over `texts` (a query with columns id..., key_text)."""
    signed_limit, wrap = "9223372036854775808", "18446744073709551616"
    return f"""
WITH RECURSIVE t AS ({texts}),
h AS (
  SELECT *, CAST(CAST(('0x' || substr(md5(key_text), 17, 16)) AS UBIGINT) AS HUGEINT) AS v FROM t
  UNION ALL
  SELECT * EXCLUDE (v),
         CAST(CAST(('0x' || substr(md5(CAST(v - {wrap} AS VARCHAR)), 17, 16)) AS UBIGINT) AS HUGEINT) AS v
  FROM h WHERE v >= {signed_limit})
SELECT * EXCLUDE (v), CAST(v AS BIGINT) AS sk FROM h WHERE v < {signed_limit}
"""


MD5_KEYS = _md5_key_sql(
    "SELECT DISTINCT ord_id, ln_nr, ord_id || '|' || CAST(ln_nr AS VARCHAR) AS key_text FROM order_raw")

RECORD_FINGERPRINTS = (
    "SELECT key_text AS record_text, sk AS fingerprint, copies FROM ("
    + _md5_key_sql(
        "SELECT concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in STAGING_COLUMNS)
        + ") AS key_text, count(*) AS copies FROM order_staging GROUP BY 1")
    + ")"
)


# CRC-32 of ASCII text (one code point per byte): per byte, xor it in and take
# eight reflected steps with the IEEE polynomial 0xEDB88320 (= 3988292384).
CRC32_KEYS = """
SELECT sku,
       CAST(xor(list_reduce(
                  list_prepend(CAST(4294967295 AS BIGINT),
                               list_transform(string_split(sku, ''), lambda c: CAST(unicode(c) AS BIGINT))),
                  lambda acc, b: list_reduce(list_prepend(xor(acc, b), range(8)),
                                             lambda x, i: xor(x >> 1, 3988292384 & -(x & 1)))),
                4294967295) AS VARCHAR) AS crc
FROM (SELECT DISTINCT sku FROM order_raw)
"""

# Landing lines as history rows, stamped with the run time and batch id of the
# runnable jobs (2024-07-15 00:00 UTC, ORDJB900_20240715000000).
LANDED_HISTORY = """
SELECT value AS payload, CAST(999999 AS BIGINT) AS intgtn_fbrc_msg_id,
       TIMESTAMPTZ '2024-07-15 00:00:00+00' AS ins_gmt_ts, 'ORDJB900_20240715000000' AS ld_jb_nr
FROM landing_lines
"""

REFINED_INCREMENT = f"""
WITH m AS (
  SELECT coalesce(max(ld_ts) FILTER (WHERE lower(jb_stts_cd) = 'success' AND tgt_rec_qty > 0
                                       AND CAST(ld_ts AS DATE) <> DATE '9999-12-31'),
                  TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM load_audit WHERE obj_nm = 'ord_orders' AND dta_lyr_nm = 'rw_ref')
SELECT {_BUSINESS}, ins_gmt_ts, ld_jb_nr
FROM order_raw CROSS JOIN m
WHERE ins_gmt_ts > m.mark
"""

_REFINED_MARKS = """
  SELECT TIMESTAMPTZ '1900-01-01 00:00:00+00' AS mark
  UNION ALL
  SELECT ld_ts FROM load_audit
  WHERE obj_nm = 'ord_orders' AND dta_lyr_nm = 'rw_ref' AND lower(jb_stts_cd) = 'success' AND tgt_rec_qty > 0
    AND CAST(ld_ts AS DATE) <> DATE '9999-12-31'
"""

REFINED_BACKFILL = f"""
WITH marks AS ({_REFINED_MARKS})
SELECT {_BUSINESS}, ins_gmt_ts, ld_jb_nr FROM order_raw WHERE ins_gmt_ts <= (SELECT max(mark) FROM marks)
EXCEPT ALL
SELECT {_BUSINESS}, ins_gmt_ts, ld_jb_nr FROM order_refined
"""

REFINED_RECONCILIATION = f"""
WITH marks AS ({_REFINED_MARKS}),
raw_rows AS (SELECT {_BUSINESS}, ins_gmt_ts, ld_jb_nr FROM order_raw),
missing AS (SELECT * FROM raw_rows EXCEPT ALL SELECT * FROM order_refined),
surplus AS (SELECT * FROM order_refined EXCEPT ALL SELECT * FROM raw_rows),
batches AS (
  SELECT ld_jb_nr, coalesce((SELECT max(mark) FROM marks
                             WHERE mark < try_strptime(regexp_extract(ld_jb_nr, '_([0-9]{{14}})$', 1), '%Y%m%d%H%M%S')::TIMESTAMPTZ),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark_before
  FROM (SELECT ld_jb_nr FROM order_raw UNION SELECT ld_jb_nr FROM order_refined))
SELECT ld_jb_nr, mark_before,
  (SELECT count(*) FROM raw_rows r WHERE r.ld_jb_nr = b.ld_jb_nr),
  (SELECT count(*) FROM raw_rows r WHERE r.ld_jb_nr = b.ld_jb_nr AND r.ins_gmt_ts > b.mark_before),
  (SELECT count(*) FROM order_refined r WHERE r.ld_jb_nr = b.ld_jb_nr),
  (SELECT count(*) FROM missing r WHERE r.ld_jb_nr = b.ld_jb_nr AND r.ins_gmt_ts <= (SELECT max(mark) FROM marks)),
  (SELECT count(*) FROM missing r WHERE r.ld_jb_nr = b.ld_jb_nr AND r.ins_gmt_ts > (SELECT max(mark) FROM marks)),
  (SELECT count(*) FROM surplus r WHERE r.ld_jb_nr = b.ld_jb_nr)
FROM batches b
"""

# The latest version of each refined line; NULL sorts lowest.
ENRICHED_LINES = f"""
WITH latest AS (
  SELECT {_BUSINESS}, ins_gmt_ts, ld_jb_nr FROM order_refined
  QUALIFY row_number() OVER (PARTITION BY ord_id, ln_nr ORDER BY ins_gmt_ts DESC, ld_jb_nr DESC, ord_typ DESC, ord_sts DESC,
    crt_dt DESC NULLS LAST, crncy DESC NULLS LAST, net_amt DESC NULLS LAST, sku DESC, qty DESC, unit_prc DESC NULLS LAST,
    ship_flg DESC NULLS LAST, sold_to_id DESC, ptnr_id DESC NULLS LAST, src_sys DESC) = 1)
SELECT l.*, x.party_id, c.fiscal_year, c.fiscal_quarter, c.fiscal_month, e.rate IS NOT NULL, e.rate,
  CAST(round(l.net_amt * e.rate, 2) AS DECIMAL(20,2))
FROM latest l
LEFT JOIN (SELECT DISTINCT source_system, trim(legacy_id, ' ') AS legacy_id, party_id FROM party_xref) x
  ON x.source_system = l.src_sys AND x.legacy_id = trim(l.sold_to_id, ' ')
LEFT JOIN fiscal_calendar c ON c.day = l.crt_dt
LEFT JOIN (SELECT DISTINCT currency, period, rate FROM exchange_rates WHERE rate_type = 'AVG') e
  ON e.currency = upper(trim(l.crncy, ' ')) AND e.period = date_trunc('month', l.crt_dt)
"""

LINES_PER_FILE = """
SELECT file_name, count(*) AS lines_landed FROM landing_lines GROUP BY file_name
"""

FIRST_COPY_PER_MESSAGE = """
SELECT topic, decode(key) AS account, "partition", "offset", copies
FROM (SELECT topic, key, "partition", "offset",
             row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY topic, key, value) AS copies
      FROM topic_messages WHERE value IS NOT NULL)
WHERE rn = 1
"""

# Fields of each non-blank partner line: a field is a double-quoted run (with
# backslash escapes) or a run of non-commas, each followed by a comma.
SPLIT_PARTNER_LINES = r"""
SELECT file_name, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                     THEN replace(substr(f, 2, length(f) - 2), '\"', '"') ELSE f END) AS fields
FROM partner_feed_lines
WHERE length(trim(line, ' ')) > 0
"""

_SPLIT_FIELD = r"""regexp_extract_all(@TEXT@ || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)"""
_UNQUOTE = r"""list_transform(@FIELDS@, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                     THEN replace(substr(f, 2, length(f) - 2), '\"', '"') ELSE f END)"""


def _split_sql(text: str) -> str:
    return _UNQUOTE.replace("@FIELDS@", _SPLIT_FIELD.replace("@TEXT@", text))


def _position(target: str) -> str:
    found = f"coalesce(list_position(list_reverse(canon), '{target}'), 0)"
    return f"CASE WHEN {found} > 0 THEN len(canon) - {found} + 1 END"


def _aligned(columns: list[str], trimmed: bool) -> str:
    header = f"""
WITH h AS (
  SELECT file_name, line AS header,
         list_transform({_split_sql('line')},
                        lambda f: CASE lower(translate(trim(f, ' '), '@:- ()', '____'))
                                  WHEN '_ns_unit_cost_usd' THEN 'unit_cost'
                                  ELSE lower(translate(trim(f, ' '), '@:- ()', '____')) END) AS canon
  FROM partner_feed_lines WHERE line_no = 1),
p AS (SELECT file_name, header, {", ".join(f"{_position(c)} AS p_{c}" for c in columns)} FROM h),
d AS (
  SELECT l.file_name, l.line_no, {_split_sql('l.line')} AS fields, p.*
  FROM partner_feed_lines l JOIN p ON l.file_name = p.file_name
  WHERE length(trim(l.line, ' ')) > 0 AND l.line <> p.header)
"""
    if trimmed:
        cols = [f"CASE WHEN p_{c} IS NULL OR p_{c} > len(fields) THEN '' ELSE trim(fields[p_{c}], ' ') END AS {c}"
                for c in columns]
    else:
        cols = [f"CASE WHEN p_{c} IS NULL OR p_{c} > len(fields) THEN NULL ELSE fields[p_{c}] END AS {c}"
                for c in columns]
    return header + f"SELECT file_name, line_no, {', '.join(cols)} FROM d"


_PARTNER_TARGETS = ["ptnr_id", "sku", "snapshot_dt", "on_hand_qty", "unit_cost", "crncy", "warehouse"]
ALIGNED_PARTNER_LINES = _aligned(_PARTNER_TARGETS, trimmed=True)
DRIFT_PROJECTED_LINES = _aligned(_PARTNER_TARGETS + ["comments"], trimmed=False)

_CANON = "CASE lower(n) WHEN '_ns_unit_cost_usd' THEN 'unit_cost' ELSE lower(n) END"
_TARGET_LIST = "[" + ", ".join(f"'{t}'" for t in _PARTNER_TARGETS) + "]"
_DATA_LINE = "length(trim(l.line, ' ')) > 0 AND l.line <> hc.header"

PARTNER_FILE_PROFILE = f"""
WITH hn AS (
  SELECT file_name, line AS header, len({_split_sql('line')}) AS nh,
         list_transform({_split_sql('line')}, lambda f: translate(trim(f, ' '), '@:- ()', '____')) AS names
  FROM partner_feed_lines WHERE line_no = 1),
hc AS (SELECT *, list_transform(names, lambda n: {_CANON}) AS canon FROM hn),
s AS (
  SELECT l.file_name,
         count(*) FILTER (WHERE {_DATA_LINE}) AS data_lines,
         count(*) FILTER (WHERE length(trim(l.line, ' ')) = 0) AS blank_lines,
         count(*) FILTER (WHERE l.line_no <> 1 AND l.line = hc.header) AS repeated_headers,
         count(*) FILTER (WHERE {_DATA_LINE} AND len({_split_sql('l.line')}) < hc.nh) AS short_rows,
         count(*) FILTER (WHERE {_DATA_LINE} AND len({_split_sql('l.line')}) > hc.nh) AS long_rows
  FROM partner_feed_lines l LEFT JOIN hc ON l.file_name = hc.file_name
  GROUP BY l.file_name)
SELECT s.file_name, hc.header,
       list_filter({_TARGET_LIST}, lambda t: NOT list_contains(hc.canon, t)) AS missing,
       list_filter(hc.names, lambda n: NOT list_contains({_TARGET_LIST}, {_CANON})) AS extra,
       data_lines, blank_lines, repeated_headers, short_rows, long_rows
FROM s LEFT JOIN hc ON s.file_name = hc.file_name
"""

# Refined keys that a parent table lacks; NULL equals NULL in every part of a key.
MISSING_REFINED_KEYS = """
WITH keys AS (
    SELECT 'party_xref' AS parent_table, src_sys AS key_1, sold_to_id AS key_2, NULL::VARCHAR AS key_3 FROM order_refined
    UNION ALL SELECT 'order_raw', ord_id, ln_nr::VARCHAR, ld_jb_nr FROM order_refined
    UNION ALL SELECT 'partner_versions', ptnr_id, NULL, NULL FROM order_refined),
held AS (
    SELECT 'party_xref' AS parent_table, source_system AS key_1, legacy_id AS key_2, NULL::VARCHAR AS key_3 FROM party_xref
    UNION SELECT 'order_raw', ord_id, ln_nr::VARCHAR, ld_jb_nr FROM order_raw
    UNION SELECT 'partner_versions', partner_id, NULL, NULL FROM partner_versions)
SELECT parent_table, key_1, key_2, key_3, count(*) AS line_count
FROM keys k
WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.parent_table = k.parent_table AND h.key_1 IS NOT DISTINCT FROM k.key_1
    AND h.key_2 IS NOT DISTINCT FROM k.key_2 AND h.key_3 IS NOT DISTINCT FROM k.key_3)
GROUP BY ALL
"""

# Stock per product on 1 July 2024, by the partners' latest inventory, and the current order lines.
_STOCK_AND_LINES = f"""
WITH valid AS (
  SELECT DISTINCT ptnr_id, sku, CAST(snapshot_dt AS DATE) AS snapshot_dt, TRY_CAST(on_hand_qty AS INTEGER) AS on_hand_qty,
         TRY_CAST(unit_cost AS DOUBLE) AS unit_cost, crncy, warehouse, file_name
  FROM ({ALIGNED_PARTNER_LINES})
  WHERE ptnr_id <> '' AND sku <> '' AND regexp_full_match(snapshot_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(snapshot_dt AS DATE) <= DATE '2024-07-01'
    AND (on_hand_qty = '' OR regexp_full_match(on_hand_qty, '[+-]?[0-9]+') AND TRY_CAST(on_hand_qty AS INTEGER) IS NOT NULL)
    AND (unit_cost = '' OR regexp_full_match(unit_cost, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))),
stock AS (
  SELECT regexp_replace(sku, '-[^-]*$', '') AS product, sum(coalesce(on_hand_qty, 0)) AS stock
  FROM (SELECT * FROM valid QUALIFY snapshot_dt = max(snapshot_dt) OVER (PARTITION BY ptnr_id))
  GROUP BY 1 HAVING sum(coalesce(on_hand_qty, 0)) > 0),
lines AS (SELECT *, regexp_replace(sku, '-[^-]*$', '') AS product FROM ({ORDER_CURRENT_STATE}) WHERE qty > 0 AND net_amt > 0)"""

AGED_INVENTORY = f"""{_STOCK_AND_LINES},
days AS (SELECT product, crt_dt, sum(qty) AS shipped FROM lines WHERE ship_flg AND crt_dt <= DATE '2024-07-01' GROUP BY ALL),
filled AS (
  SELECT product, DATE '2024-07-01' - crt_dt AS age,
         greatest(0, least(shipped, stock - coalesce(sum(shipped) OVER (
           PARTITION BY product ORDER BY crt_dt DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS taken
  FROM days JOIN stock USING (product)),
parts AS (
  SELECT product, CASE WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 ELSE 4 END AS bucket_nr, taken FROM filled
  UNION ALL
  SELECT product, 0, stock - coalesce((SELECT sum(taken) FROM filled f WHERE f.product = s.product), 0) FROM stock s)
SELECT product, bucket_nr::INTEGER, sum(taken)::BIGINT FROM parts GROUP BY product, bucket_nr HAVING sum(taken) > 0
"""

CHANNEL_INVENTORY_SPLIT = f"""{_STOCK_AND_LINES},
sold AS (
  SELECT product, coalesce(tier, 'NONE') AS channel, sum(qty) AS qty
  FROM lines LEFT JOIN ({PARTNER_CURRENT_SNAPSHOT}) p ON p.partner_id = ptnr_id
  WHERE crt_dt BETWEEN DATE '2024-07-01' - 89 AND DATE '2024-07-01' GROUP BY ALL),
shares AS (
  SELECT product, channel, qty FROM stock JOIN sold USING (product)
  UNION ALL
  SELECT s.product, a.channel, a.qty FROM stock s, (SELECT channel, sum(qty) AS qty FROM sold GROUP BY channel) a
  WHERE s.product NOT IN (SELECT product FROM sold))
SELECT product, channel, qty::DOUBLE / sum(qty) OVER (PARTITION BY product) AS coefficient,
       qty::DOUBLE / sum(qty) OVER (PARTITION BY product) * stock AS split_qty
FROM shares JOIN stock USING (product)
"""

PARTNER_COMPENSATION_BASE = f"""
WITH enriched(ord_id, ln_nr, ord_typ, ord_sts, crt_dt, crncy, net_amt, sku, qty, unit_prc, ship_flg, sold_to_id, ptnr_id, src_sys, ins_gmt_ts, ld_jb_nr,
              party_id, fiscal_year, fiscal_quarter, fiscal_month, valid, rate, usd) AS ({ENRICHED_LINES}),
tiered AS (
  SELECT e.*, (SELECT first(tier ORDER BY {_PARTNER_ORDER}) FROM partner_versions
               WHERE partner_id = e.ptnr_id AND dl_load_date <= e.crt_dt::TIMESTAMP AT TIME ZONE 'UTC') AS tier
  FROM enriched e)
SELECT ptnr_id, fiscal_year, fiscal_month, tier, count(*), CAST(sum(usd) AS DECIMAL(30,2)), count(*) - count(usd)
FROM tiered GROUP BY ptnr_id, fiscal_year, fiscal_month, tier
"""
