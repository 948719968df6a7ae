"""Jobs against their DuckDB reference SQL, on the sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from tierload.plans import jobs
from tierload.plans import reference_sql as ref

PAIRS = {
    "high_water_mark": (jobs.high_water_mark, ref.HIGH_WATER_MARKS),
    "new_files_only": (jobs.new_files_only, ref.FILES_NOT_LOADED),
    "load_reconciliation": (jobs.load_reconciliation, ref.LOAD_RECONCILIATION),
    "clean_landing_lines": (jobs.clean_landing_lines, ref.CLEAN_LANDING_LINES),
    "column_map": (jobs.column_map, ref.COLUMN_MAP),
    "nullify_empty": (jobs.nullify_empty, ref.NULLIFY_EMPTY),
    "key_check": (jobs.key_check, ref.KEY_CHECK),
    "domain_check": (jobs.domain_check, ref.DOMAIN_CHECK),
    "dedup_payload": (jobs.dedup_payload, ref.DEDUP_PAYLOAD),
    "dedup_keys": (jobs.dedup_keys, ref.DEDUP_KEYS),
    "order_current_state": (jobs.order_current_state, ref.ORDER_CURRENT_STATE),
    "foreign_key_check": (jobs.foreign_key_check, ref.ORPHAN_PARTNER_IDS),
    "refined_key_integrity": (jobs.refined_key_integrity, ref.MISSING_REFINED_KEYS),
    "partner_changes_not_in_master": (jobs.partner_changes_not_in_master, ref.PARTNER_CHANGES_NOT_CURRENT),
    "partner_current_snapshot": (jobs.partner_current_snapshot, ref.PARTNER_CURRENT_SNAPSHOT),
    "partner_as_of": (jobs.partner_as_of, ref.PARTNER_AS_OF),
    "calendar_enrich": (jobs.calendar_enrich, ref.CALENDAR_ENRICH),
    "legacy_id_map": (jobs.legacy_id_map, ref.LEGACY_ID_MAP),
    "sold_to_party_coverage": (jobs.sold_to_party_coverage, ref.SOLD_TO_PARTY_COVERAGE),
    "currency_convert": (jobs.currency_convert, ref.CURRENCY_CONVERT),
    "missing_rate_report": (jobs.missing_rate_report, ref.MISSING_RATES),
    "usd_amount_by_fiscal_period": (jobs.usd_amount_by_fiscal_period, ref.USD_BY_FISCAL_PERIOD),
    "lookup_sql_chain": (jobs.lookup_sql_chain, ref.LOOKUP_SQL_CHAIN),
    "custom_sql_transform": (jobs.custom_sql_transform, ref.CUSTOM_SQL_RESULT),
    "hot_account_report": (jobs.hot_account_report, ref.HOT_ACCOUNTS),
    "topic_partition_report": (jobs.topic_partition_report, ref.TOPIC_PARTITIONS),
    "late_arrival_report": (jobs.late_arrival_report, ref.LATE_ARRIVALS),
    "duplicate_message_report": (jobs.duplicate_message_report, ref.DUPLICATE_MESSAGES),
    "topic_route": (jobs.topic_route, ref.ROUTED_MESSAGES),
    "normalize_headers": (jobs.normalize_headers, ref.NORMALIZED_HEADERS),
    "reject_summary": (jobs.reject_summary, ref.REJECT_SUMMARY),
    "cast_currency": (jobs.cast_currency, ref.CAST_CURRENCY),
    "validate_staging_rows": (jobs.validate_staging_rows, ref.VALIDATE_STAGING_ROWS),
    "cast_staging_types": (jobs.cast_staging_types, ref.CAST_STAGING_TYPES),
    "dedup_rows": (jobs.dedup_rows, ref.DEDUP_ROWS),
    "missing_columns": (jobs.missing_columns, ref.MISSING_COLUMNS),
    "delimited_export": (jobs.delimited_export, ref.DELIMITED_EXPORT_LINES),
    "partner_scd2_merge": (jobs.partner_scd2_merge, ref.PARTNER_MERGE),
    "scd2_replay": (jobs.scd2_replay, ref.PARTNER_REPLAY_BY_DAY),
    "md5_key": (jobs.md5_key_job, ref.MD5_KEYS),
    "record_fingerprint": (jobs.record_fingerprint, ref.RECORD_FINGERPRINTS),
    "crc32_key": (jobs.crc32_key, ref.CRC32_KEYS),
    "raw_to_refined": (jobs.raw_to_refined, ref.REFINED_INCREMENT),
    "refined_backfill": (jobs.refined_backfill, ref.REFINED_BACKFILL),
    "refined_vs_raw_reconciliation": (jobs.refined_vs_raw_reconciliation, ref.REFINED_RECONCILIATION),
    "refined_to_enriched": (jobs.refined_to_enriched, ref.ENRICHED_LINES),
    "split_record": (jobs.split_record, ref.SPLIT_PARTNER_LINES),
    "align_to_schema": (jobs.align_to_schema, ref.ALIGNED_PARTNER_LINES),
    "drift_projection": (jobs.drift_projection, ref.DRIFT_PROJECTED_LINES),
    "aged_inventory": (jobs.aged_inventory, ref.AGED_INVENTORY),
    "channel_inventory_split": (jobs.channel_inventory_split, ref.CHANNEL_INVENTORY_SPLIT),
    "partner_compensation_base": (jobs.partner_compensation_base, ref.PARTNER_COMPENSATION_BASE),
    "schema_drift_report": (jobs.schema_drift_report, ref.PARTNER_FILE_PROFILE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    job, sql = PAIRS[name]
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(duck(tables_dir), sql)
    assert got == want, diff(got, want)
