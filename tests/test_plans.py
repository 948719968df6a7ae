"""Physical plans: no Python evaluation, no cartesian or nested-loop joins,
filters and column pruning pushed into the Parquet scans."""

from __future__ import annotations

import datetime as dt

import pytest

from tierload.operators import audit as au
from tierload.plans import jobs, loads

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PURE_JOBS = [
    "json_flatten", "json_quarantine", "validate_staging_rows", "cast_staging_types", "record_fingerprint",
    "md5_key_job", "dedup_keys", "order_current_state", "currency_convert", "legacy_id_map", "calendar_enrich",
    "usd_amount_by_fiscal_period", "hot_account_report", "topic_partition_report", "duplicate_message_report",
    "align_to_schema", "drift_projection", "schema_drift_report", "partner_current_snapshot", "scd2_replay",
    "batch_replay_history", "late_arrival_report", "reject_summary",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_or_cartesian(spark, tiny, name):
    text = plan_text(getattr(jobs, name)(spark, tiny))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan has {word}"


def test_mark_is_pushed_to_scan(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/order_raw.parquet")
    df = au.after_mark(raw, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)).select(*loads.REFINED_COLUMNS[:3])
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(ins_gmt_ts), GreaterThan(ins_gmt_ts," in text
    assert "ReadSchema: struct<ord_id:string,ln_nr:int,ord_typ:string,ins_gmt_ts:timestamp>" in text


def test_lookups_are_broadcast(spark, tiny):
    text = plan_text(jobs.currency_convert(spark, tiny))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_since_mark_read_prunes_day_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from tierload.sources.tables import LayerTable

    rows = [("p", 1, dt.datetime(2024, 1, d), f"B_{d}") for d in range(1, 11)]
    df = spark.createDataFrame(rows, "payload string, intgtn_fbrc_msg_id long, ins_gmt_ts timestamp, ld_jb_nr string")
    table = LayerTable(str(tmp_path / "history"), loads.HISTORY_SCHEMA, day_from="ins_gmt_ts")
    table.write_batches(df)
    mark = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    since = au.after_mark(table.read(spark, since=mark), mark)
    assert "PartitionFilters: [isnotnull(ld_dt" in plan_text(since) and "ld_dt#" in plan_text(since)
    assert sorted(r.ld_jb_nr for r in since.collect()) == ["B_10", "B_9"]
    assert table.read(spark).where(F.col("ld_jb_nr") == "B_1").count() == 1
