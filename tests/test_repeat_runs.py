"""Load hops that run again: no row lost or repeated, and the mark never moves back. All documents are made up."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tierload.context import RunContext
from tierload.functions.text import split_delimited
from tierload.operators import audit as au
from tierload.operators.dedup import dedup_rows
from tierload.plans import loads

START = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)


def document(order: str) -> str:
    return json.dumps({"ord_hdr": {"ord_id": order, "ord_typ": "ZOR", "ord_sts": "O", "crt_dt": "20240601", "crncy": "USD",
                                   "net_amt": "1.00", "src_sys": "ERP"}, "sold_to": {"lgcy_id": "C1"}, "ptnr": {"ptnr_id": "P1"},
                       "items": [{"ln_nr": "1", "sku": "S1", "qty": "1", "unit_prc": "1.0", "ship_flg": "true"}]})


def history(spark, *rows):
    return spark.createDataFrame([(document(o), 1, START + timedelta(hours=h), f"B_{h}") for o, h in rows], loads.HISTORY_SCHEMA)


def context(day: int = 0) -> RunContext:
    return RunContext("JOB", START + timedelta(days=day), source_key="K", batch="JOB_1")


def counted(spark, table) -> int:
    return table.read(spark).count()


def test_resent_newest_payload_moves_the_mark(spark, tmp_path):
    tables = loads.LoadTables.under(str(tmp_path))
    sent = history(spark, ("A", 1), ("B", 2), ("A", 3))
    first = loads.history_to_raw(spark, tables, context(), sent)
    assert (first.src, first.load_time) == (2, START + timedelta(hours=3))
    assert not loads.history_to_raw(spark, tables, context(), sent).ran
    total = counted(spark, tables.raw) + counted(spark, tables.error)
    more = loads.history_to_raw(spark, tables, context(1), sent.unionByName(history(spark, ("C", 4))))
    assert more.src == 1
    assert counted(spark, tables.raw) + counted(spark, tables.error) == total + 1
    assert tables.audit.read(spark).where("jb_stts_cd = 'success'").count() == 2


def test_second_refined_run_of_a_batch_adds_its_rows(spark, tmp_path):
    tables = loads.LoadTables.under(str(tmp_path))
    raw = lambda *hours: spark.createDataFrame(
        [tuple(START + timedelta(hours=h) if f.name == "ins_gmt_ts" else str(h) if f.name == "ord_id" else None for f in loads.RAW_SCHEMA) for h in hours],
        loads.RAW_SCHEMA)
    assert loads.raw_to_refined(spark, tables, context(), raw(1, 2)).tgt == 2
    assert loads.raw_to_refined(spark, tables, context(), raw(1, 2, 3)).tgt == 1
    assert sorted(r["ord_id"] for r in tables.refined.read(spark).collect()) == ["1", "2", "3"]


def test_landing_again_on_a_later_day_replaces(spark, tmp_path):
    tables = loads.LoadTables.under(str(tmp_path / "tables"))
    spark.createDataFrame([("a",), ("b",)], "value string").write.text(str(tmp_path / "landing"))
    for day in (0, 3):
        loads.file_to_history(spark, str(tmp_path / "landing"), tables, context(day))
    assert counted(spark, tables.history) == 2


def test_failure_after_success_keeps_the_success_row(spark, tmp_path):
    tables = loads.LoadTables.under(str(tmp_path))
    loads.history_to_raw(spark, tables, context(), history(spark, ("A", 1)))
    mark = au.high_water_mark(tables.audit.read(spark), "ord_orders", au.RAW_LAYER)
    with pytest.raises(Exception):
        loads.history_to_raw(spark, tables, context(), history(spark, ("B", 2)), custom_sql="select no_such_column from temp_view")
    assert au.high_water_mark(tables.audit.read(spark), "ord_orders", au.RAW_LAYER) == mark == START + timedelta(hours=1)
    assert loads.history_to_raw(spark, tables, context(), history(spark, ("B", 2))).src == 1


def test_mark_does_not_depend_on_the_drivers_time_zone(tmp_path):
    code = """
from datetime import datetime, timezone
from pyspark.sql import SparkSession
from tierload.operators import audit as au
from tierload.streaming.common import epoch_time
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
t = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)
row = ("b", "a", "o", "hist_rw", "success", t, t, 1, 1, 0, "c", t, 1, "", "b")
print("MARK", au.high_water_mark(spark.createDataFrame([row], au.AUDIT_SCHEMA), "o", "hist_rw").isoformat())
print("EPOCH", *[epoch_time(spark, %r, 1, lambda _: t).isoformat() for _ in range(2)])
""" % str(tmp_path)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "MARK 2024-07-01T12:00:00+00:00" in out
    assert "EPOCH 2024-07-01T12:00:00+00:00 2024-07-01T12:00:00+00:00" in out


@pytest.mark.parametrize("unit", ["x", 'x\\"', "x,"])
def test_quoted_fields_of_any_length(spark, unit):
    field = unit * (200_000 // len(unit))
    got = spark.createDataFrame([(f'a,"{field}",b,',)], "line string").select(split_delimited("line")).first()[0]
    assert got == ["a", field.replace('\\"', '"'), "b", ""]


def test_repeated_rows_keep_the_earliest(spark):
    rows = spark.createDataFrame([("a", 1, START + timedelta(hours=1)), ("a", 2, START)], "k string, intgtn_fbrc_msg_id int, ins_gmt_ts timestamp")
    assert [r["intgtn_fbrc_msg_id"] for r in dedup_rows(rows).select(F.col("intgtn_fbrc_msg_id")).collect()] == [2]
