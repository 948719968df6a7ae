"""Loads described as data: several objects, a user's SQL with its own columns, new files only, and the backfill.

All messages and lines are made up.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from compare import diff, spark_rows
from tierload.context import RunContext
from tierload.operators import audit as au
from tierload.operators import documents
from tierload.plans import jobs, loads, objects

START = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)
CONTEXT = RunContext("JOB", START, source_key="K", batch="JOB_1")


def message(order, qty="1", sku="S1") -> bytes:
    return json.dumps({"ord_hdr": {"ord_id": order, "crt_dt": "20240601", "net_amt": "$1,000.50"},
                       "sold_to": {"lgcy_id": "C1", "ctry": "DE"}, "items": [{"ln_nr": "1", "sku": sku, "qty": qty}]}).encode()


def test_each_object_loads_by_its_description(spark, tmp_path):
    rows = [("ord-shipments", 0, message("A")), ("ord-shipments", 1, message("A")), ("ord-shipments", 2, message("B", sku=" ")),
            ("ord-shipments", 3, b"{cut"), ("ord-shipments", 4, None), ("ord-returns", 0, message("C", qty="x")), ("ord-test", 0, message("D"))]
    messages = spark.createDataFrame(rows, "topic string, offset bigint, value binary")
    for _ in range(2):  # a second run of the batch adds nothing
        audit = loads.load_objects(spark, messages, str(tmp_path), CONTEXT).read(spark)
        got = {(r.obj_nm, r.dta_lyr_nm): (r.src_rec_qty, r.tgt_rec_qty, r.err_rec_qty) for r in audit.collect()}
        assert audit.count() == 5
        assert got == {("ord_shipments", "fl_hist"): (4, 4, 0), ("ord_shipments", "hist_rw"): (3, 1, 2), ("ord_shipments", "rw_ref"): (1, 1, 0),
                       ("ord_returns", "fl_hist"): (1, 1, 0), ("ord_returns", "hist_rw"): (1, 0, 1)}
    raw = loads.LoadTables.under(f"{tmp_path}/ord_shipments", loads.SHIPMENTS).raw.read(spark).first()
    assert (raw.ord_id, raw.ln_nr, raw.qty, raw.ship_flg, raw.ctry) == ("A", 1, 1, None, "DE")


def test_each_object_reads_the_log_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    rows = [("ord-shipments", i, message(f"A{i}")) for i in range(5)] + [("ord-returns", 0, None), (None, 1, message("B"))]
    messages = spark.createDataFrame(rows, "topic string, offset bigint, value binary").coalesce(1)
    spread = messages.mapInArrow(counted, messages.schema).repartition(4)  # as a log that comes as one file is
    loads.load_objects(spark, spread, str(tmp_path), CONTEXT)
    assert read.value == 3 * len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_own_sql_defines_the_target(spark, data_root, folder):
    jobs.history_to_raw(spark, f"{data_root}/{folder}").createOrReplaceTempView("temp_view")
    want, got = spark_rows(spark.sql(jobs.ORDER_TOTALS_SQL)), spark_rows(jobs.custom_sql_load(spark, f"{data_root}/{folder}"))
    assert want and got == want, diff(got, want)


def test_only_new_files_land(spark, tmp_path):
    folder, tables = tmp_path / "landing", loads.LoadTables.under(str(tmp_path / "tables"))
    folder.mkdir()
    counts = []
    for day, name in enumerate(["a.txt", "b.txt", None]):
        if name:
            (folder / name).write_text(f"{name}\n\n{name}\n")
        run = RunContext("LAND", START + timedelta(days=day))
        counts.append(loads.new_files_to_history(spark, str(folder), tables, run).tgt)
    assert counts == [3, 3, 0]
    assert Counter(r.payload for r in tables.history.read(spark).collect()) == {"a.txt": 2, "b.txt": 2, "": 2}
    audit = tables.audit.read(spark).selectExpr("fl_nm", "tgt_rec_qty", "unix_timestamp(ld_ts) as at").collect()
    assert {tuple(r) for r in audit} == {("a.txt", 3, int(START.timestamp())), ("b.txt", 3, int(START.timestamp()) + 86400)}


def test_backfill_runs_once_and_keeps_the_mark(spark, tmp_path, tiny):
    tables = loads.LoadTables.under(str(tmp_path))
    earlier = {f"earlier_{k}": spark.read.parquet(f"{tiny}/{t}.parquet")
               for k, t in (("audit", "load_audit"), ("raw", "order_raw"), ("refined", "order_refined"))}
    first = loads.refined_backfill(spark, tables, CONTEXT, **earlier)
    assert first.tgt > 0 and first.tgt == tables.refined.count(spark)
    assert au.high_water_mark(loads.audit_log(spark, tables, earlier["earlier_audit"]), "ord_orders", au.REFINED_LAYER) == first.load_time
    assert not loads.refined_backfill(spark, tables, CONTEXT, **earlier).ran
    assert first.tgt == tables.refined.count(spark)


def invoice(number, *charges) -> str:
    return json.dumps({"Invoice": {"id": number}, "billing": {"charges": list(charges)}})


def charge(pos="1", code="A", unit="EUR", msg=7) -> dict:
    return {"pos": pos, "msg": msg, "product": {"code": code}, "money": {"net": 1234.50, "unit": unit}, "issued": "29.02.2024", "posted": "20240301235959"}


def test_an_object_with_its_own_layout_loads_through_all_layers(spark, tmp_path):
    docs = [invoice("I1", charge(), charge("2", code=" ")), invoice("I1", charge(), charge("2", code=" ")), invoice("I2"),
            invoice("I3", charge(msg=2**63), charge("x"), charge(), charge())]
    messages = spark.createDataFrame([("invoices", i, d.encode()) for i, d in enumerate(docs)], "topic string, offset bigint, value binary")
    for _ in range(2):
        loads.load_objects(spark, messages, str(tmp_path), CONTEXT, [objects.INVOICES])
        tables = loads.LoadTables.under(f"{tmp_path}/invoices", objects.INVOICES)
        rows = Counter(tuple(map(str, r[:8])) for r in tables.refined.read(spark).collect())
        good = ("1", "7", "A", "1234.50", "EUR", "2024-02-29", "2024-03-01 23:59:59")
        assert rows == {("I1", *good): 1, ("I3", *good): 2}
        assert Counter(r["invoice_id"] for r in tables.error.read(spark).collect()) == {"I1": 1, "I2": 1, "I3": 2}


def test_a_layout_read_off_the_documents(spark, tmp_path):
    docs = [invoice("I1", charge(), charge("2")), '{"INVOICE":{"id":"I2","@ns:Net Sum-(EUR)":5},"tags":["a",{"b":1}]}', "{cut", '[{"no":"object"}]']
    layout = documents.found_layout(spark.createDataFrame([(d,) for d in docs], "payload string"), "billing/charges")
    assert sorted(layout.fields) == sorted([
        "invoice_id", "invoice__ns_net_sum_eur", "tags", *[f"billing_charges_{c}" for c in (
            "issued", "money_net", "money_unit", "msg", "pos", "posted", "product_code")]])
    obj = objects.text_object("found", "any", layout)
    messages = spark.createDataFrame([("any", i, d.encode()) for i, d in enumerate(docs)], "topic string, offset bigint, value binary")
    loads.load_objects(spark, messages, str(tmp_path), CONTEXT, [obj])
    rows = loads.LoadTables.under(f"{tmp_path}/found", obj).refined.read(spark).collect()
    assert sorted((r["invoice_id"], r["billing_charges_pos"] or "", r["billing_charges_money_net"] or "", r["tags"] or "") for r in rows) == [
        ("I1", "1", "1234.5", ""), ("I1", "2", "1234.5", ""), ("I2", "", "", '["a",{"b":"1"}]')]
    assert documents.found_layout(spark.createDataFrame([("x",)], "payload string")).fields == {}


@pytest.mark.parametrize("own_sql", [False, True])
def test_a_batch_of_rejects_run_again_on_a_later_day_leaves_each_row_once(spark, tmp_path, own_sql):
    tables = loads.LoadTables.under(str(tmp_path))
    bad = spark.createDataFrame([("{cut", 1, START, "B"), ("{also cut", 2, START, "B")], loads.HISTORY_SCHEMA)
    sql = {"custom_sql": "select ord_id from temp_view", "sql_table": f"{tmp_path}/own"} if own_sql else {}
    for day in range(3):
        loads.history_to_raw(spark, tables, CONTEXT.with_(run_time=START + timedelta(days=day)), bad, **sql)
        assert sorted(r["payload"] for r in tables.error.read(spark).collect()) == ["{also cut", "{cut"]
