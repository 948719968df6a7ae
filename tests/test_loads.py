"""The audited load hops: counts, retries, reruns, empty increments and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierload.context import RunContext
from tierload.operators import audit as au
from tierload.plans import loads
from tierload.plans.replay import replay_batches
from tierload.session import new_work_dir

UTC = dt.timezone.utc
CTX = RunContext(job_name="TESTJB", run_time=dt.datetime(2024, 7, 15, tzinfo=UTC), source_key="S", file_name="F")

# Made-up order documents for the test; the last one is deliberately cut short.
DOC_OK = ('{"ord_hdr":{"ord_id":"SO1","ord_typ":"ZOR","ord_sts":"O","crt_dt":"20240105","crncy":"USD",'
          '"net_amt":"$1,000.50","src_sys":"ERP"},"sold_to":{"lgcy_id":"C1"},"ptnr":{"ptnr_id":"P1"},'
          '"items":[{"ln_nr":"10","sku":"A","qty":"2","unit_prc":"1.5","ship_flg":"true"},'
          '{"ln_nr":"20","sku":"B","qty":"1.0","unit_prc":"2","ship_flg":"false"}]}')
DOC_NO_ITEMS = '{"ord_hdr":{"ORD_ID":"SO2","ord_typ":"ZRE","ord_sts":"F","src_sys":"ERP"},"sold_to":{"lgcy_id":"C2"},"items":[]}'
DOC_CUT = '{"ord_hdr":{"ord_id":"SO3"'


def history(spark, rows):
    return spark.createDataFrame(rows, "payload string, intgtn_fbrc_msg_id long, ins string, ld_jb_nr string").select(
        "payload", "intgtn_fbrc_msg_id", F.to_timestamp("ins").alias("ins_gmt_ts"), "ld_jb_nr")


def test_history_to_raw_counts_and_rows(spark):
    hist = history(spark, [(DOC_OK, 1, "2024-01-01 00:00:00", "B_20240101000000"),
                           (DOC_OK, 2, "2024-01-02 00:00:00", "B_20240102000000"),
                           (DOC_NO_ITEMS, 3, "2024-01-02 00:00:00", "B_20240102000000"),
                           (DOC_CUT, 4, "2024-01-02 00:00:00", "B_20240102000000")])
    tables = loads.LoadTables.under(new_work_dir(spark, "test_h2r"))
    out = loads.history_to_raw(spark, tables, CTX, history=hist)
    # SO1 line 20 fails the int rule, SO2 has no items so no line number, SO3 is cut short.
    assert (out.src, out.tgt, out.err) == (3, 1, 3)
    raw = {(r.ord_id, r.ln_nr): r for r in tables.raw.read(spark).collect()}
    assert set(raw) == {("SO1", 10)}
    r = raw[("SO1", 10)]
    assert (r.intgtn_fbrc_msg_id, r.src_sys_ky, r.fl_nm, r.ld_jb_nr, str(r.net_amt)) == ("1", "S", "F", CTX.batch_id, "1000.50")
    errors = {r.ord_id: r for r in tables.error.read(spark).collect()}
    assert errors["SO1"].err_cd == "100" and "int:qty" in errors["SO1"].err_msg
    assert "required:ln_nr" in errors["SO2"].err_msg
    assert errors[DOC_CUT].payload == DOC_CUT and errors[DOC_CUT].sku == "N/A"
    audit = tables.audit.read(spark).collect()
    assert [(a.dta_lyr_nm, a.jb_stts_cd, a.src_rec_qty, a.tgt_rec_qty, a.err_rec_qty) for a in audit] == [
        ("hist_rw", "success", 3, 1, 3)]


def test_retry_and_rerun(spark):
    hist = history(spark, [(DOC_OK, 1, "2024-01-01 00:00:00", "B_20240101000000")])
    tables = loads.LoadTables.under(new_work_dir(spark, "test_retry"))
    loads.history_to_raw(spark, tables, CTX, history=hist)
    # A retry of the same batch id replaces its own output.
    loads.history_to_raw(spark, tables, CTX, history=hist)
    # The mark now excludes the processed rows, so the second run finds nothing new.
    assert tables.raw.read(spark).count() == 1
    assert tables.audit.read(spark).count() == 1
    # Forcing the same batch again (as after a crash before the audit row) still adds no duplicates.
    loads.history_to_raw(spark, loads.LoadTables(tables.history, tables.raw, tables.error, tables.refined,
                                                 tables.audit.__class__(tables.audit.path + "_other", au.AUDIT_SCHEMA,
                                                                        tables.audit.partition_by)),
                         CTX, history=hist)
    assert tables.raw.read(spark).count() == 1
    # Promotion: a rerun after a completed run appends nothing.
    first = loads.raw_to_refined(spark, tables, CTX)
    second = loads.raw_to_refined(spark, tables, CTX.with_(batch="TESTJB_20240716000000"))
    assert first.ran and first.tgt == 1 and not second.ran
    assert tables.refined.read(spark).count() == 1


def test_empty_increment_writes_nothing(spark):
    hist = history(spark, [(DOC_OK, 1, "2024-01-01 00:00:00", "B_20240101000000")])
    audit = spark.createDataFrame([("X", "a", "ord_orders", "hist_rw", "SUCCESS", dt.datetime(2024, 2, 1),
                                    dt.datetime(2024, 2, 1), 1, 1, 0, "u", dt.datetime(2024, 2, 1), 1, "", "X")],
                                  au.AUDIT_SCHEMA)
    tables = loads.LoadTables.under(new_work_dir(spark, "test_empty"))
    out = loads.history_to_raw(spark, tables, CTX, history=hist, earlier_audit=audit)
    assert not out.ran
    assert tables.audit.read(spark).isEmpty() and tables.raw.read(spark).isEmpty()


def test_failure_is_audited(spark):
    tables = loads.LoadTables.under(new_work_dir(spark, "test_fail"))
    with pytest.raises(Exception):
        loads.file_to_history(spark, "/nonexistent/landing-folder", tables, CTX)
    rows = tables.audit.read(spark).collect()
    assert [(r.dta_lyr_nm, r.jb_stts_cd) for r in rows] == [("fl_hist", "failed")]


def test_file_to_history_keeps_lines_exactly(spark, tmp_path):
    folder = tmp_path / "landing"
    os.makedirs(folder)
    lines = ['{"a":1}', "", "   ", "\t", "x\ry", "é ü", '{"a":1}']
    with open(folder / "f.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    tables = loads.LoadTables.under(str(tmp_path / "tables"))
    out = loads.file_to_history(spark, str(folder), tables, CTX)
    assert out.tgt == len(lines)
    assert sorted(r.payload for r in tables.history.read(spark).collect()) == sorted(lines)
    loads.file_to_history(spark, str(folder), tables, CTX)
    assert tables.history.read(spark).count() == len(lines)


def brute_force_replay(spark, hist):
    """Process batches one at a time, as separate incremental runs."""
    from tierload.functions.batch import batch_time

    batches = hist.select("ld_jb_nr", batch_time("ld_jb_nr").alias("t")).distinct().collect()
    batches.sort(key=lambda r: (r.t is None, r.t or dt.datetime.min, r.ld_jb_nr))
    mark = dt.datetime(1900, 1, 1)
    out = {}
    for b in batches:
        rows = hist.where((F.col("ld_jb_nr") == b.ld_jb_nr) & (F.col("ins_gmt_ts") > F.lit(mark)))
        n = rows.count()
        if n == 0:
            out[b.ld_jb_nr] = (False, 0, 0, 0, mark)
            continue
        _, raw, err = loads.transform_history(rows, CTX)
        mark = rows.agg(F.max("ins_gmt_ts")).first()[0]
        out[b.ld_jb_nr] = (True, n, raw.count(), err.count(), mark)
    return out


def test_replay_equals_one_run_per_batch(spark, tiny):
    hist = spark.read.parquet(f"{tiny}/msg_history.parquet")
    got = {r.ld_jb_nr: (r.processed, r.rows_read, r.raw_rows, r.error_rows, r.mark_after)
           for r in replay_batches(hist, CTX).collect()}
    assert got == brute_force_replay(spark, hist)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_to_raw_against_python_and_sql(spark, data_root, folder):
    """Recompute the hop independently: Python de-dup and flattening, DuckDB
    rules and typing; compare the valid typed lines with the hop's raw rows."""
    import json
    from collections import Counter

    import duckdb
    import pandas as pd

    from compare import _norm
    from tierload.operators.documents import ORDER_ITEMS, ORDER_OBJECTS, ORDER_PATH_TO_STAGING
    from tierload.operators.quality import STAGING_COLUMNS
    from tierload.plans import jobs
    from tierload.plans import reference_sql as ref

    d = f"{data_root}/{folder}"
    audit = spark.read.parquet(f"{d}/load_audit.parquet")
    mark = au.high_water_mark(audit, "ord_orders", au.RAW_LAYER).replace(tzinfo=None)
    best = {}
    for r in spark.read.parquet(f"{d}/msg_history.parquet").collect():
        if r.ins_gmt_ts <= mark:
            continue
        k = (r.ins_gmt_ts, r.intgtn_fbrc_msg_id, r.ld_jb_nr)
        if r.payload not in best or k < best[r.payload]:
            best[r.payload] = k

    def no_dup(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def pick(obj, name):
        if not isinstance(obj, dict):
            return None
        for k, v in obj.items():
            if k.lower() == name and v is not None:
                return v
        return None

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    staged = []
    for payload, (_, msg_id, _) in best.items():
        try:
            doc = json.loads(payload, object_pairs_hook=no_dup)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        flat = {}
        for o, fields in ORDER_OBJECTS.items():
            for f in fields:
                flat[f"{o}_{f}"] = text(pick(pick(doc, o), f))
        items = pick(doc, ORDER_ITEMS[0])
        for e in (items if isinstance(items, list) and items else [None]):
            row = dict(flat)
            for f in ORDER_ITEMS[1]:
                row[f"items_{f}"] = text(pick(e, f))
            staged_row = {c: None for c in STAGING_COLUMNS}
            for path, col in ORDER_PATH_TO_STAGING.items():
                staged_row[col] = row[path]
            staged_row["intgtn_fbrc_msg_id"] = str(msg_id)
            staged.append(staged_row)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("order_staging_df", pd.DataFrame(staged, columns=STAGING_COLUMNS, dtype=object))
    con.execute("CREATE VIEW order_staging AS SELECT * FROM order_staging_df")
    con.execute("SET threads = 1")
    cols = [c for c in STAGING_COLUMNS if c != "notes"]
    keep = [STAGING_COLUMNS.index(c) for c in cols]
    typed = con.execute(ref.CAST_STAGING_TYPES).fetchall()
    valid = [r[len(STAGING_COLUMNS)] for r in con.execute(ref.VALIDATE_STAGING_ROWS).fetchall()]
    assert len(typed) == len(valid) == len(staged)
    want = Counter(tuple(_norm(row[i]) for i in keep) for row, ok in zip(typed, valid) if ok)
    got = Counter(tuple(_norm(x) for x in r) for r in jobs.history_to_raw(spark, d).select(*cols).collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_layered_load_retry_adds_nothing(spark, tmp_path):
    folder = tmp_path / "landing"
    os.makedirs(folder)
    with open(folder / "orders.txt", "w", encoding="utf-8") as fh:
        fh.write(DOC_OK + "\n" + DOC_NO_ITEMS + "\n" + DOC_CUT + "\n\n")
    tables = loads.LoadTables.under(str(tmp_path / "tables"))
    first = loads.layered_load(spark, str(folder), tables, CTX)
    sizes = [t.read(spark).count() for t in (tables.history, tables.raw, tables.error, tables.refined)]
    second = loads.layered_load(spark, str(folder), tables, CTX)
    assert [o.ran for o in first] == [True, True, True]
    assert [o.ran for o in second] == [True, False, False]
    assert [t.read(spark).count() for t in (tables.history, tables.raw, tables.error, tables.refined)] == sizes
    audit = tables.audit.read(spark).collect()
    assert sorted((a.dta_lyr_nm, a.src_rec_qty, a.tgt_rec_qty, a.err_rec_qty) for a in audit) == [
        ("fl_hist", 4, 4, 0), ("hist_rw", 4, 1, 4), ("rw_ref", 1, 1, 0)]  # the empty line is a payload too
