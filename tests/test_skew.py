"""Hot keys: one key holding a third of the rows. Results stay exact and the
plans fold the hot key on the map side before any shuffle."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tierload.operators import dedup as dd
from tierload.operators import reports as rp

N = 30_000


def skewed_raw(spark):
    # Made-up order lines: key SO-HOT carries a third of all rows.
    rows = []
    for i in range(N):
        key = "SO-HOT" if i % 3 == 0 else f"SO-{i % 997}"
        rows.append((key, 10, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i % 500), str(i), f"B_{i % 7}", f"v{i}"))
    return spark.createDataFrame(rows, "ord_id string, ln_nr int, ins_gmt_ts timestamp, intgtn_fbrc_msg_id string, "
                                       "ld_jb_nr string, sku string")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_keys_hot_key(spark):
    raw = skewed_raw(spark)
    out = dd.dedup_keys(raw, ["ord_id", "ln_nr"])
    text = plan(out)
    assert "partial_min" in text
    got = {r.ord_id: (r.ins_gmt_ts, r.intgtn_fbrc_msg_id) for r in out.collect()}
    want = {}
    for r in raw.collect():
        k = (r.ins_gmt_ts, r.intgtn_fbrc_msg_id, r.ld_jb_nr)
        if r.ord_id not in want or k < want[r.ord_id]:
            want[r.ord_id] = k
    assert got == {k: v[:2] for k, v in want.items()}


def test_latest_with_load_count_hot_key(spark):
    raw = skewed_raw(spark)
    out = dd.latest_with_load_count(raw, ["ord_id", "ln_nr"], ["ins_gmt_ts", "ld_jb_nr", "intgtn_fbrc_msg_id"],
                                    ["sku", "ins_gmt_ts", "ld_jb_nr"])
    assert plan(out).count("partial_max") >= 1
    hot = out.where(F.col("ord_id") == "SO-HOT").first()
    assert hot.load_count == 7


def test_hot_account_in_message_log(spark):
    # Made-up message log: account A0 sends a third of all messages.
    rows = [("t1", (b"A0" if i % 3 == 0 else f"A{i % 50}".encode()), b"x", 0, i,
             dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i - (100 if i % 11 == 0 else 0))) for i in range(N)]
    msgs = spark.createDataFrame(rows, "topic string, key binary, value binary, partition int, offset long, timestamp timestamp")
    top = rp.hot_accounts(msgs, k=3, buckets=8).collect()
    counts = Counter(r[1] for r in rows)
    want = sorted(((-n, k) for k, n in counts.items()))[:3]
    assert [(r.account, r.message_count) for r in sorted(top, key=lambda r: r.rank)] == [(k.decode(), -n) for n, k in want]
    assert "partial_count" in plan(rp.hot_accounts(msgs))
    late = rp.partition_report(msgs, block=1000).first().late_messages
    best, want_late = None, 0
    for r in rows:
        if best is not None and r[5] < best:
            want_late += 1
        best = r[5] if best is None else max(best, r[5])
    assert late == want_late
