"""Reports checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tierload.operators import reports as rp


def messages(spark, d):
    return spark.read.parquet(f"{d}/topic_messages.parquet")


def test_hot_accounts_with_small_buckets(spark, sf001):
    msgs = messages(spark, sf001)
    got = {(r.topic, r.rank): (r.account, r.message_count) for r in rp.hot_accounts(msgs, k=10, buckets=3).collect()}
    counts = Counter((r.topic, bytes(r.key)) for r in msgs.where(F.col("key").isNotNull()).select("topic", "key").collect())
    per_topic = defaultdict(list)
    for (t, k), n in counts.items():
        per_topic[t].append((-n, k))
    want = {}
    for t, lst in per_topic.items():
        for i, (neg, k) in enumerate(sorted(lst)[:10], start=1):
            want[(t, i)] = (k.decode("utf-8"), -neg)
    assert got == want


def test_late_messages_prefix_scan_with_small_blocks(spark, sf001):
    msgs = messages(spark, sf001)
    got = {(r.topic, r.partition): r.late_messages for r in rp.partition_report(msgs, block=7).collect()}
    best = defaultdict(lambda: None)
    want = Counter()
    for r in msgs.select("topic", "partition", "offset", "timestamp").orderBy("topic", "partition", "offset").collect():
        key = (r.topic, r.partition)
        want[key] += 0
        if best[key] is not None and r.timestamp < best[key]:
            want[key] += 1
        best[key] = r.timestamp if best[key] is None else max(best[key], r.timestamp)
    assert got == dict(want)


def test_approx_distinct_within_bound(spark, sf001):
    msgs = messages(spark, sf001)
    got = {(r.topic, r.day): r.distinct_accounts for r in rp.approx_distinct_accounts(msgs).collect()}
    exact = msgs.where(F.col("key").isNotNull()).groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.countDistinct("key").alias("n"))
    want = {(r.topic, r.day): r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_quantiles_rank_error(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_raw.parquet")
    got = {r.crncy: r for r in rp.approx_quantiles(raw, "unit_prc", "crncy").collect()}
    values = defaultdict(list)
    for r in raw.where(F.col("unit_prc").isNotNull()).select("crncy", "unit_prc").collect():
        values[r.crncy].append(r.unit_prc)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c].line_count == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            tol = max(1, 0.01 * n)
            assert any(abs(rk - exact_rank) <= tol for rk in ranks) or abs(v - vs[exact_rank - 1]) <= 0.05 * abs(vs[exact_rank - 1])


def test_heavy_hitters_thresholds(spark, sf001):
    msgs = messages(spark, sf001)
    got = {(r.topic, r.account): r.share for r in rp.heavy_hitters(msgs).collect()}
    counts = Counter((r.topic, bytes(r.key).decode()) for r in msgs.where(F.col("key").isNotNull()).collect())
    totals = Counter()
    for (t, _), n in counts.items():
        totals[t] += n
    for (t, a), n in counts.items():
        share = n / totals[t]
        if share >= 0.01:
            assert abs(got[(t, a)] - share) <= 0.1 * share
        if share < 0.005:
            assert (t, a) not in got


def test_duplicate_messages_small(spark):
    # Made-up history rows for the test.
    rows = [("p1", 1, "2024-01-01 00:00:00", "B1"), ("p1", 1, "2024-01-01 00:00:00", "B1"),
            ("p2", 2, "2024-01-01 00:00:00", "B1"), ("p1", 3, "2024-01-02 00:00:00", "B2"),
            ("p3", 4, "2024-01-02 00:00:00", "B2")]
    df = spark.createDataFrame(rows, "payload string, intgtn_fbrc_msg_id long, ins string, ld_jb_nr string").select(
        "payload", "intgtn_fbrc_msg_id", F.to_timestamp("ins").alias("ins_gmt_ts"), "ld_jb_nr")
    got = {r.ld_jb_nr: tuple(r)[1:] for r in rp.duplicate_messages(df).collect()}
    assert got == {"B1": (3, 2, 0, 1), "B2": (2, 2, 1, 0)}
