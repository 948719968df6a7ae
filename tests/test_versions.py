"""Versioned partner table: merge cases, replay against successive merges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tierload.operators import versions as vs

UTC = dt.timezone.utc
T = dt.datetime(2024, 7, 1, tzinfo=UTC)
SCHEMA = ("partner_id string, partner_nm string, ctry_cd string, tier string, sts string, "
          "src_sys_upd_ts timestamp, dl_load_flag string, dl_load_date timestamp")
CHANGE_SCHEMA = "partner_id string, partner_nm string, ctry_cd string, tier string, sts string, src_sys_upd_ts timestamp"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def rows(df):
    return Counter((r.partner_id, r.partner_nm, r.dl_load_flag, r.dl_load_date.replace(tzinfo=UTC)) for r in df.collect())


def test_merge_cases(spark):
    # Made-up partner versions and changes for the test.
    hist = spark.createDataFrame([
        ("1", "a", "DE", "G", "A", ts(1), "N", ts(1)), ("1", "b", "DE", "G", "A", ts(2), "Y", ts(2)),
        ("2", "d", "DE", "G", "A", ts(1), "Y", ts(1)), ("3", "e", "DE", "G", "A", ts(1), "Y", ts(1)),
        (None, "g", "DE", "G", "A", ts(1), "Y", ts(1)), ("3", "e", "DE", "G", "A", ts(1), "Y", ts(1)),
    ], SCHEMA)
    inc = spark.createDataFrame([
        ("1", "c", "DE", "G", "A", ts(3)), ("2", "d", "DE", "G", "A", ts(1)), ("4", "f", "DE", "G", "A", ts(3)),
        (None, "h", "DE", "G", "A", ts(3)), ("4", "f", "DE", "G", "A", ts(3)), ("4", "F", "DE", "G", "A", ts(2)),
    ], CHANGE_SCHEMA)
    got = rows(vs.partner_merge(hist, inc, T.replace(tzinfo=None)))
    want = Counter({
        ("1", "a", "N", ts(1)): 1, ("1", "b", "N", ts(2)): 1, ("1", "c", "Y", T): 1,
        ("2", "d", "N", ts(1)): 1, ("2", "d", "Y", T): 1,
        ("3", "e", "Y", ts(1)): 2,
        (None, "g", "Y", ts(1)): 1, (None, "h", "Y", T): 1,
        ("4", "f", "Y", T): 1, ("4", "F", "N", T): 1,
    })
    assert got == want


def test_merge_tie_on_time_uses_values(spark):
    hist = spark.createDataFrame([], SCHEMA)
    inc = spark.createDataFrame([("9", "Abc", "DE", None, "A", ts(3)), ("9", "abc", "DE", "G", "A", ts(3))], CHANGE_SCHEMA)
    got = {r.partner_nm: r.dl_load_flag for r in vs.partner_merge(hist, inc, T.replace(tzinfo=None)).collect()}
    assert got == {"abc": "Y", "Abc": "N"}


def replay_by_merging(spark, hist, inc):
    """Brute force: one merge per UTC day, in order."""
    days = sorted(r[0] for r in inc.select(F.to_date("src_sys_upd_ts")).distinct().collect())
    current = hist
    for d in days:
        batch = inc.where(F.to_date("src_sys_upd_ts") == F.lit(d))
        current = vs.partner_merge(current, batch, dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
        current = spark.createDataFrame(current.collect(), current.schema)
    return current


def test_replay_equals_successive_merges(spark, tiny):
    hist = spark.read.parquet(f"{tiny}/partner_versions.parquet")
    inc = spark.read.parquet(f"{tiny}/partner_changes.parquet")
    fast = Counter(tuple(r) for r in vs.partner_replay_by_day(hist, inc).collect())
    slow = Counter(tuple(r) for r in replay_by_merging(spark, hist, inc).collect())
    assert fast == slow


def test_one_current_row_per_arriving_key(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/partner_versions.parquet")
    inc = spark.read.parquet(f"{sf001}/partner_changes.parquet")
    merged = vs.partner_merge(hist, inc, T.replace(tzinfo=None))
    keys = inc.where(F.col("partner_id").isNotNull()).select("partner_id").distinct()
    per_key = merged.where(F.col("dl_load_flag") == "Y").join(keys, "partner_id").groupBy("partner_id").count()
    assert per_key.where(F.col("count") != 1).isEmpty()
    assert per_key.count() == keys.count()
    assert merged.count() == hist.count() + inc.distinct().count()
