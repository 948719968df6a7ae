"""Data-quality rules, routing and typing on small rows built here."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tierload.operators import quality as qa


def staging(spark, rows):
    # Made-up staging lines for the test: a valid base row with the given overrides.
    base = {c: "x" for c in qa.STAGING_COLUMNS}
    base.update({"ln_nr": "10", "ord_typ": "ZOR", "ord_sts": "O", "crt_dt": "20240229", "net_amt": "1.00",
                 "qty": "1", "unit_prc": "1.5", "ship_flg": "true", "sold_to_id": "C1", "notes": ""})
    data = [tuple({**base, **r}[c] for c in qa.STAGING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in qa.STAGING_COLUMNS))


def failed_labels(spark, rows):
    out = qa.validate(staging(spark, rows)).select("is_valid", "err_cd", "err_msg").collect()
    return [(r.is_valid, r.err_cd, set((r.err_msg or "").split("; ")) - {""}) for r in out]


def test_a_clean_row_is_valid(spark):
    assert failed_labels(spark, [{}]) == [(True, None, set())]


def test_key_rule(spark):
    ok = ["a", "a?b", "(NULL)", "\t"]
    bad = [None, "", "   ", "(null)", "a?", "?"]
    df = qa.key_check(staging(spark, [{"ord_id": v} for v in ok + bad]), ["ord_id", "ln_nr"])
    assert [r.is_valid for r in df.collect()] == [True] * len(ok) + [False] * len(bad)


def test_domain_rule(spark):
    vals = ["ZOR", "zor", " ZOR", None, "", "ZXX"]
    df = qa.domain_check(staging(spark, [{"ord_typ": v} for v in vals]), {"ord_typ": qa.ORDER_TYPES})
    assert [r.is_valid for r in df.collect()] == [True, True, False, False, False, False]


def test_each_rule_accepts_and_rejects(spark):
    cases = [
        ("required", "sold_to_id", ["0"], [None, "", "  "]),
        ("length", "notes", ["abc", "", "x" * 4000], ["x" * 4001]),
        ("date", "crt_dt", ["20240229", ""], ["20240230", "00000000", "2024-1-5"]),
        ("int", "qty", ["7", "-2147483648", ""], ["1.0", "2147483648", " 5"]),
        ("double", "unit_prc", ["1.5", "-2e3", None], ["1d", "NaN", "n/a", "Infinity"]),
        ("double", "net_amt", ["$1,234.50", "12.00-", "(12.00)"], ["abc", "n/a"]),
        ("boolean", "ship_flg", ["true", "FALSE", " true"], ["yes", "1"]),
    ]
    for rule, col, good, bad in cases:
        got = failed_labels(spark, [{col: v} for v in good + bad])
        label = f"{rule}:{col}"
        assert [label in g[2] for g in got] == [False] * len(good) + [True] * len(bad), label
        assert all(g[1] == "100" for g in got[len(good):])


def test_split_is_whole(spark, sf001):
    st = spark.read.parquet(f"{sf001}/order_staging.parquet")
    v = qa.validate(st)
    counts = v.groupBy("is_valid").count().collect()
    assert sum(r["count"] for r in counts) == st.count()
    assert v.where(F.col("is_valid") & F.col("err_msg").isNotNull()).isEmpty()
    assert v.where(~F.col("is_valid") & (F.col("err_cd") != "100")).isEmpty()


def test_reject_summary_counts_each_rule(spark):
    rows = [{}, {"ord_id": None}, {"qty": "1.0", "ship_flg": "yes"}, {"ord_id": "(null)"}]
    got = {(r.rule, r.column_name): (r.failed_rows, r.invalid_share) for r in qa.reject_summary(staging(spark, rows)).collect()}
    assert len(got) == 13
    assert got[("required", "ord_id")] == (1, 0.25)
    assert got[("key", "ord_id")] == (2, 0.5)
    assert got[("int", "qty")] == (1, 0.25)
    assert got[("boolean", "ship_flg")] == (1, 0.25)
    assert got[("date", "crt_dt")] == (0, 0.0)


def test_typing(spark):
    df = qa.cast_staging_types(staging(spark, [{"net_amt": "(12.00)", "qty": "1.0", "notes": "", "src_sys": "  "}]))
    r = df.collect()[0]
    assert r.net_amt == Decimal("-12.00") and r.qty is None and r.notes is None and r.src_sys == "  "
    assert r.ln_nr == 10 and r.ship_flg is True and r.unit_prc == 1.5


def test_nullify_empty_keeps_spaces(spark):
    df = spark.createDataFrame([("", " ", "\t", None)], "a string, b string, c string, d string")
    assert qa.nullify_empty(df).collect()[0] == (None, " ", "\t", None)


def test_reject_files_read_back_exactly(spark, sf001):
    from tierload.plans import jobs

    back = Counter(tuple(r) for r in jobs.reject_file_export(spark, sf001).collect())
    st = qa.validate(spark.read.parquet(f"{sf001}/order_staging.parquet").select(*qa.STAGING_COLUMNS))
    want = Counter(tuple(None if v == "" else v for v in r)
                   for r in st.where(~F.col("is_valid")).select(*qa.STAGING_COLUMNS, "err_cd").collect())
    got = Counter(tuple(None if v == "" else v for v in r) for r in back.elements())
    assert got == want
