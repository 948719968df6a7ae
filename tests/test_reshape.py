"""Projection and line filters on small rows built here."""

from __future__ import annotations

from tierload.operators import reshape as rs
from tierload.sources.tables import LayerTable


def test_map_columns_and_placeholders(spark):
    df = spark.createDataFrame([("a", "usd", "x")], "ord_id string, crncy string, other string")
    out = rs.map_columns(df, [("ord_id", "order_id"), ("upper(crncy)", "currency"), (None, "region_cd")])
    assert out.columns == ["order_id", "currency", "region_cd"] and out.first() == ("a", "USD", None)
    out = rs.currency_placeholders(df, "AVG")
    assert out.columns[-3:] == ["AVG_Currency_Rate_Valid", "OPE_AVG_Rate", "OPE_AVG_Rate_Amount_USD"]


def test_line_filters(spark):
    lines = ["h", "a", "", "   ", "\t", "x HEARTBEAT y", "h"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = rs.drop_header_lines(rs.drop_blank_lines(rs.drop_matching_lines(df, "heartbeat")), "h")
    assert [r.value for r in out.collect()] == ["a", "\t"]


def test_truncate_keeps_schema(spark, tmp_path):
    df = spark.createDataFrame([("a", "B1")], "x string, ld_jb_nr string")
    t = LayerTable(str(tmp_path / "t"), df.schema)
    t.write_batches(df)
    assert t.count(spark) == 1
    t.truncate(spark)
    assert t.count(spark) == 0 and t.read(spark).columns == ["x", "ld_jb_nr"]


def test_unmapped_listed_topic_fails_before_writing(spark, tmp_path):
    import datetime as dt

    import pytest

    from tierload.context import RunContext
    from tierload.plans.routing import UnmappedTopic, route_topics

    msgs = spark.createDataFrame([("t1", b"k", b"v", 0, 1, dt.datetime(2024, 1, 1))],
                                 "topic string, key binary, value binary, partition int, offset long, timestamp timestamp")
    target = tmp_path / "routed"
    with pytest.raises(UnmappedTopic):
        route_topics(msgs, ["t1", "t2"], {"t1": "hist_t1"}, str(target), RunContext("J", dt.datetime(2024, 7, 1)))
    assert not target.exists()
