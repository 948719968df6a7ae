"""Erasing an account. All accounts and documents are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from tierload.plans import loads
from tierload.plans.erasure import by_batch, erase_account

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
KEPT = ['{"sold_to": {"lgcy_id": "A70"}}', "A71 is another account", '{"note": "C:\\\\dir"}', "", None]
NAMED = ['{"sold_to": {"lgcy_id": "A7"}}', '{"SOLD_TO": {"lgcy_id": " \\u00417 "}}', '{"broken": "a7', "A7"]


def test_only_batches_with_the_account_are_written_anew(spark, tmp_path):
    history = by_batch(f"{tmp_path}/history", loads.HISTORY_SCHEMA)
    batches = {"mixed:1": KEPT + NAMED + NAMED[:1], "clean": KEPT, "only": NAMED}
    rows = [(text, i, AT, batch) for batch, texts in batches.items() for i, text in enumerate(texts)]
    history.replace(spark, spark.createDataFrame(rows, loads.HISTORY_SCHEMA))
    lines = by_batch(f"{tmp_path}/lines", spark.createDataFrame([], "sold_to_id string, ld_jb_nr string").schema)
    lines.replace(spark, spark.createDataFrame([(" a7 ", "b"), ("A70", "b"), (None, "b"), ("A7", "c")], lines.schema))

    got = {tuple(r) for r in erase_account(spark, "A7", history, {"lines": lines}).collect()}
    assert got == {("msg_history", "mixed:1", 5, 5), ("msg_history", "only", 4, 0), ("lines", "b", 1, 2), ("lines", "c", 1, 0)}
    left = [(r.payload, r.ld_jb_nr) for r in history.read(spark).collect()]
    assert sorted(left, key=str) == sorted([(t, b) for b in ("mixed:1", "clean") for t in KEPT], key=str)
    assert history.current(spark) == {"mixed:1": 2, "clean": 1, "only": 2}
    assert {r.sold_to_id for r in lines.read(spark).collect()} == {"A70", None}
    assert erase_account(spark, "A7", history, {"lines": lines}).isEmpty()
    assert history.versions(spark) == [1, 2]
