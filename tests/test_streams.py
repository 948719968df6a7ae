"""Payloads processed once over a stream, whatever the order of their copies. All messages are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from tierload.operators.enrich import checked_broadcast, unique_lookup

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def order(number: str) -> bytes:
    return json.dumps({"ord_hdr": {"ord_id": number, "ord_typ": "ZOR", "ord_sts": "O"}, "sold_to": {"lgcy_id": "C1"}, "items": [{"ln_nr": "1"}]}).encode()


@pytest.mark.parametrize("length,small", [(10, True), (100_000, False)])
def test_lookups_with_long_text_are_not_broadcast(spark, length, small):
    rows = spark.range(20).selectExpr("id", f"repeat(cast(id % 10 as string), {length}) as text", "array('a') as tags")
    assert unique_lookup(rows, ["id"], "rows", max_bytes=500_000)[1] == small
    assert ("broadcast" in checked_broadcast(rows, max_bytes=500_000)._jdf.queryExecution().logical().toString().lower()) == small
