"""Delimited files of several source systems. All records are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tierload.context import RunContext
from tierload.operators.quality import STAGING_COLUMNS
from tierload.plans.partner_files import checked_partner_lines

CONTEXT = RunContext("JOB", datetime(2024, 7, 1, tzinfo=timezone.utc))
NOTES = ["plain", "two\nlines", "two\r\nlines\r", "a;b|c,d", "it's \"quoted\"", "back\\slash\\", " spaces ", "é🙂 ", "''", None]


def record(notes: str | None, order: str = "O1") -> list[str | None]:
    values = dict.fromkeys(STAGING_COLUMNS) | {"ord_id": order, "ln_nr": "1", "ord_typ": "ZOR", "ord_sts": "O", "sold_to_id": "C1",
                                               "crt_dt": "20240229", "net_amt": "1,000.50-", "notes": notes}
    return list(values.values())


def test_partner_files_may_end_lines_in_cr_lf(spark, tmp_path):
    text = "Partner Id,sku,Snapshot Dt,On Hand Qty,Unit Cost,Crncy,Warehouse\nP1,S1,2024-06-01,5,3.5,USD,W1\n"
    (tmp_path / "a.csv").write_text(text.replace("Partner Id", "ptnr id"), newline="\r\n")
    row = checked_partner_lines(spark, str(tmp_path)).first()
    assert (row["ptnr_id"], row["warehouse"], row["is_valid"]) == ("P1", "W1", True)
