"""Partner files with drifting headers: alignment, drift projection, profiling, load."""

from __future__ import annotations

import os

from tierload.operators import delimited as dl

# Made-up partner file lines for the test: two header variants, a repeated
# header, a blank line, a quoted comma, a short row and an extra column.
LINES = [
    ("f1.csv", 1, "ptnr_id,sku,snapshot_dt,on_hand_qty,@ns:Unit Cost-(USD),crncy,warehouse"),
    ("f1.csv", 2, 'P1,S1,2024-01-01,5,1.50,USD,"Dock \\"B\\", Bay 4"'),
    ("f1.csv", 3, "   "),
    ("f1.csv", 4, "ptnr_id,sku,snapshot_dt,on_hand_qty,@ns:Unit Cost-(USD),crncy,warehouse"),
    ("f1.csv", 5, "P1,S2,2024-01-01"),
    ("f2.csv", 1, "SKU , PTNR_ID,Snapshot_Dt,On Hand Qty,comments,Unit_Cost"),
    ("f2.csv", 2, ' S3 ,P2,2024-02-30,n/a,"a, b",2'),
    ("f2.csv", 3, "S4,P2,2024-02-01,,x,,extra"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_align(spark):
    lines = lines_df(spark)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in dl.align(lines, dl.first_lines(lines)).collect()}
    assert got == {
        ("f1.csv", 2): ("P1", "S1", "2024-01-01", "5", "1.50", "USD", 'Dock "B", Bay 4'),
        ("f1.csv", 5): ("P1", "S2", "2024-01-01", "", "", "", ""),
        ("f2.csv", 2): ("P2", "S3", "2024-02-30", "n/a", "2", "", ""),
        ("f2.csv", 3): ("P2", "S4", "2024-02-01", "", "", "", ""),
    }


def test_drift_projection(spark):
    lines = lines_df(spark)
    got = {(r.file_name, r.line_no): (r.sku, r.warehouse, r.comments, r.on_hand_qty)
           for r in dl.drift_projection(lines, dl.first_lines(lines)).collect()}
    assert got[("f1.csv", 5)] == ("S2", None, None, None)
    assert got[("f2.csv", 2)] == (" S3 ", None, "a, b", "n/a")
    assert got[("f2.csv", 3)] == ("S4", None, "x", "")


def test_drift_report(spark):
    lines = lines_df(spark)
    got = {r.file_name: r for r in dl.drift_report(lines, dl.first_lines(lines)).collect()}
    f1, f2 = got["f1.csv"], got["f2.csv"]
    assert (f1.missing, f1.extra, f1.data_lines, f1.blank_lines, f1.repeated_headers, f1.short_rows) == (
        [], [], 2, 1, 1, 1)
    assert (f2.missing, f2.extra, f2.data_lines, f2.long_rows) == (["crncy", "warehouse"], ["comments"], 2, 1)


def test_missing_columns_exact_names(spark):
    lines = lines_df(spark)
    got = {r.header: (r.missing, r.file_count) for r in dl.missing_columns(dl.first_lines(lines)).collect()}
    assert got[LINES[0][2]] == (["unit_cost"], 1)
    assert got[LINES[5][2]][0] == ["ptnr_id", "sku", "snapshot_dt", "on_hand_qty", "unit_cost", "crncy", "warehouse"]


def test_partner_file_load(spark, tmp_path):
    from datetime import datetime, timezone

    from tierload.context import RunContext
    from tierload.plans.partner_files import PartnerTables, load_partner_files

    folder = tmp_path / "files"
    os.makedirs(folder)
    for name in ("f1.csv", "f2.csv"):
        with open(folder / name, "w", encoding="utf-8") as fh:
            for _, _, line in sorted(x for x in LINES if x[0] == name):
                fh.write(line + "\n")
    tables = PartnerTables.under(str(tmp_path / "tables"))
    out = load_partner_files(spark, str(folder), tables, RunContext("PT", datetime(2024, 7, 1, tzinfo=timezone.utc)))
    raw = {(r.sku, r.on_hand_qty, r.unit_cost, r.warehouse) for r in tables.raw.read(spark).collect()}
    assert raw == {("S1", 5, 1.5, 'Dock "B", Bay 4'), ("S2", None, None, None), ("S4", None, None, None)}
    assert (out.src, out.tgt, out.err) == (4, 3, 1)
    audit = tables.audit.read(spark).collect()
    assert [(a.dta_lyr_nm, a.src_rec_qty, a.tgt_rec_qty, a.err_rec_qty) for a in audit] == [("fl_rw", 4, 3, 1)]
