"""Tables whose parts are replaced one by one, and loads into catalog tables. All rows are made up."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

import pytest

from compare import spark_rows
from tierload.operators import versions as vs
from tierload.plans import loads, upkeep
from tierload.sources.parts import PartedTable, compact

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
PARTNER = "partner_id string, partner_nm string, ctry_cd string, tier string, sts string, src_sys_upd_ts timestamp"


def files(root) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_merging_one_partner_leaves_other_parts_alone(spark, tmp_path):
    row = lambda i, name: (f"P{i}" if i else None, name, "DE", None, "A", AT)
    versions = spark.createDataFrame([(*row(i, "old"), "Y", AT) for i in range(60)], f"{PARTNER}, dl_load_flag string, dl_load_date timestamp")
    table = upkeep.partner_table(str(tmp_path), versions.schema, parts=8)
    table.replace(spark, versions, version=0)
    before = files(tmp_path)
    changes = spark.createDataFrame([row(7, "new"), row(7, "new")], PARTNER)
    for _ in range(2):  # repeating the merge from the same version changes nothing
        upkeep.merge_partners(spark, table, changes, AT, after=0, version=1)
        assert spark_rows(table.read(spark)) == spark_rows(vs.partner_merge(versions, changes, AT))
        assert before < files(tmp_path) and len(files(tmp_path) - before) == 1
    assert spark_rows(table.read(spark, upto=0)) == spark_rows(versions)
    upkeep.merge_partners(spark, table, changes.limit(0), AT)
    assert table.versions(spark) == [0, 1]
    os.remove(f"{tmp_path}/version=1/_SUCCESS")  # a write that did not finish does not count
    assert spark_rows(table.read(spark)) == spark_rows(versions)


def test_files_are_merged_and_split_towards_the_target(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("sha2(cast(id as string), 256) as text", "if(id % 10 = 0, 'small', 'large') as kind", "id % 25 as load")
    table = PartedTable(str(tmp_path), rows.drop("load").schema, "kind")
    table.replace(spark, rows, piece=rows["load"])
    target = 300_000
    compact(spark, table, target)
    sizes: dict[str, list[int]] = {}
    for r in table.files(spark).collect():
        sizes.setdefault(r["part"], []).append(r["file_size"])
    assert len(sizes["small"]) == 1 and len(sizes["large"]) > 3
    assert all(max(s) <= 2 * target and sum(2 * x < target for x in s) <= 1 for s in sizes.values())
    assert spark_rows(table.read(spark)) == spark_rows(rows.drop("load"))
    assert compact(spark, table, target) is None
