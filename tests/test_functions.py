"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tierload.functions import (
    batch_time,
    crc32_text,
    md5_key,
    normalize_header_name,
    parse_boolean,
    parse_date,
    parse_double,
    parse_int32,
    parse_int64,
    parse_money,
    record_text,
    split_delimited,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v").alias("o")).collect()]


def md5_key_python(text: str) -> int:
    """Independent calculation of the key: last 8 MD5 bytes, signed, re-hashed while negative."""
    value = int.from_bytes(hashlib.md5(text.encode("utf-8")).digest()[8:], "big", signed=True)
    while value < 0:
        value = int.from_bytes(hashlib.md5(str(value).encode("utf-8")).digest()[8:], "big", signed=True)
    return value


def test_md5_key_known_values(spark):
    got = one_col(spark, ["", "a", "abc", "123456789", "PO-1001", "é", None], md5_key)
    assert got == [160044955917416191, 3585878926028121697, 3577963693588994510, 961387101300186076,
                   8641612128350771137, 850929171030486902, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_md5_key_matches_hashlib(spark, texts):
    texts = [t for t in texts if "\x00" not in t and not any(0xD800 <= ord(c) <= 0xDFFF for c in t)]
    if not texts:
        return
    got = one_col(spark, texts, md5_key)
    assert got == [md5_key_python(t) for t in texts]
    assert all(v >= 0 for v in got)


def test_crc32_matches_zlib(spark):
    texts = ["", "a", "123456789", "HX-1234-A", "é"]
    got = one_col(spark, texts, crc32_text)
    assert got == [str(zlib.crc32(t.encode("utf-8"))) for t in texts]
    assert got[:3] == ["0", "3904355907", "3421780262"]


def test_money_rewrite_and_rounding(spark):
    values = ["$1,234.50", "12.00-", "(12.00)", "abc", "n/a", "-$9.99", "1.005", None, "", " 7 ", "($999.99)", "1e3"]
    got = one_col(spark, values, parse_money)
    assert got == [Decimal("1234.50"), Decimal("-12.00"), Decimal("-12.00"), None, None, Decimal("-9.99"),
                   Decimal("1.01"), None, None, Decimal("7.00"), Decimal("-999.99"), None]


def test_strict_numbers(spark):
    assert one_col(spark, ["7", "-2147483648", "1.0", "2147483648", " 5", "+3", "", None], parse_int32) == [
        7, -2147483648, None, None, None, 3, None, None]
    assert one_col(spark, ["2147483648", "9223372036854775808"], parse_int64) == [2147483648, None]
    assert one_col(spark, ["1.5", "-2e3", "1d", "NaN", "n/a", "1e400", "Infinity", "5."], parse_double) == [
        1.5, -2000.0, None, None, None, None, None, 5.0]
    assert one_col(spark, ["true", "FALSE", " true ", "yes", "1", None], parse_boolean) == [
        True, False, True, None, None, None]


def test_dates_by_pattern(spark):
    got = one_col(spark, ["20240229", "20240230", "00000000", "2024-1-5", " 20240101", ""],
                  lambda c: parse_date(c, "yyyyMMdd"))
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]
    got = one_col(spark, ["2024-01-05", "2024-1-5", "2024-02-30"], lambda c: parse_date(c, "yyyy-MM-dd"))
    assert got == [dt.date(2024, 1, 5), None, None]


def test_split_delimited(spark):
    lines = ["a,b,,", '"x,y",z', '"12\\" pipe",q', "p", "", '"",1', " a , b "]
    got = one_col(spark, lines, split_delimited)
    assert got == [["a", "b", "", ""], ["x,y", "z"], ['12" pipe', "q"], ["p"], [""], ["", "1"], [" a ", " b "]]


def test_normalize_header_name(spark):
    got = one_col(spark, ["@ns:Unit Cost-(USD)", "On Hand Qty", "Prix€ (TTC)"], normalize_header_name)
    assert got == ["_ns_Unit_Cost_USD", "On_Hand_Qty", "Prix€_TTC"]


def test_record_text_keeps_empty_places(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(record_text(["x", "y", "z"])).collect()]
    assert got == ["a||c", "a||c"]


def test_batch_time(spark):
    got = one_col(spark, ["JOB_20240101000000", "x", "JOB_2024", "A_B_20240230000000"], batch_time)
    assert got == [dt.datetime(2024, 1, 1), None, None, None]


def test_timestamp_text(spark):
    from tierload.functions import format_timestamp, normalize_timestamp

    got = one_col(spark, ["05/01/2024 13:04", "31/02/2024 00:00", None], lambda c: normalize_timestamp(c, "dd/MM/yyyy HH:mm"))
    assert got == ["2024-01-05 13:04:00", None, None]
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 8, 9, 10),)], "t timestamp")
    assert df.select(format_timestamp("t")).first()[0] == "2024-07-01 08:09:10"
