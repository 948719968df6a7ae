"""Column -> Column building blocks: text, value rules, keys, JSON and batch ids."""

from tierload.functions.batch import batch_id, batch_time, format_timestamp, normalize_timestamp
from tierload.functions.keys import crc32_text, md5_key, record_text
from tierload.functions.text import is_blank, normalize_header_name, split_delimited, trim_spaces
from tierload.functions.values import (
    is_empty,
    money_text,
    parse_boolean,
    parse_date,
    parse_double,
    parse_int32,
    parse_int64,
    parse_money,
)

__all__ = [
    "batch_id",
    "batch_time",
    "crc32_text",
    "format_timestamp",
    "is_blank",
    "is_empty",
    "md5_key",
    "money_text",
    "normalize_header_name",
    "normalize_timestamp",
    "parse_boolean",
    "parse_date",
    "parse_double",
    "parse_int32",
    "parse_int64",
    "parse_money",
    "record_text",
    "split_delimited",
    "trim_spaces",
]
