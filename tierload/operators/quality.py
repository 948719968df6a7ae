"""Data-quality rules, valid/invalid routing and typing of staged order lines.

Rules are data: each `Rule` names a check and a column and compiles to one
never-NULL boolean Column that is true when the row fails. A whole rule set
becomes a single `select`, so validation is one pass inside generated code,
with no Python per row and no extra shuffle. Rules other than `required` and
`key` let NULL and empty values pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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

STAGING_COLUMNS = [
    "ord_id", "ln_nr", "ord_typ", "ord_sts", "crt_dt", "crncy", "net_amt", "sku",
    "qty", "unit_prc", "ship_flg", "sold_to_id", "ptnr_id", "src_sys", "notes",
    "intgtn_fbrc_msg_id",
]

# Allowed order types and statuses (compared ignoring case, without trimming).
ORDER_TYPES = ["ZOR", "ZRE", "ZCR", "ZFD", "ZSO"]
ORDER_STATUSES = ["O", "F", "C", "H", "P"]
NOTES_MAX_CHARS = 4000
ORDER_DATE_PATTERN = "yyyyMMdd"
ERROR_CODE = "100"


@dataclass(frozen=True)
class Rule:
    """A named check on one column; `fails` gives a never-NULL boolean."""

    rule: str
    column: str
    fails: Callable[[Column], Column]

    @property
    def label(self) -> str:
        return f"{self.rule}:{self.column}"

    def failed(self) -> Column:
        return F.coalesce(self.fails(F.col(self.column)), F.lit(False))


def required(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def real_key(c: Column) -> Column:
    """A key fails when NULL or, trimmed of spaces, empty, `(null)` or ending in `?`."""
    t = F.trim(c)
    return c.isNull() | (t == "") | (t == "(null)") | t.endswith("?")


def in_domain(values: Sequence[str]) -> Callable[[Column], Column]:
    upper = [v.upper() for v in values]
    return lambda c: ~F.coalesce(F.upper(c).isin(upper), F.lit(False))


def max_length(n: int) -> Callable[[Column], Column]:
    return lambda c: ~is_empty(c) & (F.length(c) > n)


def date_text(pattern: str) -> Callable[[Column], Column]:
    return lambda c: ~is_empty(c) & parse_date(c, pattern).isNull()


def int_text(c: Column) -> Column:
    return ~is_empty(c) & parse_int32(c).isNull()


def long_text(c: Column) -> Column:
    return ~is_empty(c) & parse_int64(c).isNull()


def double_text(c: Column) -> Column:
    return ~is_empty(c) & parse_double(c).isNull()


def money_number_text(c: Column) -> Column:
    return ~is_empty(c) & parse_double(money_text(c)).isNull()


def boolean_text(c: Column) -> Column:
    return ~is_empty(c) & parse_boolean(c).isNull()


ORDER_RULES: list[Rule] = [
    Rule("required", "ord_id", required),
    Rule("required", "ln_nr", required),
    Rule("required", "sold_to_id", required),
    Rule("key", "ord_id", real_key),
    Rule("domain", "ord_typ", in_domain(ORDER_TYPES)),
    Rule("domain", "ord_sts", in_domain(ORDER_STATUSES)),
    Rule("length", "notes", max_length(NOTES_MAX_CHARS)),
    Rule("date", "crt_dt", date_text(ORDER_DATE_PATTERN)),
    Rule("int", "ln_nr", int_text),
    Rule("int", "qty", int_text),
    Rule("double", "unit_prc", double_text),
    Rule("double", "net_amt", money_number_text),
    Rule("boolean", "ship_flg", boolean_text),
]


def failures(rules: Sequence[Rule]) -> Column:
    """Array of the labels of the rules a row fails (empty when it passes)."""
    return F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.label)) for r in rules]))


def validate(df: DataFrame, rules: Sequence[Rule] = ORDER_RULES, error_code: str = ERROR_CODE) -> DataFrame:
    """Add `is_valid`, `err_cd` and `err_msg` to every row; no row is dropped."""
    flagged = df.select("*", failures(rules).alias("__failed"))
    ok = F.size("__failed") == 0
    return flagged.select(
        *[F.col(c) for c in df.columns],
        ok.alias("is_valid"),
        F.when(~ok, F.lit(error_code)).alias("err_cd"),
        F.when(~ok, F.concat_ws("; ", "__failed")).alias("err_msg"),
    )


def key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag each row `is_valid` when every key column holds a real value."""
    bad = F.lit(False)
    for k in keys:
        bad = bad | real_key(F.col(k))
    return df.withColumn("is_valid", ~bad)


def domain_check(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """Flag each row `is_valid` when every listed column lies in its allowed list.

    Each row appears once however many columns fail.
    """
    bad = F.lit(False)
    for c, values in allowed.items():
        bad = bad | in_domain(values)(F.col(c))
    return df.withColumn("is_valid", ~bad)


def reject_summary(df: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Rows failing each rule, and their share of all rows, in one aggregation pass."""
    sums = [F.sum(F.when(r.failed(), 1).otherwise(0)).alias(f"f{i}") for i, r in enumerate(rules)]
    totals = df.agg(F.count(F.lit(1)).alias("total"), *sums)
    stack = ", ".join(f"'{r.rule}', '{r.column}', f{i}" for i, r in enumerate(rules))
    return totals.select(
        F.expr(f"stack({len(rules)}, {stack}) as (rule, column_name, failed_rows)"), "total"
    ).select(
        "rule",
        "column_name",
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
        F.when(F.col("total") > 0, F.col("failed_rows") / F.col("total")).alias("invalid_share"),
    )


def nullify_empty(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Zero-length text becomes NULL; spaces and tabs survive. One projection."""
    cols = set(columns) if columns is not None else {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_null_strings(df: DataFrame) -> DataFrame:
    """NULL becomes the empty string in text columns only."""
    return df.fillna("")


def order_typed_columns() -> dict[str, Column]:
    """Typed forms of the staged order-line columns; untyped ones lose empty text."""
    return {
        "ln_nr": parse_int32("ln_nr"),
        "crt_dt": parse_date("crt_dt", ORDER_DATE_PATTERN),
        "net_amt": parse_money("net_amt"),
        "qty": parse_int32("qty"),
        "unit_prc": parse_double("unit_prc"),
        "ship_flg": parse_boolean("ship_flg"),
    }


def cast_staging_types(df: DataFrame) -> DataFrame:
    """Type staged order lines: dates by pattern, integers, doubles, booleans, money.

    Text that does not satisfy its rule becomes NULL, never an error.
    """
    typed = order_typed_columns()
    return df.select(
        *[typed[c].alias(c) if c in typed else F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns]
    )


def cast_currency(df: DataFrame, column: str = "net_amt") -> DataFrame:
    """Each distinct money text with its signed decimal(18,2) amount."""
    return df.select(column).distinct().select(column, parse_money(column).alias("amount"))
