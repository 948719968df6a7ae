"""Strict text-to-value rules used by validation and typing.

Spark's casts are lenient (`try_cast(' 5' as int)` is 5, `'1d'` and `'NaN'`
are doubles, `'yes'` is a boolean), so each rule pairs a pattern with a
`try_` cast. A rule is a Column that is true, false, or NULL-safe as stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.functions.text import col_

INT_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional point and fraction, optional exponent.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Optional sign, digits, optional point and fraction; no exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_empty(c: Column | str) -> Column:
    """NULL or zero-length text."""
    c = col_(c)
    return c.isNull() | (F.length(c) == 0)


def parse_int32(c: Column | str) -> Column:
    """Optionally signed digits that fit 32 bits, else NULL."""
    c = col_(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """Optionally signed digits that fit 64 bits, else NULL."""
    c = col_(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """A finite number written with digits, optional fraction and exponent, else NULL.

    `NaN`, `Infinity`, `1d` and overflowing exponents all give NULL.
    """
    c = col_(c)
    v = c.try_cast("double")
    return F.when(c.rlike(DOUBLE_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_boolean(c: Column | str) -> Column:
    """`true` or `false` in any case after trimming spaces, else NULL."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_date(c: Column | str, pattern: str) -> Column:
    """A real calendar date written exactly with `pattern`, else NULL.

    The pattern is turned into a shape check (digits where the pattern has
    letters) so that `2024-1-5` fails `yyyy-MM-dd`, as it does in the source
    systems, while Spark's parser alone would accept it.
    """
    c = col_(c)
    return F.when(c.rlike(_shape(pattern)), F.try_to_date(c, pattern))


def parse_timestamp(c: Column | str, pattern: str) -> Column:
    """A real time written exactly with `pattern` (session time zone, UTC in this library), else NULL."""
    c = col_(c)
    return F.when(c.rlike(_shape(pattern)), F.try_to_timestamp(c, F.lit(pattern)))


def _shape(pattern: str) -> str:
    """Digits where a date pattern has letters."""
    return "^" + "".join("[0-9]" if ch.isalpha() else _escape(ch) for ch in pattern) + "\\z"


def _escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$*+?()[]{}|\-" else ch


def money_text(c: Column | str) -> Column:
    """Rewrite a source money text into plain signed decimal text.

    Spaces are trimmed, `$` and grouping commas removed, and a trailing `-` or
    enclosing parentheses make the number negative: `$1,234.50` becomes
    `1234.50`, `12.00-` and `(12.00)` become `-12.00`. Anything else passes
    through for the number rules to check. One chain of replacements, so the
    input expression appears once in the plan.
    """
    t = F.regexp_replace(F.trim(col_(c)), r"[$,]", "")
    t = F.regexp_replace(t, r"(?s)^(.+)-$", "-$1")
    return F.regexp_replace(t, r"(?s)^\((.+)\)$", "-$1")


def parse_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money text to a decimal rounded half-up to `scale` places, else NULL."""
    t = money_text(c)
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(DECIMAL_PATTERN), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def parse_as(c: Column | str, kind: T.DataType, pattern: str | None = None) -> Column:
    """Text as a value of type `kind`, NULL where it is none; empty text is NULL. Dates and times are written with `pattern`."""
    if isinstance(kind, T.DateType):
        return parse_date(c, pattern or "yyyy-MM-dd")
    if isinstance(kind, T.TimestampType):
        return parse_timestamp(c, pattern or "yyyy-MM-dd HH:mm:ss")
    if isinstance(kind, T.DecimalType):
        return parse_money(c, kind.precision, kind.scale)
    if isinstance(kind, T.StringType):
        return F.nullif(col_(c), F.lit(""))
    parsers = {T.IntegerType: parse_int32, T.LongType: parse_int64, T.DoubleType: parse_double, T.BooleanType: parse_boolean}
    return parsers[type(kind)](c)
