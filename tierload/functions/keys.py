"""Surrogate keys and record fingerprints as native expressions.

`md5_key` reads the last eight bytes of the MD5 of the UTF-8 text as a signed
big-endian 64-bit integer and, while that is negative, hashes its decimal text
(minus sign included) again. The first rounds are plain expressions; the few
keys still negative after them continue in a bounded `aggregate` loop. Keys
that stay negative after all rounds (odds about 2^-64) raise instead of
returning a wrong key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierload.functions.text import col_

MD5_KEY_MAX_ROUNDS = 64
# Rounds written out as plain expressions before the bounded loop; each round is
# needed by half the remaining keys, so only 1 in 2**(n+1) keys enters the loop.
MD5_KEY_UNROLLED = 3


def _last8_signed(text: Column) -> Column:
    # Hex digits 17..32 of the MD5 are its last 8 bytes; base -10 keeps the sign.
    return F.conv(F.substring(F.md5(text), 17, 16), 16, -10)


def _rehash_if_negative(v: Column) -> Column:
    return F.when(v.startswith("-"), _last8_signed(v)).otherwise(v)


def _bind(v: Column, f) -> Column:
    """f(v) with v evaluated once: v is bound to a lambda variable, so the plan
    holds one copy of v however often f refers to it."""
    return F.element_at(F.transform(F.array(v), f), 1)


def md5_key(text: Column | str) -> Column:
    """Non-negative 64-bit key of a text; NULL text gives NULL."""
    value = _last8_signed(col_(text))
    for _ in range(MD5_KEY_UNROLLED):
        value = _bind(value, _rehash_if_negative)
    rest = MD5_KEY_MAX_ROUNDS - 1 - MD5_KEY_UNROLLED

    def finish(v: Column) -> Column:
        looped = F.when(
            v.startswith("-"),
            F.aggregate(F.sequence(F.lit(1), F.lit(rest)), v, lambda acc, _i: _rehash_if_negative(acc)),
        ).otherwise(v)
        return looped

    def check(k: Column) -> Column:
        return F.when(~k.startswith("-"), k.cast("bigint")).otherwise(
            F.raise_error(F.lit("md5 key still negative after the last round")).cast("bigint"))

    return F.when(col_(text).isNotNull(), _bind(_bind(value, finish), check))


def crc32_text(text: Column | str) -> Column:
    """Unsigned IEEE CRC-32 of the UTF-8 bytes as decimal text."""
    return F.crc32(col_(text)).cast("string")


def record_text(cols: list[str], sep: str = "|") -> Column:
    """Join columns as text with a separator; NULL is written as the empty string.

    `concat_ws` alone would skip NULLs and shift later fields, so every value is
    coalesced first and empty fields keep their place.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
