"""Text helpers shared by the loaders: trimming, blank tests, header names and
quote-aware splitting of delimited lines.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that become "_" in a header name, and characters that are removed.
HEADER_TO_UNDERSCORE = "@:- "
HEADER_REMOVED = "()"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only (tabs survive), as Spark's trim does."""
    return F.trim(col_(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty text, or text made only of spaces."""
    c = col_(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def normalize_header_name(c: Column | str) -> Column:
    """Make a header field a safe column name: @ : - and space become _, ( and ) go.

    Works on a whole comma-separated header line as well, since commas are kept.
    """
    return F.translate(col_(c), HEADER_TO_UNDERSCORE + HEADER_REMOVED, "_" * len(HEADER_TO_UNDERSCORE))


# A field is either a double-quoted run (backslash escapes allowed inside) or any
# run of non-commas; each field is followed by a comma, so we append one to the line.
# Possessive repeats keep no way back, so a quoted run may be of any length.
_FIELD_PATTERN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*),'


def split_delimited(line: Column | str) -> Column:
    """Split a comma-separated line into its fields, honouring double quotes.

    Commas inside a double-quoted field do not split. A field wrapped in double
    quotes loses the wrapping quotes and each backslash-quote inside becomes a
    quote. Empty fields are kept, trailing ones included, and nothing is trimmed.
    """
    raw = F.regexp_extract_all(F.concat(col_(line), F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('\\"'), F.lit('"')),
        ).otherwise(f),
    )
