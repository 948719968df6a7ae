"""Projection and line-filter operators used by the loads.

* `map_columns`: select and rename by an ordered source-to-target map whose
  sources are SQL expressions (or None for a NULL text column).
* `currency_placeholders`: the three per-rate-type columns a conversion fills
  later, added as NULL text.
* `drop_matching_lines`, `drop_blank_lines`, `drop_header_lines`: line filters
  applied before flattening or splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierload.functions.text import is_blank


def map_columns(df: DataFrame, mapping: Sequence[tuple[str | None, str]]) -> DataFrame:
    """Exactly the mapped columns, in map order; a None source is NULL text."""
    return df.select(*[(F.expr(src) if src else F.lit(None).cast("string")).alias(dst) for src, dst in mapping])


def placeholder_columns(rate_type: str) -> list[str]:
    """Names of the columns a conversion with `rate_type` fills."""
    return [f"{rate_type}_Currency_Rate_Valid", f"OPE_{rate_type}_Rate", f"OPE_{rate_type}_Rate_Amount_USD"]


def currency_placeholders(df: DataFrame, rate_type: str) -> DataFrame:
    """Add the conversion columns of `rate_type` as NULL text."""
    return df.withColumns({c: F.lit(None).cast("string") for c in placeholder_columns(rate_type)})


def drop_matching_lines(df: DataFrame, marker: str, column: str = "value") -> DataFrame:
    """Drop lines containing `marker`, ignoring case."""
    return df.where(~F.lower(F.col(column)).contains(marker.lower()))


def drop_blank_lines(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop NULL, empty and all-space lines (tabs count as content)."""
    return df.where(~is_blank(F.col(column)))


def drop_header_lines(df: DataFrame, header: Column | str, column: str = "value") -> DataFrame:
    """Drop every line equal to the header, so repeated headers go too."""
    h = F.col(header) if isinstance(header, str) and header in df.columns else (
        header if isinstance(header, Column) else F.lit(header))
    return df.where(F.col(column) != h)
