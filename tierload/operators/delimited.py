"""Delimited partner files with drifting headers.

Each file brings its own header: columns may come in any order, in other
case, with odd characters, missing or extra. The header of every file is
resolved once into the position of each target column (one small row per
file), and data lines are joined to their file's header row. That join is a
size-checked broadcast when the header table is small, so the data lines are
never shuffled; otherwise it is a shuffle join, where adaptive execution
splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierload.functions.text import is_blank, normalize_header_name, split_delimited
from tierload.functions.values import parse_date, parse_int32
from tierload.operators.enrich import checked_broadcast

PARTNER_TARGETS = ["ptnr_id", "sku", "snapshot_dt", "on_hand_qty", "unit_cost", "crncy", "warehouse"]
# Header names, lower-cased after normalizing, that stand for a target column.
PARTNER_ALIASES = {"_ns_unit_cost_usd": "unit_cost"}
DRIFT_COLUMNS = [*PARTNER_TARGETS, "comments"]
SNAPSHOT_DATE_PATTERN = "yyyy-MM-dd"
FINITE_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _canonical(name: Column, aliases: Mapping[str, str]) -> Column:
    low = F.lower(name)
    out = low
    for alias, target in aliases.items():
        out = F.when(low == alias, F.lit(target)).otherwise(out)
    return out


def header_names(header: Column) -> Column:
    """Header fields split like data, trimmed and normalized (case kept)."""
    return F.transform(split_delimited(header), lambda f: normalize_header_name(F.trim(f)))


def resolve_headers(headers: DataFrame, targets: Sequence[str], aliases: Mapping[str, str] = PARTNER_ALIASES,
                    header: str = "header") -> DataFrame:
    """Per file: header fields, the 1-based position of each target (the last
    matching field wins; NULL when absent) and the field count."""
    names = header_names(F.col(header))
    canon = F.transform(names, lambda n: _canonical(n, aliases))
    staged = headers.withColumn("__canon", canon).withColumn("header_names", names)
    pos = {}
    for t in targets:
        back = F.array_position(F.reverse(F.col("__canon")), F.lit(t))
        pos[t] = F.when(back > 0, F.size("__canon") - back + 1).alias(f"__pos_{t}")
    return staged.select(
        *headers.columns, "header_names", F.size("__canon").alias("header_fields"), *pos.values(),
        F.col("__canon").alias("header_canon"),
    )


def first_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line", file: str = "file_name") -> DataFrame:
    """Each file's header: its line number 1."""
    return lines.where(F.col(line_no) == 1).select(file, F.col(line).alias("header"))


def with_headers(lines: DataFrame, headers: DataFrame, targets: Sequence[str], file: str = "file_name",
                 aliases: Mapping[str, str] = PARTNER_ALIASES) -> DataFrame:
    """Lines joined to their file's resolved header (files without a header drop out)."""
    resolved = checked_broadcast(resolve_headers(headers, targets, aliases))
    return lines.join(resolved, file, "inner")


def data_only(joined: DataFrame, line: str = "line") -> DataFrame:
    """Drop blank lines and lines equal to their file's header."""
    return joined.where(~is_blank(F.col(line)) & (F.col(line) != F.col("header")))


def _field(fields: Column, pos: Column) -> Column:
    return F.get(fields, pos - 1)


def align(lines: DataFrame, headers: DataFrame, targets: Sequence[str] = PARTNER_TARGETS,
          keep: Sequence[str] = ("file_name", "line_no"), line: str = "line") -> DataFrame:
    """Every data line aligned to `targets` by its own file's header.

    Values are trimmed of spaces; a target the header lacks, or that a short
    row does not reach, is the empty string; extra fields are dropped.
    """
    joined = data_only(with_headers(lines, headers, targets), line).withColumn("__f", split_delimited(line))
    cols = [F.coalesce(F.trim(_field(F.col("__f"), F.col(f"__pos_{t}"))), F.lit("")).alias(t) for t in targets]
    return joined.select(*keep, *cols)


def drift_projection(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS,
                     keep: Sequence[str] = ("file_name", "line_no"), line: str = "line") -> DataFrame:
    """Every data line projected onto one common schema, values untrimmed; NULL
    where the file's header lacks a column or a short row does not reach it."""
    joined = data_only(with_headers(lines, headers, columns), line).withColumn("__f", split_delimited(line))
    cols = [_field(F.col("__f"), F.col(f"__pos_{c}")).alias(c) for c in columns]
    return joined.select(*keep, *cols)


def missing_columns(headers: DataFrame, mapped: Sequence[str] = PARTNER_TARGETS, header: str = "header",
                    file: str = "file_name") -> DataFrame:
    """Per distinct header text: mapped columns absent from its comma-split
    fields (exact, case-sensitive, in mapping order) and how many files use it."""
    fields = F.split(F.col(header), ",", -1)
    per_header = headers.groupBy(header).agg(F.countDistinct(file).alias("file_count"))
    missing = F.filter(F.array(*[F.lit(m) for m in mapped]), lambda m: ~F.array_contains(fields, m))
    return per_header.select(header, missing.alias("missing"), "file_count")


def normalized_headers(headers: DataFrame, header: str = "header") -> DataFrame:
    """Per distinct header text, the header with every field name normalized."""
    return headers.select(header).distinct().select(header, normalize_header_name(F.col(header)).alias("normalized"))


def drift_report(lines: DataFrame, headers: DataFrame, targets: Sequence[str] = PARTNER_TARGETS,
                 aliases: Mapping[str, str] = PARTNER_ALIASES, line: str = "line", line_no: str = "line_no",
                 file: str = "file_name") -> DataFrame:
    """Per file: header, missing and extra columns, and counts of data, blank,
    repeated-header, short and long lines."""
    resolved = checked_broadcast(resolve_headers(headers, targets, aliases))
    joined = lines.join(resolved, file, "left")
    blank = is_blank(F.col(line))
    data = ~blank & (F.col(line) != F.col("header"))
    n_fields = F.size(split_delimited(line))
    stats = joined.groupBy(file).agg(
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when((F.col(line_no) != 1) & (F.col(line) == F.col("header")), 1)).alias("repeated_headers"),
        F.count(F.when(data & (n_fields < F.col("header_fields")), 1)).alias("short_rows"),
        F.count(F.when(data & (n_fields > F.col("header_fields")), 1)).alias("long_rows"),
    )
    missing = F.filter(F.array(*[F.lit(t) for t in targets]), lambda t: ~F.array_contains(F.col("header_canon"), t))
    extra = F.filter(F.col("header_names"), lambda n: ~_canonical(n, aliases).isin(list(targets)))
    described = resolved.select(file, "header", missing.alias("missing"), extra.alias("extra"))
    return stats.join(described, file, "left").select(
        file, "header", "missing", "extra", "data_lines", "blank_lines", "repeated_headers", "short_rows", "long_rows"
    )


def partner_rules(aligned: DataFrame) -> DataFrame:
    """Validate aligned partner lines and type the valid ones.

    Valid: partner id, sku and snapshot date non-empty after trimming, the
    date a real yyyy-MM-dd date, quantity empty or a 32-bit integer, unit cost
    empty or a finite decimal number.
    """
    def present(c: str) -> Column:
        return F.length(F.trim(F.col(c))) > 0

    qty = parse_int32("on_hand_qty")
    cost_ok = (F.col("unit_cost") == "") | F.col("unit_cost").rlike(FINITE_DECIMAL)
    checks = {
        "required:ptnr_id": present("ptnr_id"),
        "required:sku": present("sku"),
        "required:snapshot_dt": present("snapshot_dt"),
        "date:snapshot_dt": parse_date("snapshot_dt", SNAPSHOT_DATE_PATTERN).isNotNull(),
        "int:on_hand_qty": (F.col("on_hand_qty") == "") | qty.isNotNull(),
        "decimal:unit_cost": cost_ok,
    }
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]))
    return aligned.withColumn("__failed", failed).withColumn("is_valid", F.size("__failed") == 0).withColumn(
        "err_msg", F.when(~F.col("is_valid"), F.concat_ws("; ", "__failed"))
    ).drop("__failed")


def type_partner_rows(valid: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    return valid.select(
        F.nullif(F.col("ptnr_id"), F.lit("")).alias("ptnr_id"),
        F.nullif(F.col("sku"), F.lit("")).alias("sku"),
        parse_date("snapshot_dt", SNAPSHOT_DATE_PATTERN).alias("snapshot_dt"),
        parse_int32("on_hand_qty").alias("on_hand_qty"),
        F.when(F.col("unit_cost") != "", F.col("unit_cost").try_cast("double")).alias("unit_cost"),
        F.nullif(F.col("crncy"), F.lit("")).alias("crncy"),
        F.nullif(F.col("warehouse"), F.lit("")).alias("warehouse"),
        *keep,
    )
