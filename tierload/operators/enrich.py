"""Lookup enrichment: exchange rates, legacy-id cross-reference, fiscal calendar,
plus the reports and checks built on them.

Every lookup is made unique first (identical repeated rows count once) and a
key with two different values fails the job, so a lookup can never multiply
the rows it enriches. That check is one small aggregation over the lookup,
which also yields its size; the lookup is broadcast only when that measured
size is under the limit, otherwise the join shuffles both sides and adaptive
execution handles skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup (rows, and estimated bytes) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

RATE_TYPES = ["SPOT", "AVG"]


class LookupConflict(ValueError):
    """A lookup key maps to more than one value."""


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: its text and bytes as long as they are, and 16 bytes per column."""
    size = F.lit(8 + 16 * len(df.columns)).cast("bigint")
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(f.name), F.lit(0))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(f.name)), F.lit(0))
    return size


def unique_lookup(df: DataFrame, keys: Sequence[str], what: str,
                  max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Distinct lookup rows, failing on a key with two different rows.

    Returns the distinct rows and whether they are small enough to broadcast:
    rows and bytes are measured by the same aggregation that checks conflicts.
    """
    distinct = df.distinct()
    stats = (
        distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(distinct)).alias("bytes"))
        .agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("worst"), F.sum("bytes").alias("bytes"))
        .first()
    )
    if stats["worst"] is not None and stats["worst"] > 1:
        raise LookupConflict(f"{what}: a key of {list(keys)} has {stats['worst']} different rows")
    rows = stats["keys"] or 0
    return distinct, rows <= max_rows and (stats["bytes"] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast `df` only if its measured size is under the limits."""
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def rate_table(rates: DataFrame, rate_types: Sequence[str] = RATE_TYPES) -> tuple[DataFrame, bool]:
    """Rates pivoted to one row per (currency, period) with one column per type.

    Fails when one (currency, rate_type, period) has two different rates.
    """
    wanted = rates.where(F.col("rate_type").isin(list(rate_types))).select("currency", "rate_type", "period", "rate")
    unique, small = unique_lookup(wanted, ["currency", "rate_type", "period"], "exchange_rates")
    pivoted = unique.groupBy("currency", "period").agg(
        *[F.max(F.when(F.col("rate_type") == t, F.col("rate"))).alias(f"__rate_{t}") for t in rate_types],
        *[F.max(F.when(F.col("rate_type") == t, F.lit(True))).alias(f"__has_{t}") for t in rate_types],
    )
    return pivoted, small


def _rate_keys(crncy: Column, crt_dt: Column) -> tuple[Column, Column]:
    return F.upper(F.trim(crncy)), F.trunc(crt_dt, "month")


def currency_convert(lines: DataFrame, rates: DataFrame, rate_types: Sequence[str] = RATE_TYPES,
                     amount: str = "net_amt") -> DataFrame:
    """Per rate type X add `X_Currency_Rate_Valid`, `OPE_X_Rate` and
    `OPE_X_Rate_Amount_USD` (amount times rate, half-up to cents).

    A line finds the rate of its upper-cased, trimmed currency for the first day
    of its creation month; the row count is unchanged.
    """
    table, small = rate_table(rates, rate_types)
    cur, period = _rate_keys(F.col("crncy"), F.col("crt_dt"))
    keyed = lines.withColumn("__cur", cur).withColumn("__period", period)
    joined = keyed.join(
        maybe_broadcast(table, small),
        (keyed["__cur"] == table["currency"]) & (keyed["__period"] == table["period"]),
        "left",
    )
    out = [F.col(c) for c in lines.columns]
    for t in rate_types:
        rate = F.col(f"__rate_{t}")
        out += [
            F.coalesce(F.col(f"__has_{t}"), F.lit(False)).alias(f"{t}_Currency_Rate_Valid"),
            rate.cast("decimal(18,6)").alias(f"OPE_{t}_Rate"),
            F.round(F.col(amount) * rate, 2).cast("decimal(20,2)").alias(f"OPE_{t}_Rate_Amount_USD"),
        ]
    return joined.select(*out)


def missing_rates(lines: DataFrame, rates: DataFrame, rate_type: str = "AVG") -> DataFrame:
    """(currency as written, month) pairs of lines with no rate, with counts and sums."""
    conv = currency_convert(lines, rates, [rate_type])
    miss = conv.where(~F.col(f"{rate_type}_Currency_Rate_Valid"))
    return miss.groupBy(F.col("crncy"), F.trunc("crt_dt", "month").alias("period")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amt").cast("decimal(28,2)").alias("net_amt_sum")
    )


def calendar_lookup(calendar: DataFrame, day: str = "day") -> DataFrame:
    """The fiscal calendar, failing when a day repeats (identical or not)."""
    stats = calendar.groupBy(day).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("days"), F.max("n").alias("worst")
    ).first()
    if stats["worst"] is not None and stats["worst"] > 1:
        raise LookupConflict("fiscal_calendar: a day appears more than once")
    rows = stats["days"] or 0
    return F.broadcast(calendar) if rows <= BROADCAST_MAX_ROWS else calendar


def calendar_enrich(lines: DataFrame, calendar: DataFrame, date_col: str = "crt_dt",
                    fields: Sequence[str] = ("fiscal_year", "fiscal_quarter", "fiscal_month")) -> DataFrame:
    """Add fiscal fields of each line's date; NULL outside the calendar."""
    cal = calendar_lookup(calendar.select("day", *fields))
    joined = lines.join(cal, lines[date_col] == cal["day"], "left")
    return joined.select(*[lines[c] for c in lines.columns], *[cal[f] for f in fields])


def xref_lookup(xref: DataFrame) -> tuple[DataFrame, bool]:
    """Cross-reference rows keyed by (source system, legacy id trimmed of spaces).

    Identical rows count once; a key with two different party ids fails.
    """
    keyed = xref.select(
        F.col("source_system"), F.trim(F.col("legacy_id")).alias("legacy_key"), F.col("party_id")
    )
    return unique_lookup(keyed, ["source_system", "legacy_key"], "party_xref")


def legacy_id_map(lines: DataFrame, xref: DataFrame, system: str = "src_sys", account: str = "sold_to_id") -> DataFrame:
    """Add the master `party_id` of each line's (source system, legacy account)."""
    lk, small = xref_lookup(xref)
    lk = maybe_broadcast(lk, small)
    joined = lines.join(
        lk, (lines[system] == lk["source_system"]) & (F.trim(lines[account]) == lk["legacy_key"]), "left"
    )
    return joined.select(*[lines[c] for c in lines.columns], lk["party_id"])


def party_coverage(lines: DataFrame, xref: DataFrame) -> DataFrame:
    """Per source system: lines, lines mapped to a party, coverage and the
    number of distinct accounts left unmapped."""
    mapped = legacy_id_map(lines.select("src_sys", "sold_to_id"), xref)
    per_account = mapped.groupBy("src_sys", "sold_to_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("party_id").alias("m")
    )
    return per_account.groupBy("src_sys").agg(
        F.sum("n").alias("line_count"),
        F.sum("m").alias("mapped_lines"),
        (F.sum("m") / F.sum("n")).alias("coverage"),
        F.count(F.when(F.col("n") > F.col("m"), F.col("sold_to_id"))).alias("distinct_unmapped_accounts"),
    ).select("src_sys", F.col("line_count").cast("bigint"), F.col("mapped_lines").cast("bigint"), "coverage",
             "distinct_unmapped_accounts")


def usd_by_fiscal_period(lines: DataFrame, rates: DataFrame, calendar: DataFrame) -> DataFrame:
    """USD amounts (AVG rate) per fiscal year, month and source system, with
    the count of lines that could not be converted."""
    conv = currency_convert(lines.select("crncy", "crt_dt", "net_amt", "src_sys"), rates, ["AVG"])
    enriched = calendar_enrich(conv, calendar, fields=("fiscal_year", "fiscal_month"))
    amt = F.col("OPE_AVG_Rate_Amount_USD")
    return enriched.groupBy("fiscal_year", "fiscal_month", "src_sys").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(amt).cast("decimal(30,2)").alias("usd_amount"),
        F.count(F.when(amt.isNull(), 1)).alias("unconverted_lines"),
    )


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child key values absent from the parent (NULL equals NULL), with
    the number of child rows carrying each. Empty means the check passes."""
    counts = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("line_count"))
    parents = parent.select(F.col(parent_key).alias("__pk")).distinct()
    return counts.join(parents, counts[child_key].eqNullSafe(parents["__pk"]), "left_anti")


@dataclass(frozen=True)
class KeyCheck:
    """A foreign key: columns of the checked table and, in the same order, those of the parent table that must hold them."""

    parent: str
    columns: Sequence[str]
    parent_columns: Sequence[str]


def missing_keys(child: DataFrame, parents: Mapping[str, DataFrame], checks: Sequence[KeyCheck]) -> DataFrame:
    """Every distinct key of `child` that its parent lacks: parent_table, key_1, key_2, ... as text, and the rows that carry it.

    Whole keys are compared, exactly, and NULL equals NULL in every part.
    All checks share one pass over `child` and one join: a row gives one key per
    check, and keys are counted before they are shuffled, so a key that fills
    much of the table is one row per task by then. No row means that all checks pass.
    """
    width = max(len(c.columns) for c in checks)
    names = [f"key_{i + 1}" for i in range(width)]

    def key(check: KeyCheck, columns: Sequence[str]) -> list[Column]:
        parts = [F.col(c).cast("string") for c in columns] + [F.lit(None).cast("string")] * (width - len(columns))
        return [F.lit(check.parent).alias("parent_table"), *[p.alias(n) for p, n in zip(parts, names)]]

    keys = child.select(F.explode(F.array(*[F.struct(*key(c, c.columns)) for c in checks])).alias("k")).select("k.*")
    used = keys.groupBy("parent_table", *names).agg(F.count(F.lit(1)).alias("line_count"))
    held = reduce(DataFrame.unionByName, [parents[c.parent].select(*key(c, c.parent_columns)) for c in checks]).distinct()
    same = reduce(Column.__and__, [used[n].eqNullSafe(held[n]) for n in names], used["parent_table"] == held["parent_table"])
    return used.join(held, same, "left_anti")


def run_sql_steps(spark, base: DataFrame, steps: Sequence[str], lookups: dict[str, DataFrame] | None = None,
                  view: str = "temp_view") -> DataFrame:
    """Run user SQL statements in order. The first sees `base` as `view`, each
    later one sees the previous result under the same name; lookups are
    visible by their names."""
    for name, df in (lookups or {}).items():
        df.createOrReplaceTempView(name)
    current = base
    for sql in steps:
        current.createOrReplaceTempView(view)
        current = spark.sql(sql)
    return current
