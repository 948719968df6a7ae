"""Versioned (slowly changing, type 2) tables: merge, replay, snapshots.

A versioned table holds business columns plus a flag (`Y` current, `N`
expired) and a load date. A merge expires the current versions of arriving
keys and appends every distinct arrival as a new version; among arrivals of
one key the latest by update time (then by the attribute values) is current.
NULL keys never match anything and their arrivals stay current. There is no
change detection and no delete.

The merge is one aggregation over the arrivals (the winner per key), one
left join of history to the arriving keys and one join of the arrivals to
their winners. Joins are on the key only; the winner side has one row per key,
so nothing multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLAG = "dl_load_flag"
LOAD_DATE = "dl_load_date"
CURRENT, EXPIRED = "Y", "N"


def _winner_struct(df: DataFrame, order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def merge(history: DataFrame, incoming: DataFrame, key: str, order: Sequence[str],
          load_date: Column) -> DataFrame:
    """The whole new table after merging `incoming` into `history`.

    `order` ranks arrivals of one key (greatest is current); `load_date` is the
    load-date expression for arrivals (a literal run time, or a per-row value).
    History rows keep their multiplicity; arrivals are made distinct first.
    """
    attrs = [c for c in history.columns if c not in (FLAG, LOAD_DATE)]
    arrivals = incoming.select(*attrs).distinct()
    winners = (
        arrivals.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(_winner_struct(arrivals, order)).alias("__win"))
    )
    arriving_keys = winners.select(F.col(key).alias("__k"), F.lit(True).alias("__arrives"))

    kept = (
        history.join(arriving_keys, history[key] == arriving_keys["__k"], "left")
        .select(
            *attrs,
            F.when((F.col(FLAG) == CURRENT) & F.col("__arrives"), F.lit(EXPIRED)).otherwise(F.col(FLAG)).alias(FLAG),
            F.col(LOAD_DATE),
        )
    )
    ranked = arrivals.join(winners, on=key, how="left")
    new_versions = ranked.select(
        *attrs,
        F.when(F.col(key).isNull(), F.lit(CURRENT))
        .when(_winner_struct(ranked, order).eqNullSafe(F.col("__win")), F.lit(CURRENT))
        .otherwise(F.lit(EXPIRED)).alias(FLAG),
        load_date.cast("timestamp").alias(LOAD_DATE),
    )
    return kept.unionByName(new_versions)


PARTNER_KEY = "partner_id"
PARTNER_ATTRS = ["partner_nm", "ctry_cd", "tier", "sts"]
PARTNER_ORDER = ["src_sys_upd_ts", *PARTNER_ATTRS]


def partner_merge(history: DataFrame, incoming: DataFrame, run_time: datetime) -> DataFrame:
    """Merge partner changes into the versioned partner table at `run_time`."""
    return merge(history, incoming, PARTNER_KEY, PARTNER_ORDER, F.lit(run_time))


def partner_replay_by_day(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """The table after merging incoming partner records one UTC day at a time.

    Day `d`'s rows merge with load date `d + 1` 00:00 UTC. Replaying the days
    in order is equivalent to a single merge in which each arrival keeps its
    own day's load date: a key's earlier arrivals are all expired by its later
    days, and the current version is the greatest arrival of the key's last
    day, which is also its greatest arrival overall because the day follows
    from the update time, the first ordering column. That single merge is what
    runs here, so the cost is one merge, not one per day.
    """
    next_midnight = F.to_timestamp(F.date_add(F.to_date(F.col("src_sys_upd_ts")), 1))
    return merge(history, incoming, PARTNER_KEY, PARTNER_ORDER, next_midnight)


def current_snapshot(versions: DataFrame, key: str = PARTNER_KEY,
                     attrs: Sequence[str] = PARTNER_ATTRS) -> DataFrame:
    """One current version per key, with how many distinct current rows it has.

    The survivor is the latest load date, then update time, then the greatest
    attribute values (NULL lowest). `current_rows` above 1 exposes conflicts.
    """
    order = [LOAD_DATE, "src_sys_upd_ts", *attrs]
    current = versions.where((F.col(FLAG) == CURRENT) & F.col(key).isNotNull()).distinct()
    out = current.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("__s"), F.count(F.lit(1)).alias("current_rows")
    )
    return out.select(key, *[F.col(f"__s.{c}").alias(c) for c in attrs], F.col(f"__s.{LOAD_DATE}").alias(LOAD_DATE),
                      "current_rows")


def as_of(versions: DataFrame, at: datetime, key: str = PARTNER_KEY,
          attrs: Sequence[str] = PARTNER_ATTRS) -> DataFrame:
    """Each key's version as it stood at `at`: the latest load at or before it."""
    order = [LOAD_DATE, "src_sys_upd_ts", *attrs]
    loaded = versions.where(F.col(key).isNotNull() & (F.col(LOAD_DATE) <= F.lit(at)))
    out = loaded.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__s"))
    return out.select(key, *[F.col(f"__s.{c}").alias(c) for c in attrs], F.col(f"__s.{LOAD_DATE}").alias(LOAD_DATE))


def tier_at(lines: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """`lines` with the `tier` of the version that `as_of` gives for each line's partner at 00:00 UTC on its `day`.

    Lines and versions are put in order of time per partner, and each line takes
    the last version before it, so no line meets all versions of its partner.
    Sum lines per partner and day first: a partner's rows are sorted in one task.
    """
    order = [LOAD_DATE, "src_sys_upd_ts", *PARTNER_ATTRS]
    loaded = versions.where(F.col(PARTNER_KEY).isNotNull()).groupBy(F.col(PARTNER_KEY).alias(key), F.col(LOAD_DATE).alias("__at")).agg(
        F.max(F.struct(*order)).alias("__version"))
    asked = lines.withColumns({"__at": F.col(day).cast("timestamp"), "__line": F.lit(True)})
    before = Window.partitionBy(key).orderBy(F.col("__at").asc_nulls_first(), F.col("__line").asc_nulls_first()) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(loaded, allowMissingColumns=True).withColumn("__version", F.last("__version", ignorenulls=True).over(before))
    return found.where("__line").select(*lines.columns, F.col("__version.tier").alias("tier"))


def not_current(changes: DataFrame, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct incoming records whose values are not a current version.

    EXCEPT DISTINCT semantics: NULL equals NULL and the comparison is exact.
    """
    right = versions.where(F.col(FLAG) == CURRENT).select(*columns)
    return changes.select(*columns).subtract(right)
