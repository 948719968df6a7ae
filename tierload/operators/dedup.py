"""De-duplication with a deterministic survivor.

Every operator here is a `groupBy` whose survivor is picked with `min`/`max`
over a struct of the ordering columns. That keeps map-side partial
aggregation: a key repeated across a third of the input is folded on each
mapper before the shuffle, instead of landing whole in one task as a window
partition would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = False) -> DataFrame:
    """One row per key: the smallest (or, with `latest`, greatest) by `order`.

    The remaining columns follow the ordering columns in the struct, so ties
    on `order` are still broken the same way on every run.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    pick = F.max if latest else F.min
    survivor = pick(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__s")
    return df.groupBy(*keys).agg(survivor).select(*keys, *[F.col(f"__s.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def dedup_payload(df: DataFrame, payload: str = "payload",
                  order: Sequence[str] = ("ins_gmt_ts", "intgtn_fbrc_msg_id", "ld_jb_nr")) -> DataFrame:
    """One history row per exact payload text: the earliest loaded copy."""
    return keep_first(df, [payload], list(order))


def dedup_rows(df: DataFrame, ignore: Sequence[str] = ("ins_gmt_ts", "intgtn_fbrc_msg_id")) -> DataFrame:
    """Rows equal in every column but `ignore` (NULL equals NULL) collapse to
    the member with the earliest insert time, then the smallest message id."""
    keys = [c for c in df.columns if c not in ignore]
    return keep_first(df, keys, list(ignore))


def dedup_keys(df: DataFrame, keys: Sequence[str],
               order: Sequence[str] = ("ins_gmt_ts", "intgtn_fbrc_msg_id", "ld_jb_nr")) -> DataFrame:
    """One row per key, the first one loaded. No keys means no change."""
    if not keys:
        return df
    return keep_first(df, keys, list(order))


def latest_with_load_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                           batch: str = "ld_jb_nr") -> DataFrame:
    """The latest version of each key plus how many distinct batches loaded it.

    Two aggregations, both partial: first per (key, batch), which folds
    retried rows of one batch, then per key.
    """
    keys = list(keys)
    payload = [c for c in columns if c not in keys]
    inner = list(dict.fromkeys([*order, *payload]))
    per_batch = df.groupBy(*keys, batch).agg(F.max(F.struct(*[F.col(c) for c in inner])).alias("__s"))
    per_key = per_batch.groupBy(*keys).agg(
        F.max("__s").alias("__s"), F.count(F.col(batch)).alias("load_count")
    )
    return per_key.select(*keys, *[F.col(f"__s.{c}").alias(c) for c in payload], "load_count")
