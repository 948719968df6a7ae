"""Whole-table operators over JSON payloads: flatten, quarantine, path inventory.

Flattening is declared, not discovered per row: a `Layout` names the path of
each column and the one array whose elements become rows. Each element becomes
a row that repeats its document's other values, and a document whose array is
empty or absent keeps one row. `found_layout` reads a layout off the documents. Everything runs as JVM-side expressions and one
`explode_outer`, so a payload never leaves the executor that scanned it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierload.functions.json import field_ci, is_json_object, json_array, json_map, marked, value_text
from tierload.functions.text import HEADER_REMOVED, HEADER_TO_UNDERSCORE, normalize_header_name
from tierload.session import ensure_checkpoint_dir

# The order document: objects with their fields, and the array of order items.
ORDER_OBJECTS: dict[str, list[str]] = {
    "ord_hdr": ["ord_id", "ord_typ", "ord_sts", "crt_dt", "crncy", "net_amt", "src_sys"],
    "sold_to": ["lgcy_id", "nm", "ctry"],
    "ptnr": ["ptnr_id"],
}
ORDER_ITEMS: tuple[str, list[str]] = ("items", ["ln_nr", "sku", "qty", "unit_prc", "ship_flg"])

# How flattened order paths map to staging columns.
ORDER_PATH_TO_STAGING: dict[str, str] = {
    **{f"ord_hdr_{f}": f for f in ORDER_OBJECTS["ord_hdr"]},
    "sold_to_lgcy_id": "sold_to_id",
    "ptnr_ptnr_id": "ptnr_id",
    **{f"items_{f}": f for f in ORDER_ITEMS[1]},
}

PREVIEW_CHARS = 100


def flat_column_names(objects: Mapping[str, Sequence[str]] = ORDER_OBJECTS,
                      items: tuple[str, Sequence[str]] = ORDER_ITEMS) -> list[str]:
    names = [f"{o}_{f}" for o, fields in objects.items() for f in fields]
    return names + [f"{items[0]}_{f}" for f in items[1]]


@dataclass(frozen=True)
class Layout:
    """Where the columns of an object stand in its documents.

    `fields` gives each column its path, keys joined by `/`. `rows` is the path
    of the array whose elements become rows; columns below it are read from
    each element. Objects may be nested to any depth on either side.
    """

    fields: Mapping[str, str]
    rows: str | None = None

    def split(self) -> tuple[dict[str, tuple[str, ...]], dict[str, tuple[str, ...]]]:
        """Paths of the columns outside the row array, and of those in its elements."""
        inside = f"{self.rows}/" if self.rows else None
        paths = {c: p for c, p in self.fields.items()}
        return ({c: tuple(p.split("/")) for c, p in paths.items() if not (inside and p.startswith(inside))},
                {c: tuple(p[len(inside):].split("/")) for c, p in paths.items() if inside and p.startswith(inside)})


def named_layout(objects: Mapping[str, Sequence[str]], items: tuple[str, Sequence[str]]) -> Layout:
    """The layout of objects with plain fields and one array, with columns `<object>_<field>`."""
    pairs = [(o, f) for o, fields in objects.items() for f in fields] + [(items[0], f) for f in items[1]]
    return Layout({f"{o}_{f}": f"{o}/{f}" for o, f in pairs}, items[0])


ORDER_LAYOUT = named_layout(ORDER_OBJECTS, ORDER_ITEMS)


def _with_objects(df: DataFrame, top: str, paths: Sequence[tuple[str, ...]]) -> tuple[DataFrame, dict[tuple[str, ...], str]]:
    """`df` with a map column for every object on the way to `paths`, and their names; one projection per level, so each is parsed once."""
    names = {(): top}
    for level in range(1, max(map(len, paths), default=1)):
        here = sorted({p[:level] for p in paths if len(p) > level})
        names |= {p: f"{top}_{level}_{i}" for i, p in enumerate(here)}
        df = df.select("*", *[json_map(field_ci(F.col(names[p[:-1]]), p[-1])).alias(names[p]) for p in here])
    return df, names


def flatten(df: DataFrame, layout: Layout, payload: str = "payload", keep: Sequence[str] = (), valid_only: bool = True,
            position: str | None = None) -> DataFrame:
    """One flat text row per element of the layout's row array, with the `keep` columns first.

    Keys match ignoring case; values are string content, another scalar's
    JSON text as written, or NULL. Documents that are not one valid JSON object give no
    rows (pass `valid_only=False` when the caller has already filtered).
    With `position`, a column of that name holds the element's index in the
    array (NULL for a document whose array is empty or absent).
    """
    src = df.where(is_json_object(payload)) if valid_only else df
    outer, inner = layout.split()
    array = tuple(layout.rows.split("/")) if layout.rows else None
    keep, read = list(keep), lambda names, p: field_ci(F.col(names[p[:-1]]), p[-1])
    top = src.select(*keep, json_map(marked(payload)).alias("__top"))
    top, names = _with_objects(top, "__top", [*outer.values(), *([array] if array else [])])
    flat = top.select(*keep, *[value_text(read(names, p)).alias(c) for c, p in outer.items()],
                      *([F.transform(json_array(read(names, array)), lambda e: json_map(e)).alias("__items")] if array else []))
    if array:
        element = F.posexplode_outer("__items").alias(position, "__item") if position else F.explode_outer("__items").alias("__item")
        keep += [position] if position else []
        flat, names = _with_objects(flat.select("*", element).drop("__items"), "__item", list(inner.values()))
        flat = flat.select(*keep, *outer, *[value_text(read(names, p)).alias(c) for c, p in inner.items()])
    return flat.select(*keep, *layout.fields)


def flatten_documents(
    df: DataFrame,
    payload: str = "payload",
    keep: Sequence[str] = (),
    objects: Mapping[str, Sequence[str]] = ORDER_OBJECTS,
    items: tuple[str, Sequence[str]] = ORDER_ITEMS,
    valid_only: bool = True,
    position: str | None = None,
) -> DataFrame:
    """`flatten` by a `named_layout`, by default that of order documents."""
    return flatten(df, named_layout(objects, items), payload, keep, valid_only, position)


def found_layout(df: DataFrame, rows: str | None = None, payload: str = "payload") -> Layout:
    """The layout that the valid documents of `df` share: a column for every value found in any of them.

    One aggregation merges the shapes of all documents, and only the merged one
    is fetched. Columns are named after their paths, normalized, in lower case
    and joined by `_`; keys that differ only by case are one. Arrays other than
    `rows`, and what lies in them, stay JSON text.
    """
    shape = F.schema_of_variant_agg(F.try_parse_json(F.when(is_json_object(payload), F.col(payload))))
    # Names in backticks stay as they are.
    ddl = re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda m: m[1] or "STRUCT<", df.agg(shape).first()[0])
    fields: dict[str, str] = {}

    def visit(kind: T.DataType, path: str) -> None:
        if path and path.lower() == (rows or "").lower() and isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if isinstance(kind, T.StructType):
            for f in kind.fields:
                visit(f.dataType, f"{path}/{f.name}" if path else f.name)
        elif path:
            name = path.translate(str.maketrans({**dict.fromkeys(HEADER_TO_UNDERSCORE + "/", "_"), **dict.fromkeys(HEADER_REMOVED, None)}))
            fields.setdefault(name.lower(), path)

    found = T.DataType.fromDDL(ddl)
    if isinstance(found, T.StructType):
        visit(found, "")
    return Layout(fields, rows)


def to_staging(flat: DataFrame, mapping: Mapping[str, str] = ORDER_PATH_TO_STAGING,
               staging_columns: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Rename flattened path columns to staging names; staging columns with no
    path (such as notes) are NULL text."""
    from tierload.operators.quality import STAGING_COLUMNS

    cols = list(staging_columns or STAGING_COLUMNS)
    by_target = {v: k for k, v in mapping.items()}
    out = []
    for c in cols:
        if c in by_target:
            out.append(F.col(by_target[c]).alias(c))
        elif c in flat.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return flat.select(*out, *extra)


def quarantine(df: DataFrame, payload: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose payload is not one valid JSON object, with the payload kept
    whole and a preview of its first characters. Never raises on bad input."""
    return df.where(~is_json_object(payload)).select(
        F.col(payload), F.substring(payload, 1, PREVIEW_CHARS).alias("payload_head"), *keep
    )


def _key_name(key: Column) -> Column:
    return F.lower(normalize_header_name(key))


def payload_paths(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Every leaf path of the distinct valid payloads, with how many use it.

    Paths join normalized, lower-cased object keys with `_`; array elements are
    transparent. The walk goes one nesting level per step: each step explodes
    the objects and arrays found at the previous level. Each level is
    checkpointed to the shared checkpoint folder, which cuts the lineage and
    lets the emptiness test read files instead of recomputing; the loop length
    is the nesting depth of the documents, not their number.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = (
        df.select(payload).where(is_json_object(payload)).distinct()
        .select(F.sha2(F.col(payload), 256).alias("doc"), F.try_parse_json(payload).alias("v"))
    )
    frontier = docs.select("doc", F.lit(None).cast("string").alias("path"), "v")
    leaves: list[DataFrame] = []
    while True:
        typed = frontier.select(
            "doc", "path",
            F.try_variant_get("v", "$", "map<string,variant>").alias("obj"),
            F.try_variant_get("v", "$", "array<variant>").alias("arr"),
        ).checkpoint(eager=True)
        leaves.append(typed.where(F.col("obj").isNull() & F.col("arr").isNull()).select("doc", "path"))
        nested = typed.where(F.col("obj").isNotNull() | F.col("arr").isNotNull())
        if nested.isEmpty():
            break
        from_obj = typed.where(F.col("obj").isNotNull()).select(
            "doc", "path", F.explode("obj").alias("k", "v")
        ).select(
            "doc",
            F.when(F.col("path").isNull(), _key_name(F.col("k")))
            .otherwise(F.concat_ws("_", F.col("path"), _key_name(F.col("k")))).alias("path"),
            "v",
        )
        from_arr = typed.where(F.col("arr").isNotNull()).select("doc", "path", F.explode("arr").alias("v"))
        frontier = from_obj.unionByName(from_arr)
    all_leaves = leaves[0]
    for lv in leaves[1:]:
        all_leaves = all_leaves.unionByName(lv)
    return (
        all_leaves.where(F.col("path").isNotNull()).distinct()
        .groupBy("path").agg(F.count(F.lit(1)).alias("payload_count"))
    )
