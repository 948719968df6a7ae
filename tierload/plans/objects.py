"""Descriptions of the objects that the layered load can take.

A load has no code of its own per object: it reads the columns, their types,
where each one comes from in a document, and the rules, from a `LoadObject`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import types as T

from tierload.functions.values import parse_as
from tierload.operators.documents import ORDER_LAYOUT, ORDER_PATH_TO_STAGING, Layout
from tierload.operators.quality import (
    ORDER_DATE_PATTERN, ORDER_RULES, Rule, boolean_text, date_text, int_text, long_text, money_number_text, required,
)

_S = T.StringType()


@dataclass(frozen=True)
class LoadObject:
    """One object: its typed business columns, where they stand in its documents, and its rules.

    `layout` gives the columns that are read from a document, `mapping` renames
    them where the object calls them otherwise. `patterns` tells how dates and
    times are written, by column; dates without one are written yyyyMMdd. The
    first column names the record; a payload that is no document is reported under it.
    """

    name: str
    topic: str
    schema: T.StructType
    mapping: Mapping[str, str]
    rules: Sequence[Rule]
    layout: Layout = ORDER_LAYOUT
    patterns: Mapping[str, str] = field(default_factory=dict)

    def typed(self) -> list[Column]:
        """The business columns from staged text; text that is no such value gives NULL."""
        pattern = lambda f: self.patterns.get(f.name, ORDER_DATE_PATTERN if isinstance(f.dataType, T.DateType) else None)
        return [parse_as(f.name, f.dataType, pattern(f)).alias(f.name) for f in self.schema.fields]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def staged(self) -> list[str]:
        """Columns needed before typing: the object's own and those that only a rule reads."""
        return list(dict.fromkeys([*self.columns, *[r.column for r in self.rules]]))


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in types.items()])


ORDERS = LoadObject(
    "ord_orders", "ord-orders",
    _schema(ord_id=_S, ln_nr=T.IntegerType(), ord_typ=_S, ord_sts=_S, crt_dt=T.DateType(), crncy=_S,
            net_amt=T.DecimalType(18, 2), sku=_S, qty=T.IntegerType(), unit_prc=T.DoubleType(),
            ship_flg=T.BooleanType(), sold_to_id=_S, ptnr_id=_S, src_sys=_S),
    ORDER_PATH_TO_STAGING, ORDER_RULES,
)
SHIPMENTS = LoadObject(
    "ord_shipments", "ord-shipments",
    _schema(ord_id=_S, ln_nr=T.IntegerType(), sku=_S, qty=T.IntegerType(), ship_flg=T.BooleanType(), ctry=_S),
    {**ORDER_PATH_TO_STAGING, "sold_to_ctry": "ctry"},
    [Rule("required", "ord_id", required), Rule("required", "sku", required), Rule("int", "ln_nr", int_text),
     Rule("int", "qty", int_text), Rule("boolean", "ship_flg", boolean_text)],
)
RETURNS = LoadObject(
    "ord_returns", "ord-returns",
    _schema(ord_id=_S, crt_dt=T.DateType(), net_amt=T.DecimalType(18, 2), sold_to_id=_S, sku=_S, qty=T.IntegerType()),
    ORDER_PATH_TO_STAGING,
    [Rule("required", "ord_id", required), Rule("required", "sold_to_id", required),
     Rule("date", "crt_dt", date_text(ORDER_DATE_PATTERN)), Rule("double", "net_amt", money_number_text),
     Rule("int", "qty", int_text)],
)
INVOICES = LoadObject(
    "invoices", "invoices",
    _schema(invoice_id=_S, pos=T.IntegerType(), msg=T.LongType(), code=_S, net=T.DecimalType(18, 2), unit=_S,
            issued=T.DateType(), posted=T.TimestampType()),
    {},
    [Rule("required", "invoice_id", required), Rule("required", "code", required), Rule("required", "unit", required),
     Rule("int", "pos", int_text), Rule("long", "msg", long_text)],
    Layout({"invoice_id": "invoice/id", **{c: f"billing/charges/{p}" for c, p in {
        "pos": "pos", "msg": "msg", "code": "product/code", "net": "money/net", "unit": "money/unit", "issued": "issued", "posted": "posted"}.items()}},
           rows="billing/charges"),
    {"issued": "dd.MM.yyyy", "posted": "yyyyMMddHHmmss"},
)


def text_object(name: str, topic: str, layout: Layout) -> LoadObject:
    """An object that takes every column of a layout, such as one read off its documents, as text and without rules."""
    return LoadObject(name, topic, _schema(**dict.fromkeys(layout.fields, _S)), {}, [], layout)
