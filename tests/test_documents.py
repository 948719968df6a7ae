"""Flattening, quarantine and path inventory of JSON payloads."""

from __future__ import annotations

import json
from collections import Counter

from tierload.operators.documents import flatten_documents, payload_paths, quarantine

OBJECTS = {"buyer": ["name"], "hdr": ["id"]}
ITEMS = ("items", ["sku"])


def frame(spark, docs):
    return spark.createDataFrame([(d, i) for i, d in enumerate(docs)], "payload string, id int")


def test_flatten_small_cases(spark):
    # Made-up payloads for the test, one of them deliberately broken.
    docs = [
        '{"hdr":{"id":"1"},"buyer":{"name":"A"},"items":[{"sku":"x"},{"sku":"y"}]}',
        '{"hdr":{"id":"2"},"items":[]}',
        '{"HDR":{"ID":"3"},"extra":true}',
        '{"hdr":{"id":"4"},"items":[{"sku":"x"},{"sku":"y"}],"tags":["a","b","c"]}',
        '{bad',
        '{"hdr":{"ID":"5","id":null},"items":[{"SKU":"z","sku":null}]}',
        '{"hdr":{"id":6},"items":{"sku":"w"}}',
    ]
    rows = flatten_documents(frame(spark, docs), keep=["id"], objects=OBJECTS, items=ITEMS).collect()
    got = Counter((r.id, r.hdr_id, r.buyer_name, r.items_sku) for r in rows)
    assert got == Counter({
        (0, "1", "A", "x"): 1, (0, "1", "A", "y"): 1,
        (1, "2", None, None): 1,
        (2, "3", None, None): 1,
        (3, "4", None, "x"): 1, (3, "4", None, "y"): 1,
        (5, "5", None, "z"): 1,
        (6, "6", None, None): 1,
    })


def test_values_stay_as_written(spark):
    # Made-up values: numbers that a parser would rewrite, text that holds JSON, and odd characters.
    values = ["1.50", "1e3", "-0.0", "1234567890123456789012", "0.1000", "true", '"5"', '"=x"', r'"a\"b\\\\"', '"12, -3"', '""',
              r'"{\"name\":\"no\"}"', r'"\u00e9\n=1"', "null"]
    docs = [f'{{"hdr": {{"x":[1.0,"y"],"ID" : {v}}},"items":[{{"sku":{v}}}]}}' for v in values]
    rows = flatten_documents(frame(spark, docs), keep=["id"], objects=OBJECTS, items=ITEMS).orderBy("id").collect()
    want = [json.loads(v, parse_float=str, parse_int=str) for v in values]
    want = ["true" if v is True else v for v in want]
    assert [(r.hdr_id, r.items_sku) for r in rows] == [(v, v) for v in want]


def test_text_is_no_object(spark):
    docs = [r'{"hdr":"{\"id\":\"1\"}","items":"[{\"sku\":\"x\"},{\"sku\":\"y\"}]"}', '{"hdr":{"id":{"a=":["=b",1.50,true]}}}']
    rows = flatten_documents(frame(spark, docs), keep=["id"], objects=OBJECTS, items=ITEMS).orderBy("id").collect()
    assert [(r.hdr_id, r.items_sku) for r in rows] == [(None, None), ('{"a=":["=b","1.50",true]}', None)]


def test_flatten_matches_python_on_history(spark, tiny):
    hist = spark.read.parquet(f"{tiny}/msg_history.parquet")
    got = Counter(tuple(r) for r in flatten_documents(hist, keep=["intgtn_fbrc_msg_id"]).collect())

    def pick(obj, name):
        if not isinstance(obj, dict):
            return None
        for k, v in obj.items():
            if k.lower() == name and v is not None:
                return v
        return None

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":")) if not isinstance(v, bool) else ("true" if v else "false")

    def no_dup(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    from tierload.operators.documents import ORDER_ITEMS, ORDER_OBJECTS

    want = Counter()
    for r in hist.select("payload", "intgtn_fbrc_msg_id").collect():
        try:
            doc = json.loads(r.payload, object_pairs_hook=no_dup)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        head = [r.intgtn_fbrc_msg_id]
        for o, fields in ORDER_OBJECTS.items():
            ob = pick(doc, o)
            head += [text(pick(ob, f)) for f in fields]
        items = pick(doc, ORDER_ITEMS[0])
        elems = items if isinstance(items, list) and items else [None]
        for e in elems:
            want[tuple(head + [text(pick(e, f)) for f in ORDER_ITEMS[1]])] += 1
    assert got == want


def test_quarantine_keeps_whole_payload(spark):
    bad = "{" + '"x":"' + "y" * 300
    rows = quarantine(frame(spark, ['{"a":1}', bad, "[1]"]), keep=["id"]).collect()
    assert [(r.id, r.payload == bad, len(r.payload_head)) for r in rows] == [(1, True, 100), (2, False, 3)]


def test_payload_paths(spark):
    docs = ['{"Id":1,"x":{"y":[{"z":null},{"w":[1,[2]]}]},"e":{},"f":[], "@ns:Unit Price-(USD)":"5"}',
            '{"id":2,"items":[{"sku":"a"},{"sku":"b"}]}', '{"id":2,"items":[{"sku":"a"},{"sku":"b"}]}', "{bad"]
    got = dict(payload_paths(frame(spark, docs)).collect())
    assert got == {"id": 2, "x_y_z": 1, "x_y_w": 1, "_ns_unit_price_usd": 1, "items_sku": 1}
