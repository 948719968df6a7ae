"""Partner-file jobs against a plain-Python reading of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tierload.plans import jobs

TARGETS = ["ptnr_id", "sku", "snapshot_dt", "on_hand_qty", "unit_cost", "crncy", "warehouse"]
ALIASES = {"_ns_unit_cost_usd": "unit_cost"}


def split(line: str) -> list[str]:
    """Split on commas outside double quotes; wrapped fields lose the quotes and \\" becomes "."""
    fields, i, n = [], 0, len(line)
    while True:
        end = None
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == "\\" and j + 1 < n:
                    buf.append('"' if line[j + 1] == '"' else line[j:j + 2])
                    j += 2
                    continue
                if line[j] == '"':
                    break
                buf.append(line[j])
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                end = j + 1
        if end is None:
            k = line.find(",", i)
            end = n if k < 0 else k
            fields.append(line[i:end])
        if end >= n:
            return fields
        i = end + 1
        if i == n:
            fields.append("")
            return fields


def norm(name: str) -> str:
    return name.strip(" ").translate(str.maketrans({"@": "_", ":": "_", "-": "_", " ": "_", "(": None, ")": None}))


def canon(name: str) -> str:
    low = norm(name).lower()
    return ALIASES.get(low, low)


def positions(header: str, targets) -> dict[str, int | None]:
    names = [canon(f) for f in split(header)]
    out = {}
    for t in targets:
        hits = [i for i, c in enumerate(names) if c == t]
        out[t] = hits[-1] if hits else None
    return out


def blank(line: str) -> bool:
    return line.strip(" ") == ""


def feed(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/partner_feed_lines.parquet").collect()
    headers = {r.file_name: r.line for r in rows if r.line_no == 1}
    return rows, headers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_record(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows, _ = feed(spark, d)
    want = Counter((r.file_name, r.line_no, tuple(split(r.line))) for r in rows if not blank(r.line))
    got = Counter((r.file_name, r.line_no, tuple(r.fields)) for r in jobs.split_record(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_align_and_drift(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows, headers = feed(spark, d)
    drift_cols = TARGETS + ["comments"]
    want_align, want_drift = Counter(), Counter()
    for r in rows:
        h = headers.get(r.file_name)
        if h is None or blank(r.line) or r.line == h:
            continue
        f = split(r.line)
        pa, pd = positions(h, TARGETS), positions(h, drift_cols)
        want_align[(r.file_name, r.line_no, *[
            f[pa[t]].strip(" ") if pa[t] is not None and pa[t] < len(f) else "" for t in TARGETS])] += 1
        want_drift[(r.file_name, r.line_no, *[
            f[pd[t]] if pd[t] is not None and pd[t] < len(f) else None for t in drift_cols])] += 1
    assert Counter(tuple(r) for r in jobs.align_to_schema(spark, d).collect()) == want_align
    assert Counter(tuple(r) for r in jobs.drift_projection(spark, d).collect()) == want_drift


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift_report(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows, headers = feed(spark, d)
    stats = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        h = headers.get(r.file_name)
        s = stats[r.file_name]
        if blank(r.line):
            s[1] += 1
            continue
        if h is None:
            continue
        if r.line == h:
            s[2] += r.line_no != 1
            continue
        s[0] += 1
        n, hn = len(split(r.line)), len(split(h))
        s[3] += n < hn
        s[4] += n > hn
    want = {}
    for name, s in stats.items():
        h = headers.get(name)
        names = [norm(x) for x in split(h)] if h is not None else None
        missing = [t for t in TARGETS if t not in [canon(x) for x in split(h)]] if h is not None else None
        extra = [x for x in names if canon(x) not in TARGETS] if h is not None else None
        want[name] = (h, missing, extra, *s)
    got = {r.file_name: tuple(r)[1:] for r in jobs.schema_drift_report(spark, d).collect()}
    assert got == want
