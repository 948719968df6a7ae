"""Near-duplicate documents and repeated lines against brute force, on text made up for the tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from tierload.llm.near_duplicates import near_duplicates, probability_jaccard, registers, similarity, without_near_duplicates

DOC = "doc_id long, text string, copy string, row string"


def edit_distance(a: str, b: str) -> int:
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def edited(text: str, edits: int, rng: random.Random, letters: str) -> str:
    out = list(text)
    for _ in range(edits):
        i = rng.randrange(len(out) + 1)
        out[i:i + rng.randrange(2)] = rng.choice([[], [rng.choice(letters)]])
    return "".join(out)


def roots(n: int, links) -> list[int]:
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 1 << 44, 400).astype(np.uint64)
    weight = rng.integers(1, 5, (2, 400))
    parts = [np.arange(0, 320), np.arange(60, 400)]
    text = np.repeat([0, 1], [320, 340])
    kept = registers(text, np.concatenate([ids[p] for p in parts]), np.concatenate([weight[i][p] for i, p in enumerate(parts)]), 2)
    x, y = (dict(zip(ids[p].tolist(), weight[i][p].tolist())) for i, p in enumerate(parts))
    plain = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x.keys() | y.keys()) for d in x.keys() & y.keys())
    order = [np.argsort(ids[p]) for p in parts]
    exact = probability_jaccard(*[z for i, p in enumerate(parts) for z in (ids[p][order[i]], weight[i][p][order[i]].astype(float))])
    assert exact == pytest.approx(plain)
    assert abs((kept[0] == kept[1]).mean() - exact) < 0.1


def test_document_classes_equal_brute_force(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    docs = []
    for _ in range(20):
        base = rng.choices(words, k=rng.randrange(5, 150))
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    links = [(a, b) for a in range(len(docs)) for b in range(a) if similarity(docs[a], docs[b]) >= 0.8]
    got = near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(roots(len(docs), links)))
    assert [r["doc_id"] for r in got if r["kept"]] == [r["doc_id"] for r in got if r["class_id"] == r["doc_id"]]


def test_similarity_of_single_shingles_is_jaccard():
    shingle = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    a, b = re.findall(r"\w+", "one two three four five six seven eight"), re.findall(r"\w+", "two three four five six seven eight nine")
    assert similarity(" ".join(a), " ".join(b)) == pytest.approx(len(shingle(a) & shingle(b)) / len(shingle(a) | shingle(b)))


def test_documents_of_odd_rows(spark):
    rows = [(1, None, "a", "x"), (2, None, "b", None), (3, "", "c", "x"), (4, "!?", None, "x"), (5, "Two words", "e", "x"), (6, "two, words!", "f", "x"),
            (6, "two, words!", "f", "x"), (None, "two words", "g", "x"), (7, "word " * 60_000, "h", "x")]
    df = spark.createDataFrame(rows, DOC)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 7]
    assert without_near_duplicates(df.limit(0)).count() == 0
