"""Vector codes and clusters against plain Python versions; all vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tierload.llm import clustering, integers, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, cluster string, vec string"


def vectors(n: int, length: int, seed: int, groups: int = 5) -> list[tuple]:
    """Rows around a few centres, with ties, repeats and rows that must be left out."""
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-1, 1) for _ in range(length)] for _ in range(groups)]
    rows = [(i, [float(np.float32(c + rnd.gauss(0, 0.2))) for c in rnd.choice(centres)], rnd.choice([None, 1, 2])) for i in range(n)]
    rows += [rows[0], (n, rows[1][1], 1), (n + 1, [0.0] * length, 2), (n + 2, [0.0] * length, None)]
    odd = [None, [1.0] * (length - 1) + [None], [math.nan] * length, [math.inf] + [0.0] * (length - 1)]
    return [(*r, "x", "y", "z") for r in rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]]


def whole(rows, length):
    """Kept rows as (vec_id, integers, label)."""
    good = [r for r in rows if r[1] is not None and len(r[1]) == length and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(1024 * x) for x in r[1]], r[2]) for r in good]


def squared(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(x, centers) -> int:
    return min(range(len(centers)), key=lambda i: (squared(x, centers[i]), i))


def means(xs, at, centers):
    out = []
    for i, old in enumerate(centers):
        mine = [x for x, a in zip(xs, at) if a == i]
        out.append([sum(c) // len(mine) for c in zip(*mine)] if mine else old)
    return out


@pytest.mark.parametrize("seed,n", [(1, 150), (2, 5), (3, 400)])
def test_clusters_equal_plain_kmeans(spark, seed, n):
    rows = vectors(n, 6, seed)
    kept = whole(rows, 6)
    xs = [x for _, x, _ in kept]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [x for _, x, _ in order[:8]]
    for _ in range(10):
        centers = means(xs, [nearest(x, centers) for x in xs], centers)
    found, got = clustering.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), components=6)
    assert got.tolist() == centers
    want = sorted((i, nearest(x, centers), squared(x, centers[nearest(x, centers)])) for i, x, _ in kept)
    assert sorted(tuple(r) for r in found.collect()) == want


def test_a_centroid_never_comes_nearer_than_the_limit():
    rnd = np.random.default_rng(5)
    tight = 0
    for _ in range(300):
        sphere, old = rnd.normal(size=(2, 4))
        new = old + rnd.normal(size=4) * rnd.choice([0.05, 0.5, 3])
        radius = rnd.uniform(0, 1.5)
        inside = rnd.normal(size=(400, 4))
        inside = sphere + inside / np.linalg.norm(inside, axis=1, keepdims=True) * radius * rnd.uniform(0, 1, (400, 1)) ** 0.25
        nearer = np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - new, axis=1)
        limit = clustering.approach(sphere, radius, old, new)
        assert nearer.max() <= limit + 1e-9 and limit <= np.linalg.norm(new - old) + 1e-9
        tight += limit < 0.8 * np.linalg.norm(new - old)
    assert tight > 50


@pytest.mark.parametrize("seed,n", [(4, 120), (5, 3), (6, 300)])
def test_codes_equal_plain_quantisation(spark, seed, n):
    rows = vectors(n, 8, seed)
    kept = whole(rows, 8)
    first = sorted(kept, key=lambda r: (r[0], r[1]))[:16]
    cut = lambda x: [x[0:2], x[2:4], x[4:6], x[6:8]]
    books = [[cut(x)[p] for _, x, _ in first] for p in range(4)]
    for _ in range(4):
        books = [means([cut(x)[p] for _, x, _ in kept], [nearest(cut(x)[p], books[p]) for _, x, _ in kept], books[p]) for p in range(4)]
    codes, got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), label="label", entries=16)
    assert got.tolist() == books
    want = []
    for i, x, label in kept:
        at = [nearest(part, book) for part, book in zip(cut(x), books)]
        want.append((i, label or 0, bytes(at), sum(squared(part, book[a]) for part, book, a in zip(cut(x), books, at))))
    assert sorted((r[0], r[1] or 0, bytes(r[2]), r[3]) for r in codes.collect()) == sorted(want)
    assert vector_codes.decode(want[0][2], got).tolist() == [c for a, book in zip(want[0][2], books) for c in book[a]]


def test_large_numbers_stay_exact():
    rnd = random.Random(7)
    for bits in (10, 24, 27):
        x, y = ([[rnd.randint(-(1 << bits), 1 << bits) for _ in range(64)] for _ in range(n)] for n in (20, 9))
        assert integers.products(np.array(x), np.array(y)).tolist() == [[sum(a * b for a, b in zip(p, q)) for q in y] for p in x]
        assert integers.distances(np.array(x), np.array(y)).tolist() == [[squared(p, q) for q in y] for p in x]


def test_vectors_of_odd_length_and_empty_tables(spark):
    some = spark.createDataFrame([(1, [1.0]), (2, []), (None, [1e300, -1e300, 0.0, 2.0, 3.0]), (3, [1.0, 0.0])], "vec_id bigint, embedding array<double>")
    codes, books = vector_codes.compress(some)
    assert codes.count() == 4 and books.shape == (4, 4, 2) and {r["error"] for r in codes.collect()} == {0}
    found, centers = clustering.cluster(some, components=5)
    assert [tuple(r) for r in found.collect()] == [(None, 0, 0)] and centers.max() == integers.LARGEST
    none = some.where("false")
    assert vector_codes.compress(none)[0].count() == 0 and clustering.cluster(none)[0].count() == 0
