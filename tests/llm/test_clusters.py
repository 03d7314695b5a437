"""K-means through cells against plain numpy, on made-up vectors."""

import hashlib
from fractions import Fraction
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from aeolus.llm import clusters


def vectors(n: int = 700, length: int = 8) -> list:
    random = np.random.default_rng(5)
    middles = random.normal(0, 0.4, (5, length))
    rows = [(i, (middles[i % 5] + random.normal(0, 0.15, length)).tolist()) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(200)]  # one vector that many rows share
    odd = [None, [], [0.1] * (length - 1), [None] + [0.1] * (length - 1), [nan] * length, [inf] + [0.0] * (length - 1), [0.0] * length, [1e30] * length]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + rows[:2] + [(None, rows[0][1])]


def brute_force(rows: list, k: int, rounds: int, length: int) -> list:
    kept = [(i, [floor(Fraction(x) * 64) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and isfinite(x) and abs(x) < 1e6 for x in v)]
    order = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(centroids)), key=lambda j: (away(v, centroids[j]), j))
    for _ in range(rounds):
        own = [near(v) for _, v in kept]
        for j in set(own):
            members = [v for (_, v), c in zip(kept, own) if c == j]
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, near(v), away(v, centroids[near(v)])) for i, v in kept]
    total = lambda j=None: sum(d for _, c, d in found if j in (None, c))
    return [(i, c, d, total(c), total(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found]


@pytest.mark.parametrize("k", [7, 2000])
def test_clusters_equal_brute_force(spark, k):
    rows = vectors() if k < 100 else vectors(20)[:30]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    got = clusters.clustered(table, k=k, rounds=3, length=8)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(rows, k, 3, 8), key=str)


def test_cells_settle_most_vectors_and_never_wrongly():
    random = np.random.default_rng(2)
    points, centroids = random.normal(0, 9, (3000, 64)).astype(int), random.normal(0, 9, (16, 64)).astype(int)
    for bits, share in ((6, 0.9), (3, 0)):
        cells = clusters.Cells.of(points[:500], points.min(axis=0), points.max(axis=0), bits)
        near, far = cells.intervals(cells.unpack(cells.pack(points)), centroids)
        true = clusters.distances(points, centroids)
        assert (near <= true).all() and (true <= far).all()
        found = clusters.assign_from_cells(near, far)
        assert (found >= 0).mean() >= share
        assert (found == true.argmin(axis=1))[found >= 0].all()


def test_empty_table(spark):
    assert clusters.clustered(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
