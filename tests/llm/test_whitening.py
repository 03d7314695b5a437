"""Whitening against exact fractions and numpy, on made-up vectors."""

from fractions import Fraction
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from aeolus.llm import whitening


def vectors() -> list:
    random = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(0, 0.1, (400, 6)) * [5, 4, 3, 2, 1, 0.5] + 0.3)]
    rows += [(500 + i, rows[7][1]) for i in range(150)]  # one vector that many rows share
    odd = [None, [], [0.1] * 5, [None] + [0.1] * 5, [nan] * 6, [inf] + [0.0] * 5, [0.0] * 6]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + rows[:2] + [(None, rows[0][1])]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_brute_force(spark, count_copies):
    rows = [(i, [floor(Fraction(c) * 1024) + 100_000 for c in v]) for i, v in vectors() if v and len(v) == 6 and all(c is not None and isfinite(c) for c in v)]
    fitted = [v for _, v in rows] if count_copies else [list(v) for v in {tuple(v) for _, v in rows}]
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    spread = np.cov(np.array(fitted, dtype=float).T, bias=True)
    values, axes = np.linalg.eigh(spread)
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors()], "vec_id long, embedding array<double>, n int").repartition(4)
    got = whitening.whiten(table, components=4, count_copies=count_copies).toPandas()
    assert len(got) == 4 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for number in range(1, 5):
        axis, value = axes[:, -number], values[-number]
        part = got[got.component == number]
        assert np.allclose(part.explained, value / np.trace(spread), rtol=1e-9)
        want = [(str(i), sum((n * a - s) ** 2 for a, s in zip(v, sums)), abs((np.array(v) - np.array(sums) / n) @ axis) / value ** 0.5) for i, v in rows]
        found = [(str(None if i != i else int(i)), d, abs(w)) for i, d, w in zip(part.vec_id, part.deviation, part.whitened)]
        want, found = sorted(want), sorted(found)
        assert [w[:2] for w in want] == [f[:2] for f in found]
        assert np.allclose([w[2] for w in want], [f[2] for f in found], atol=1e-8)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    flat = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], schema)
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}
