import math
from fractions import Fraction

import numpy as np
import pytest

from genrelens.llm import whitening


def vectors():
    rng = np.random.default_rng(13)
    out = (rng.standard_normal((60, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    out += [out[3]] * 40 + [out[5][:12]]
    return out + [None, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19]


def by_hand(rows, by_copies):
    """Whole numbers and plain loops for the exact columns, one dense matrix for the rest."""
    steps = {i: tuple(math.floor(64 * c) + 1_000_000 for c in [*v, *[0.0] * (20 - len(v))]) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    fit = list(steps.values()) if by_copies else sorted(set(steps.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    x = np.array([[float(c - Fraction(s, n)) for c, s in zip(v, sums)] for v in fit])
    variance, axes = np.linalg.eigh(x.T @ x / n)
    out = {}
    for i, v in steps.items():
        deviation = sum((n * c - s) ** 2 for c, s in zip(v, sums))
        white = np.array([float(c - Fraction(s, n)) for c, s in zip(v, sums)]) @ axes / np.sqrt(variance)
        out[i] = (n, deviation, white[::-1][:16], variance[::-1][:16] / variance.sum())
    return out


@pytest.mark.parametrize("by_copies", [False, True])
def test_rows_equal_those_of_one_dense_matrix(spark, by_copies):
    rows = list(enumerate(vectors()))
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id bigint, embedding array<float>, id int, digest string").repartition(3)
    got = whitening.whiten(table, by_copies=by_copies).collect()
    want = by_hand(rows, by_copies)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, k) for i in sorted(want) for k in range(1, 17)]
    sign = np.zeros(17)
    for r in got:
        n, deviation, white, explained = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(r.explained - explained[r.component - 1]) < 1e-9
        side = np.sign(r.whitened * white[r.component - 1])
        sign[r.component] = sign[r.component] or side
        assert side == sign[r.component] and abs(abs(r.whitened) - abs(white[r.component - 1])) < 1e-6


def test_nothing_to_whiten(spark):
    schema = "vec_id bigint, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        out = whitening.whiten(spark.createDataFrame(rows, schema))
        assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and out.collect() == []


def test_distances_beyond_64_bits(spark):
    rows = [(1, [1e15, 0.0]), (2, [-1e15, 0.5]), (3, [0.0, 1.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: r.deviation for r in got} == {1: None, 2: None, 3: (3 * 64 - 96) ** 2}
