import random

import pytest

from genrelens.operators.folds import fold_average


def _fold(xs):
    acc = xs[0]
    for x in xs[1:]:
        acc = (acc + x) / 2
    return acc


def test_fold_literal_cases(spark):
    rows = [("a", 0, 1.0), ("b", 1, 2.0), ("c", 2, 3.0), ("a", 3, 4.0), ("c", 4, 6.0),
            ("z", 0, 1.0), ("z", 1, 2.0), ("z", 2, 6.0)]
    df = spark.createDataFrame(rows, "k string, pos int, sentiment double")
    got = {r.k: r.fold for r in fold_average(df, ["k"], ["pos"]).collect()}
    assert got == {"a": 2.5, "b": 2.0, "c": 4.5, "z": 3.75}


def test_fold_matches_sequential_fold(spark):
    rng = random.Random(11)
    rows = []
    expected = {}
    for g in range(40):
        n = rng.choice([1, 2, 3, 10, 50, 1500])
        xs = [rng.uniform(-6, 6) for _ in range(n)]
        order = list(range(n))
        rng.shuffle(order)
        rows += [(g, order[i], xs[i]) for i in range(n)]
        seq = [x for _, x in sorted(zip(order, xs))]
        expected[g] = _fold(seq)
    df = spark.createDataFrame(rows, "g int, pos int, sentiment double").repartition(7)
    got = {r.g: r.fold for r in fold_average(df, ["g"], ["pos"]).collect()}
    for g, e in expected.items():
        assert got[g] == pytest.approx(e, rel=1e-12, abs=1e-12)
