import numpy as np

from genrelens.llm import near_vectors


def vectors():
    rng = np.random.default_rng(5)
    out = []
    for copies, noise in ((1, 0), (2, 0.02), (60, 0.03), (5, 0.05)) * 6:
        base = rng.standard_normal(24)
        out += [(base + noise * rng.standard_normal(24)).astype(np.float32).tolist() for _ in range(copies)]
    out += [out[3]] * 20 + [[4 * x for x in out[3]]]
    out += [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.0]]
    return out


def by_hand(rows):
    unit = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            unit[i] = np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))
    near = {i: [j for j in unit if i in unit and j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9] for i, _ in rows}
    low = {i: i for i, _ in rows}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in low}
    return {i: (len(near[i]), low[i]) for i in low}


def check(spark, rows):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, id int").repartition(3)
    got = near_vectors.near_vectors(table).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == by_hand(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_links_match_all_pairs_at_any_block_size(spark, monkeypatch):
    rows = list(enumerate(vectors()))
    check(spark, rows)
    monkeypatch.setattr(near_vectors, "PART", 13)
    check(spark, rows)


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, factors = near_vectors.encode(x)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    error = signs @ (x @ near_vectors.rotation(64)).T / (16 * factors[:, None]) - x @ x.T
    assert abs(error.mean()) < 0.005
    assert (np.abs(error) < near_vectors.SPREAD * np.sqrt((1 - factors**2) / 255)[:, None] / factors[:, None]).all()


def test_no_rows(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_pairs_at_the_limit_are_found(spark):
    """Vectors that have one partner only, barely within the limit, meet no one who could connect them otherwise."""
    rng = np.random.default_rng(8)
    a, b = (rng.standard_normal((4000, 64)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    rows = np.concatenate([a, 0.9001 * a + (1 - 0.9001 ** 2) ** 0.5 * b])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    got = near_vectors.near_vectors(table).where("vec_id >= 4000")
    assert got.where("n_links = 1 and component_id = vec_id - 4000").count() >= 3980
