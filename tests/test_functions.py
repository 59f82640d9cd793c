import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrelens.functions.similarity import normal_cdf, weighted_jaccard, with_gaussian_overlap
from genrelens.functions.stats import hist_bin, histogram_agg
from genrelens.functions.text import entity_from_name, mention_sentiment, normalize_name, review_key


def test_review_key(spark):
    rows = [
        ("hdfs://x/data/reviews/pos/3467_7.txt",),
        ("/d/test_reviews/neg/0007_2.txt",),
        ("/d/reviews/neg/12_8.txt.bak",),
        ("/d/reviews/neg/urls_neg_12.txt",),
        ("/d/reviews/pos/5_x.txt",),
    ]
    out = spark.createDataFrame(rows, "path string").select(review_key("path").alias("k")).select("k.*").collect()
    assert out[0].review_id == 3468 and out[0].collection == "reviews" and out[0].orientation == "pos"
    assert out[0].rating == 7
    assert out[1].review_id == 8 and out[1].rating == 2
    assert out[2].review_id is None and out[2].rating is None
    assert out[3].review_id is None
    assert out[4].review_id == 6 and out[4].rating is None


def test_normalize(spark):
    df = spark.createDataFrame([("Sci-Fi",), ("Café 9",), ("1984",), ("  Movie ",), ("MOVIE",)], "name string")
    out = df.select(normalize_name("name").alias("n"), entity_from_name("name").alias("e")).collect()
    assert [r.e for r in out] == ["scifi", "caf", "", "movie", "movie"]
    assert out[3].n == "  movie "


def test_mention_sentiment(spark):
    df = spark.createDataFrame([(-0.5, 3.0), (None, 3.0), (float("nan"), 2.0), (0.5, None)], "s double, m double")
    out = [r[0] for r in df.select(mention_sentiment("s", "m")).collect()]
    assert out == [-1.5, 0.0, 0.0, 0.0]


def test_histogram_bins(spark):
    vals = [-5.1, -5.0, 0.0, 0.5, 4.99, 5.0, 5.1]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    hist = df.agg(histogram_agg("x").alias("h")).first().h
    expected = [0] * 20
    expected[0] = expected[10] = expected[11] = 1
    expected[19] = 2
    assert hist == expected
    assert spark.createDataFrame([(-1e-17,)], "x double").select(hist_bin("x")).first()[0] == 9


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(-110, 110, 500) / 20.0
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = df.agg(histogram_agg("x")).first()[0]
    inside = vals[(vals >= -5) & (vals <= 5)]
    idx = np.minimum(np.floor(inside * 2) + 10, 19).astype(int)
    assert got == np.bincount(idx, minlength=20).tolist()


def _overlap(spark, cases):
    df = spark.createDataFrame([tuple(float(v) for v in c) for c in cases], "m1 double, m2 double, s1 double, s2 double")
    return [r.similarity for r in with_gaussian_overlap(df, "m1", "s1", "m2", "s2").collect()]


def test_gaussian_overlap_literal_cases(spark):
    got = _overlap(spark, [(1, 2, 1, 1), (0, 0, 1, 2), (0, 1, 1, 2), (0.5, -0.5, 0.3, 0.8), (2, -1, 0, 1), (0, 0, 1, 1)])
    for g, e in zip(got, [0.617075, 0.677325, 0.609934, 0.303998, -2.0]):
        assert g == pytest.approx(e, abs=1e-6)
    assert got[5] == pytest.approx(1.0, abs=1e-12)


def _numeric_overlap(m1, m2, s1, s2):
    x = np.linspace(-10, 10, 400001)
    f1 = np.exp(-((x - m1) ** 2) / (2 * s1 * s1)) / (s1 * math.sqrt(2 * math.pi))
    f2 = np.exp(-((x - m2) ** 2) / (2 * s2 * s2)) / (s2 * math.sqrt(2 * math.pi))
    return float(np.trapezoid(np.minimum(f1, f2), x))


def test_gaussian_overlap_against_integration_and_symmetry(spark):
    rng = np.random.default_rng(7)
    cases = [(float(a), float(b), float(c), float(d)) for a, b, c, d in
             zip(rng.uniform(-6, 6, 25), rng.uniform(-6, 6, 25), rng.uniform(0.2, 4, 25), rng.uniform(0.2, 4, 25))]
    cases += [(9.5, -9.5, 3.0, 0.5), (0.3, 0.3, 1.0, 1.0000001), (1.0, 1.0, 2.0, 2.0)]
    got = _overlap(spark, cases)
    swapped = _overlap(spark, [(b, a, d, c) for a, b, c, d in cases])
    for (m1, m2, s1, s2), g, h in zip(cases, got, swapped):
        assert g == pytest.approx(_numeric_overlap(m1, m2, s1, s2), abs=1e-6)
        assert g == pytest.approx(h, abs=1e-12)


def test_normal_cdf_against_erf(spark):
    zs = [-40.0, -8.0, -3.3, -1.0, -1e-9, 0.0, 0.5, 2.0, 7.5, 12.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf("z")).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), abs=1e-14)


def test_weighted_jaccard(spark):
    df = spark.createDataFrame(
        [([1, 2, 3, 4, 5, 6], [1, 2, 3, 2, 2, 5, 6]), ([0, 0], [0, 0]), ([], [])],
        "a array<bigint>, b array<bigint>",
    )
    out = [r[0] for r in df.select(weighted_jaccard("a", "b")).collect()]
    assert out[0] == pytest.approx(16 / 22)
    assert out[1] == 1.0 and out[2] == 1.0
    sym = [r[0] for r in df.select(weighted_jaccard("b", "a")).collect()]
    assert sym == out


def test_the_jvm_compiles_the_code_that_scores_matches(spark, capsys):
    stats = spark.range(9).selectExpr("rand(1) m1", "rand(2) s1", "rand(3) m2", "rand(4) s2", "array(id, 1L) a", "array(2L, id) b")
    with_gaussian_overlap(stats, "m1", "s1", "m2", "s2").withColumn("j", weighted_jaccard("a", "b")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # methods of more than 8,000 bytes are interpreted
    assert sizes and max(sizes) <= 8000
