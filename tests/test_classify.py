import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrelens.operators import classify as C
from genrelens.operators import profiles as P


def _bags(spark):
    rows = []
    docs = {"Drama": "a a b c c c", "Comedy": "a d d e", "Horror": "f f f a b", "War": "g a"}
    for g, text in docs.items():
        for i, e in enumerate(text.split()):
            rows.append(("reviews", "pos", 1, i, g, e, 1.0))
    facts = spark.createDataFrame(
        rows, "collection string, orientation string, review_id bigint, entity_pos int, genre string, "
              "entity string, sentiment double")
    return P.entity_stats(facts)


def test_theta_matches_mllib(spark):
    st = _bags(spark)
    vocab = P.vocabulary(st)
    model, tfidf = C.fit_naive_bayes(st.select("genre", "entity", "tf"), vocab)
    theta = {(r.genre, r.entity): r.theta for r in model.theta.collect()}
    v = {r.entity: r.vocab_index for r in vocab.collect()}
    size = len(v)
    per_genre = {}
    for r in tfidf.collect():
        per_genre.setdefault(r.genre, {})[v[r.entity]] = r.tfidf
    labels = sorted(per_genre)
    train = spark.createDataFrame(
        [(float(labels.index(g)), Vectors.sparse(size, sorted(d.items()))) for g, d in per_genre.items()],
        T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())]))
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    inv = {i: e for e, i in v.items()}
    for gi, g in enumerate(labels):
        for j in range(size):
            assert theta[(g, inv[j])] == pytest.approx(nb.theta.toArray()[gi][j], abs=1e-12)
    assert nb.pi.toArray()[0] == pytest.approx(-math.log(len(labels)))


def test_weighted_f1_literal_case(spark):
    labels = [f"g{i:02d}" for i in range(29)]
    # each genre has one entity that speaks for it alone
    theta = spark.createDataFrame(
        [(g, i, e, 1.0, 0.0, 0.0 if g == e else -5.0) for i, g in enumerate(labels) for e in labels],
        "genre string, genre_id int, entity string, idf double, weight double, theta double")
    vocabulary = spark.createDataFrame([(e, i, 1.0) for i, e in enumerate(labels)], "entity string, vocab_index int, idf double")
    model = C.NaiveBayesModel(vocabulary, theta, labels, len(labels), len(labels))
    # two wrong predictions on different genres, and one genre that the model does not know
    preds = {labels[0]: labels[1], labels[2]: labels[3]}
    rows = [("train", g, preds.get(g, g), 3) for g in [*labels, "unknown"]]
    got = C.evaluate(spark.createDataFrame(rows, "split string, genre string, entity string, tf bigint"), model).collect()
    value = {r.metric: r.value for r in got}
    assert value == {"weighted_f1": pytest.approx(79 / 87), "accuracy": pytest.approx(27 / 29)}
    assert {(r.split, r["rows"], r.skipped) for r in got} == {("train", 29, 1)}


def test_classify_scores_and_probabilities(spark):
    st = _bags(spark)
    model, _ = C.fit_naive_bayes(st.select("genre", "entity", "tf"), P.vocabulary(st))
    q = spark.createDataFrame(
        [(1, "f", 0.9, True), (1, "zzz", 0.9, True), (1, "a", 0.1, False), (2, "zzz", 0.5, True)],
        "query_id bigint, entity string, avg_sent double, strong boolean")
    analysed = spark.createDataFrame([(1,), (2,), (3,)], "query_id bigint")
    out = C.classify(q, analysed, model).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r.query_id, []).append(r)
    assert by_q[1][0].genre == "Horror"
    for rs in by_q.values():
        assert len(rs) == 4
    # unknown entities only: all genres tie and rank by name
    assert [r.genre for r in sorted(by_q[2], key=lambda r: r.rank)] == ["Comedy", "Drama", "Horror", "War"]
    assert all(r.log_score == pytest.approx(-math.log(4)) for r in by_q[3])
    rel = C.relative_scores(q, analysed, model).collect()
    assert len(rel) == 12


def test_entities_without_weight_are_not_joined(spark, monkeypatch):
    theta = spark.createDataFrame([(g, e, t) for g, t in (("a", -1.0), ("b", -2.0)) for e in ("film", "plot")], "genre string, entity string, theta double")
    joined = []
    join = C.join_split
    monkeypatch.setattr(C, "join_split", lambda large, *rest: joined.append(large.count()) or join(large, *rest))
    features = spark.createDataFrame([(1, "film", 0.0), (1, "plot", 0.5), (2, "film", 0.0)], "query_id int, entity string, x double")
    got = C.NaiveBayesModel(None, theta, ["a", "b"], 2, 2).scores(features, ["query_id"], features).collect()
    assert joined == [1]
    assert {(r.query_id, r.genre): r.log_score for r in got} == {
        (q, g): pytest.approx(-math.log(2) + s) for q, g, s in ((1, "a", -0.5), (1, "b", -1.0), (2, "a", 0), (2, "b", 0))}


def test_keyed_cross_validation_equals_per_fold_fits(spark):
    import random

    rng = random.Random(5)
    genres = ["Action", "Comedy", "Drama", "Horror", "War"]
    rows = []
    for review in range(120):
        g = genres[review % 5]
        for pos in range(rng.randint(3, 12)):
            # entities skewed toward the review's genre, made up for the test
            e = f"{g.lower()}{rng.randint(0, 6)}" if rng.random() < 0.6 else f"common{rng.randint(0, 9)}"
            rows.append(("reviews", "pos", review, pos, g, e, 1.0, review % 3))
    facts = spark.createDataFrame(
        rows, "collection string, orientation string, review_id bigint, entity_pos int, genre string, "
              "entity string, sentiment double, fold int")
    grid = [(1, 1), (2, 1), (1, 2)]
    keyed = {(r.min_tf, r.min_df, r.fold): r.accuracy for r in C.cross_validate_nb(facts, 3, grid).collect()}
    for (min_tf, min_df) in grid:
        for f in range(3):
            st = P.entity_stats(facts.where(F.col("fold") != f)).where(F.col("tf") >= min_tf)
            keep = st.groupBy("entity").count().where(F.col("count") >= min_df).select("entity")
            st = st.join(keep, "entity")
            model, _ = C.fit_naive_bayes(st.select("genre", "entity", "tf"), P.vocabulary(st))
            test = facts.where(F.col("fold") == f).groupBy("genre", "entity").agg(F.count(F.lit(1)).alias("tf")) \
                .withColumn("split", F.lit("x"))
            acc = C.evaluate(test, model).where("metric = 'accuracy'").first().value
            assert keyed[(min_tf, min_df, f)] == pytest.approx(acc)


def test_vectors_are_sparse_and_cover_every_key(spark, scratch):
    entries = spark.createDataFrame([("a", 7, 0.5), ("a", 2, 3.0), ("b", 0, 1.0), ("z", 1, 1.0)], "k string, vocab_index int, x double")
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    got = {r.k: r.features for r in C.to_vectors(entries, keys, 9, f"{scratch}/vectors").collect()}
    assert got == {"a": SparseVector(9, {2: 3.0, 7: 0.5}), "b": SparseVector(9, {0: 1.0}), "c": SparseVector(9, {})}
