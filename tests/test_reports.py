"""Reports on rows made up for the test, small enough to work out by hand."""

import pytest

from genrelens.operators.classify import NaiveBayesModel
from genrelens.operators.joins import join_split
from genrelens.plans import labelling, reports, texts


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_sorted_statistics_run_backwards_by_bytes(spark):
    stats = [("c", "o", g, e, 1.0, None, 1, [0], True) for g, e in (("Drama", ""), ("Drama", "b"), ("Action", "z"), ("drama", "a"), ("Drama", "B"))]
    stats.append(("c", "o", "Drama", "weak", 0.1, 0.5, 2, [0], False))
    df = spark.createDataFrame(stats, "collection string, orientation string, genre string, entity string, avg_sent double, "
                                      "std_sent double, num_sents bigint, sent_hist array<bigint>, strong boolean")
    got = reports.sorted_statistics(df).orderBy("position").collect()
    assert [(r.position, r.genre, r.entity) for r in got] == [
        (1, "drama", "a"), (2, "Drama", "b"), (3, "Drama", "B"), (4, "Drama", ""), (5, "Action", "z")]
    assert all(r.std_sent == 0 for r in got)


def test_genres_rank_by_weighted_similarity(spark):
    matches = [(1, "A", 1.0, 2.0), (1, "A", 0.0, 2.0), (1, "A", 0.9, 0.0), (1, "B", 0.5, 1.0), (1, "C", 0.9, 0.0), (2, "A", -0.5, 3.0)]
    df = spark.createDataFrame([(q, "c", "o", g, s, w) for q, g, s, w in matches],
                               "query_id bigint, collection string, orientation string, genre string, similarity double, tfidf double")
    assert rows(reports.genre_ranks(df), "query_id", "rank") == [
        (1, "c", "o", 1, "A", 0.5, 3), (1, "c", "o", 2, "B", 0.5, 1), (2, "c", "o", 1, "A", -0.5, 1)]


def test_films_stand_beside_their_genres(spark):
    facts = spark.createDataFrame([("c", "o", i, g, "plot", s) for i, g, s in (
        (1, "A", 1.0), (1, "A", 0.0), (2, "A", -1.0), (3, "A", 2.0), (2, "B", 0.25))],
        "collection string, orientation string, review_id bigint, genre string, entity string, sentiment double")
    labels = spark.createDataFrame([("c", "o", 1, "007"), ("c", "o", 2, "008"), ("c", "o", 3, None)],
                                   "collection string, orientation string, review_id bigint, film_id string")
    assert rows(reports.films_against_genres(facts, labels), "film_id", "genre") == [
        ("007", "A", "plot", 0.5, 2, 0.5, 4, 0.0), ("008", "A", "plot", -1.0, 1, 0.5, 4, -1.5), ("008", "B", "plot", 0.25, 1, 0.25, 1, 0.0)]


def test_single_reviews_with_several_genres(spark):
    truth = spark.createDataFrame([("pos", 1, "A"), ("pos", 1, "B"), ("pos", 2, "A"), ("pos", 3, "C")], "orientation string, review_id bigint, genre string")
    guess = spark.createDataFrame([("pos", 1, "B"), ("pos", 2, "D"), ("pos", 3, "B")], "orientation string, review_id bigint, genre string")
    got = {r.genre: tuple(r)[2:] for r in reports.single_review_scores(truth, guess).collect()}
    assert got == {None: (3, 3, 1, 1 / 3, 1 / 3), "A": (2, 0, 0, None, 0.0), "B": (1, 2, 1, 0.5, 1.0), "C": (1, 0, 0, None, 0.0),
                   "D": (0, 1, 0, 0.0, None)}


def test_analyses_are_compared_pair_by_pair(spark):
    key = "collection string, orientation string, review_id bigint"
    reviews = spark.createDataFrame([("c", "o", 1), ("c", "o", 2), ("c", "p", 3)], key)
    mention = f"{key}, entity string, sentiment double"
    logged = spark.createDataFrame([("c", "o", 1, "a", 1.0), ("c", "o", 1, "a", 0.0), ("c", "o", 1, "b", -1.0), ("c", "o", 2, "a", 0.0)], mention)
    other = spark.createDataFrame([("c", "o", 1, "a", 2.0), ("c", "o", 1, "b", 1.0), ("c", "o", 2, "a", 1e-9), ("c", "o", 2, "z", 1.0)], mention)
    got = rows(texts.compare_analyses(reviews, logged, other), "orientation")
    # means (0.5, 2), (-1, 1), (0, 0)
    assert got[0][:7] == ("c", "o", 2, 3, 4, 3, 2) and got[0][7] == pytest.approx(0.3273268, abs=1e-6)
    assert got[1] == ("c", "p", 1, 0, 0, 0, 0, None)


def test_frequent_keys_are_dealt_to_several_tasks(spark):
    large = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', concat('k', id % 7)) AS k")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("none", 4)], "k string, v int")
    joined = join_split(large, small, "k", ["id"], rows_per_part=100)
    want = sorted(map(tuple, large.join(small, "k").select("id", "k", "v").collect()))
    assert sorted(map(tuple, joined.select("id", "k", "v").collect())) == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tasks = join_split(large, small, "k", ["id"], rows_per_part=100).where("k = 'hot'").selectExpr("spark_partition_id() AS p").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > 2


def test_profiles_tell_the_orientation_of_reviews(spark):
    # made-up reviews: 1 resembles the positive profile, 2 both alike, 3 meets one profile only, 4 none
    review = "struct<orientation:string,review_id:bigint>"
    felt = [("pos", 1, "plot", 1.0), ("neg", 2, "plot", 0.0), ("neg", 3, "cast", 1.0), ("neg", 4, "music", 1.0)]
    stats = spark.createDataFrame([((o, i), e, s, 0.0, [0]) for o, i, e, s in felt],
                                  f"query_id {review}, entity string, avg_sent double, std_match double, tst_hist array<bigint>")
    truth = spark.createDataFrame([(o, i, "A") for o, i, _, _ in felt] + [("pos", 1, "B")], "orientation string, review_id bigint, genre string")
    profile = spark.createDataFrame(
        [("reviews", o, g, e, w, s, 0.0, [0]) for o, g, e, w, s in (
            ("pos", "A", "plot", 1.0, 1.0), ("neg", "A", "plot", 2.0, -1.0), ("pos", "A", "cast", 1.0, 1.0),
            ("pos", "B", "plot", 1.0, -1.0), ("neg", "B", "plot", 1.0, 1.0), ("neg", "A", "music", 0.0, 1.0), ("pos", "A", "music", 0.0, 1.0))],
        "collection string, orientation string, genre string, entity string, tfidf double, avg_sent double, std_sent double, sent_hist array<bigint>")
    got = rows(reports.told_orientations(truth, stats, profile), "method", "orientation", "genre")
    assert got == [("gaussian", "neg", "A", 3, 3, 0, None), ("gaussian", "pos", "A", 1, 0, 1, 1.0), ("gaussian", "pos", "B", 1, 0, 0, 0.0),
                   ("histogram", "neg", "A", 3, 3, 0, None), ("histogram", "pos", "A", 1, 1, 0, None), ("histogram", "pos", "B", 1, 1, 0, None)]


def test_contributions_order_the_entities_of_a_choice(spark):
    ranks = spark.createDataFrame([(1, 1, "A"), (1, 2, "B"), (2, 1, "A")], "query_id bigint, rank int, genre string")
    stats = spark.createDataFrame([(q, e, 0.5, strong) for q, e, strong in (
        (1, "plot", True), (1, "", True), (1, "cast", True), (1, "weak", False), (1, "unknown", True), (2, "plot", True))],
        "query_id bigint, entity string, avg_sent double, strong boolean")
    theta = spark.createDataFrame([("A", "plot", 2.0, -1.0), ("B", "plot", 2.0, -1.5), ("C", "plot", 2.0, 9.0), ("A", "", 0.0, -3.0), ("B", "", 0.0, -1.0),
                                   ("A", "cast", 1.0, -2.0), ("B", "cast", 1.0, -1.0), ("A", "weak", 1.0, -2.0), ("B", "weak", 1.0, -1.0)],
                                  "genre string, entity string, idf double, theta double")
    assert rows(reports.choice_contributions(ranks, stats, theta), "query_id", "position") == [
        (1, 1, "plot", "A", "B", 0.5, 1.0), (1, 2, "", "A", "B", 0.5, 0.0), (1, 3, "cast", "A", "B", 0.5, -1.0)]


def test_missing_genres_come_from_the_film_or_the_classifier(spark):
    key = "collection string, orientation string, review_id bigint"
    reviews = spark.createDataFrame([("c", "o", i) for i in (1, 2, 3, 4, 4)], key)
    lines = [("c", "o", 1, 1, "007", ["Drama"]), ("c", "o", 2, 2, "007", ["NA"]), ("c", "o", 3, 3, "7", ["NA"]),
             (None, None, None, 4, "007", ["Action", "Drama"]), (None, None, None, 5, None, ["War"])]
    decoded = spark.createDataFrame([(c, o, i, n, "", f, g) for c, o, i, n, f, g in lines],
                                    "collection string, orientation string, review_index bigint, line_no bigint, payload string, film_id string, genres array<string>")
    guesses = spark.createDataFrame([("c", "o", 2, "War"), ("c", "o", 4, "War")], f"{key}, genre string")
    lacking = labelling.reviews_without_genres(reviews, decoded)
    assert rows(labelling.filled_genres(lacking, guesses), "review_id") == [
        ("c", "o", 2, "007", "film", ["Action", "Drama"]), ("c", "o", 3, "7", "none", []), ("c", "o", 4, None, "classifier", ["War"])]


def test_the_na_genre_is_never_guessed(spark):
    stats = spark.createDataFrame([(1, "plot", True), (2, "plot", False), (3, "unknown", True)], "query_id bigint, entity string, strong boolean")
    theta = spark.createDataFrame([("NA", "plot", -1.0), ("A", "plot", -3.0), ("B", "plot", -2.0)], "genre string, entity string, theta double")
    vocabulary = spark.createDataFrame([("plot", 0, 1.0)], "entity string, vocab_index int, idf double")
    model = NaiveBayesModel(vocabulary, theta, ["A", "B", "NA"], 3, 1)
    assert rows(labelling.likeliest_genres(stats, model), "query_id") == [(1, "B")]
