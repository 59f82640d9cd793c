import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from genrelens.operators import profiles as P
from genrelens.operators.ranking import rank_in_groups


def _facts(spark, bags):
    rows = []
    for genre, ents in bags.items():
        for i, e in enumerate(ents):
            rows.append(("reviews", "pos", i, i, genre, e, 1.0))
    return spark.createDataFrame(
        rows, "collection string, orientation string, review_id bigint, entity_pos int, genre string, "
              "entity string, sentiment double")


BAGS = {"A": list("abdd"), "B": list("aaabc"), "C": list("aee")}


def test_idf_literal_case(spark):
    st = P.entity_stats(_facts(spark, BAGS))
    rows = P.genre_tfidf(st, P.vocabulary(st)).collect()
    idf = {r.entity: r.idf for r in rows}
    assert idf["a"] == pytest.approx(0.0)
    assert idf["b"] == pytest.approx(0.287682, abs=1e-6)
    for e in "cde":
        assert idf[e] == pytest.approx(0.693147, abs=1e-6)


def test_min_tf_literal_case(spark):
    st = P.entity_stats(_facts(spark, BAGS))
    rows = P.genre_tfidf_min_tf(st, P.vocabulary(st), 0.3).collect()
    kept = sorted((r.genre, r.entity) for r in rows)
    assert kept == [("A", "d"), ("B", "a"), ("C", "a"), ("C", "e")]
    df = {(r.genre, r.entity): r.df for r in rows}
    assert df[("B", "a")] == 2 and df[("A", "d")] == 1


def test_vocabulary_order_and_cap(spark):
    st = P.entity_stats(_facts(spark, BAGS))
    v = {r.entity: (r.vocab_index, r.total, r.genres) for r in P.vocabulary(st).collect()}
    assert v["a"] == (0, 5, 3)
    assert [e for e, _ in sorted(v.items(), key=lambda kv: kv[1][0])] == ["a", "b", "d", "e", "c"]
    capped = P.vocabulary(st, cap=2).collect()
    assert sorted(r.entity for r in capped) == ["a", "b"]


def test_rank_in_groups_matches_row_number(spark):
    rows = [(g, f"e{i:04d}", (i * 7919) % 13) for g in ("x", "y", None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, e string, n int").repartition(9)
    w = Window.partitionBy("g").orderBy(F.col("n").desc(), F.col("e").asc())
    exp = df.withColumn("pos", F.row_number().over(w))
    b = sorted((r.g or "", r.e, r.pos) for r in exp.collect())
    for df in (df, df.repartition(7)):
        got = rank_in_groups(df, ["g"], [F.col("n").desc(), F.col("e").asc()], out="pos", start=1)
        assert sorted((r.g or "", r.e, r.pos) for r in got.collect()) == b


def test_profiles_threshold_and_single_value(spark):
    rows = [("reviews", "pos", 1, 0, "G", "x", 0.3), ("reviews", "pos", 1, 1, "G", "y", 0.31),
            ("reviews", "pos", 1, 2, "G", "z", -0.8), ("reviews", "pos", 1, 3, "H", "q", 2.0),
            ("reviews", "pos", 2, 0, "G", "w", -0.31), ("reviews", "pos", 2, 1, "G", "w", -0.31)]
    facts = spark.createDataFrame(
        rows, "collection string, orientation string, review_id bigint, entity_pos int, genre string, "
              "entity string, sentiment double")
    st = P.entity_stats(facts)
    prof = {r.entity: r for r in P.profiles(st, P.vocabulary(st)).collect()}
    assert set(prof) == {"y", "z", "q", "w"}
    assert prof["z"].std_sent == 0.0
    stats = {r.entity: r for r in P.entity_sentiment_stats(facts).collect()}
    assert stats["z"].std_sent is None and stats["w"].std_sent == 0.0
    assert prof["w"].tfidf == pytest.approx(2 * math.log(3 / 2))


def test_statistics_merge_from_parts(spark):
    rng = np.random.default_rng(3)
    values = [(i % 5, "A", e, float(x)) for e, xs in (
        ("many", rng.normal(1e3, 1e-3, 400)), ("equal", [0.1] * 31), ("one", [0.3]), ("two", [-5.0, 7.0])) for i, x in enumerate(xs)]
    facts = spark.createDataFrame([("c", "o", *v) for v in values], "collection string, orientation string, bucket int, genre string, entity string, sentiment double")
    got = {r.entity: r for r in P.merged_stats(P.stats_parts(facts, ["collection", "orientation", "bucket"])).collect()}
    want = P.entity_stats(facts)
    assert set(got) == {"many", "equal", "one", "two"}
    for r in want.collect():
        m = got[r.entity]
        assert (m.tf, m.num_sents, list(m.sent_hist)) == (r.tf, r.num_sents, list(r.sent_hist))
        assert m.avg_sent == pytest.approx(r.avg_sent, rel=1e-12)
        assert m.std_raw == (None if r.std_raw is None else pytest.approx(r.std_raw, rel=1e-6))
    assert got["equal"].std_raw == 0 and got["one"].std_raw is None
