"""Jobs over the sample tables, checked against DuckDB statements and invariants."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from genrelens.plans import jobs, sql
from genrelens.plans import stages as S

TABLES = ["review_files", "label_rows", "analyzer_calls", "analyzer_entities", "query_texts", "noun_index",
          "lemma_exceptions", "suffix_rules"]


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(src):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{src}/{t}.parquet'")
    return c


def _frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_build_mentions_matches_sql(spark, src, con):
    got = _frame(jobs.build_mentions(spark, src), ["collection", "orientation", "review_id", "entity_pos"])
    exp = con.execute(sql.load("build_mentions")).df().sort_values(
        ["collection", "orientation", "review_id", "entity_pos"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.entity.values == exp.entity.values).all()
    assert np.allclose(got.sentiment.values, exp.sentiment.values, atol=1e-12)


def test_facts_fan_out_per_distinct_genre(spark, src):
    facts = S.facts_stage(spark, src)
    mentions = S.mentions_stage(spark, src)
    per = facts.groupBy("collection", "orientation", "review_id", "entity_pos").count()
    assert per.join(mentions, ["collection", "orientation", "review_id", "entity_pos"], "left_anti").count() == 0
    dup = facts.groupBy("collection", "orientation", "review_id", "entity_pos", "genre").count().where("count > 1")
    assert dup.count() == 0


def test_top_genre_entities_ranks(spark, src):
    top = jobs.top_genre_entities(spark, src).toPandas()
    assert top.groupby(["collection", "orientation", "genre"])["rank"].max().max() <= 10
    for _, g in top.groupby(["collection", "orientation", "genre"]):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g.tfidf.values) <= 1e-12).all()


def test_stage_jobs_on_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert S.build_profiles(spark, odd).count() > 0
    facts = S.facts_stage(spark, odd)
    assert facts.where(F.col("genre").isNull()).count() == 0
    calls = jobs.analyzer_call_outcomes(spark, odd)
    assert calls.where(F.col("calls") < F.col("failures")).count() == 0


def test_label_reports_consistent(spark, src):
    cov = jobs.label_join_coverage(spark, src).collect()
    for r in cov:
        assert r.labelled + r.unlabelled_reviews == r.reviews
    ids = jobs.label_row_ids(spark, src).toPandas()
    assert ids.groupby("label_file").first_row.min().eq(1).all()



def _norm(v):
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(_norm(x) for x in v)
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return "<null>"
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        v = round(v, 9)
        return "0" if v == 0 else f"{v:.9g}"
    return str(v)


def _rows(df, cols):
    return sorted(tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False))


def test_forest_scores_are_vote_shares(spark, src):
    ranks = jobs.classify_texts_forest(spark, src).toPandas()
    assert set(ranks["rank"]) <= {1, 2, 3}
    assert ((ranks.score >= 0) & (ranks.score <= 20)).all()
    total = ranks.score / (1 - ranks.relative)
    assert np.allclose(total[ranks.relative < 1], 20.0)
    for _, g in ranks.groupby("query_id"):
        g = g.sort_values("rank")
        assert (np.diff(g.score.values) <= 1e-12).all()
    ev = jobs.evaluate_forest(spark, src).toPandas()
    assert set(ev.split) <= {"train", "test"} and ((ev.value >= 0) & (ev.value <= 1)).all()


def test_cross_validation_rows(spark, src):
    cv = jobs.cross_validate_classifier(spark, src).toPandas()
    means = cv[cv.fold.isna()]
    assert len(means) == 4 and means.best.sum() == 1
    assert ((cv.accuracy >= 0) & (cv.accuracy <= 1)).all()


def test_profile_refresh_rewrites_only_changed_genres(spark, src, scratch):
    from genrelens.plans import incremental as I
    from genrelens.sources.stages import write_stage

    prof = S.profiles_stage(spark, src)
    store = f"{scratch}/store"
    write_stage(prof, store, ["collection", "orientation", "genre"], cluster=True)
    same = I.refresh_profiles(spark, store, prof, f"{scratch}/r1").toPandas()
    assert not same.changed.any()
    drama = (F.col("genre") == "Drama") & (F.col("collection") == "reviews") & (F.col("orientation") == "pos")
    altered = prof.withColumn("tf", F.when(drama, F.col("tf") + 1).otherwise(F.col("tf")))
    out = I.refresh_profiles(spark, store, altered, f"{scratch}/r2").toPandas()
    changed = out[out.changed]
    assert list(zip(changed.collection, changed.orientation, changed.genre)) == [("reviews", "pos", "Drama")]
    stored = S.read_profiles(spark, store)
    assert stored.exceptAll(altered.select(*stored.columns)).count() == 0


def test_hashed_and_approximate_counts(spark, src):
    facts = S.facts_stage(spark, src)
    key = ["collection", "orientation", "genre"]
    exact = facts.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("entity").alias("d")).toPandas()
    hashed = jobs.hashed_term_counts(spark, src).toPandas()
    assert hashed.bucket.between(0, 1023).all()
    sums = hashed.groupby(key).tf.sum().reset_index().merge(exact, on=key)
    assert (sums.tf == sums.n).all()
    approx = jobs.approx_genre_entity_counts(spark, src).toPandas().merge(exact, on=key)
    assert (approx.facts == approx.n).all()
    assert (abs(approx.approx_entities - approx.d) <= 0.05 * approx.d).all()
    # one entity lands in one bucket in every genre
    from genrelens.operators.profiles import hashed_term_counts

    one = spark.createDataFrame([("c", "o", "g1", "movie"), ("c", "o", "g2", "movie")],
                                "collection string, orientation string, genre string, entity string")
    assert len({r.bucket for r in hashed_term_counts(one).collect()}) == 1
