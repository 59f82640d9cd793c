"""Entity-by-entity comparison of query texts with genre profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.functions.similarity import weighted_jaccard, with_gaussian_overlap
from genrelens.operators.joins import join_split
from genrelens.operators.profiles import top_per_group

PROFILE_KEY = ["collection", "orientation", "genre"]


def gaussian_matches(q_stats: DataFrame, profile: DataFrame, then_by: list[str] | None = None) -> DataFrame:
    """Overlap of the query's and the profile's normal curve for every shared entity.

    The join on ``entity`` keeps entities on both sides only; an entity that
    many queries name is spread over several tasks. ``then_by`` names the
    columns that the matches are grouped by next, if any.
    """
    q = q_stats.select(
        "query_id", "entity", F.col("avg_sent").alias("tst_avg_sent"), F.col("std_match").alias("tst_std_sent")
    )
    p = profile.select(*PROFILE_KEY, "entity", "tfidf", "avg_sent", "std_sent")
    joined = join_split(q, p, "entity", ["query_id"], then_by=then_by)
    scored = with_gaussian_overlap(joined, "avg_sent", "std_sent", "tst_avg_sent", "tst_std_sent", "similarity")
    return scored.select(
        "query_id", *PROFILE_KEY, "entity", "tfidf", "avg_sent", "std_sent", "tst_avg_sent", "tst_std_sent",
        "similarity",
    )


def premerged_matches(pooled: DataFrame, profile: DataFrame) -> DataFrame:
    """Gaussian matching against one folded value per query entity (deviation 0)."""
    q = pooled.select(
        "query_id", "entity", F.col("sentiment").alias("avg_sent"), F.lit(0.0).alias("std_match")
    )
    return gaussian_matches(q, profile)


def histogram_matches(q_stats: DataFrame, profile: DataFrame, then_by: list[str] | None = None) -> DataFrame:
    """Smoothed weighted Jaccard of the two sentiment histograms for every shared entity."""
    q = q_stats.select("query_id", "entity", "tst_hist")
    p = profile.select(*PROFILE_KEY, "entity", "tfidf", "sent_hist")
    return join_split(q, p, "entity", ["query_id"], then_by=then_by).select(
        "query_id", *PROFILE_KEY, "entity", "tfidf", "sent_hist", "tst_hist",
        weighted_jaccard("sent_hist", "tst_hist").alias("similarity"),
    )


def weighted_scores(q_stats: DataFrame, profile: DataFrame) -> DataFrame:
    """similarity x tfidf of every shared entity, one row per method; both methods score the rows of one join."""
    q = q_stats.select("query_id", "entity", F.col("avg_sent").alias("tst_avg_sent"), F.col("std_match").alias("tst_std_sent"), "tst_hist")
    p = profile.select(*PROFILE_KEY, "entity", "tfidf", "avg_sent", "std_sent", "sent_hist")
    joined = join_split(q, p, "entity", ["query_id"])
    scored = with_gaussian_overlap(joined, "avg_sent", "std_sent", "tst_avg_sent", "tst_std_sent", "gaussian")
    methods = F.create_map(F.lit("gaussian"), "gaussian", F.lit("histogram"), weighted_jaccard("sent_hist", "tst_hist"))
    key = ["query_id", *PROFILE_KEY, "entity"]
    rows = scored.select(*key, "tfidf", F.explode(methods).alias("method", "similarity"))
    return rows.select("method", *key, "similarity", "tfidf", (F.col("similarity") * F.col("tfidf")).alias("weighted"))


def compare_orientations(gaussian: DataFrame) -> DataFrame:
    """Similarity against a genre's pos and neg profiles side by side, and which is higher."""
    side = gaussian.groupBy("query_id", "collection", "genre", "entity").agg(
        F.max(F.when(F.col("orientation") == "pos", F.col("similarity"))).alias("pos_similarity"),
        F.max(F.when(F.col("orientation") == "neg", F.col("similarity"))).alias("neg_similarity"),
    )
    p, n = F.col("pos_similarity"), F.col("neg_similarity")
    leaning = (
        F.when(p.isNull() & n.isNull(), "tie")
        .when(n.isNull(), "pos")
        .when(p.isNull(), "neg")
        .when(p > n, "pos")
        .when(p < n, "neg")
        .otherwise("tie")
    )
    return side.where(p.isNotNull() | n.isNotNull()).withColumn("leaning", leaning)


def orientation_overlap(profile: DataFrame) -> DataFrame:
    """Gaussian overlap of each entity's pos and neg profile within a genre."""
    key = ["collection", "genre", "entity"]
    pos = profile.where(F.col("orientation") == "pos").select(
        *key, F.col("avg_sent").alias("pos_avg"), F.col("std_sent").alias("pos_std"))
    neg = profile.where(F.col("orientation") == "neg").select(
        *key, F.col("avg_sent").alias("neg_avg"), F.col("std_sent").alias("neg_std"))
    both = pos.join(neg, key)
    scored = with_gaussian_overlap(both, "pos_avg", "pos_std", "neg_avg", "neg_std", "similarity")
    return scored.select(
        *key, "pos_avg", "pos_std", "neg_avg", "neg_std",
        (F.col("pos_avg") - F.col("neg_avg")).alias("mean_gap"), "similarity",
    )


def top_match_entities(matches: DataFrame, k: int = 100) -> DataFrame:
    """Per query and profile, the k matched entities with the highest tfidf."""
    top = top_per_group(matches, ["query_id", *PROFILE_KEY], [F.col("tfidf").desc(), F.col("entity").asc()], k)
    return top.select("query_id", *PROFILE_KEY, F.col("rank").cast("int"), "entity", "tfidf", "similarity")
