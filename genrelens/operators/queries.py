"""Query texts: pooled mentions, per-entity statistics and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.functions.stats import clean_std, histogram_agg, is_strong
from genrelens.operators.folds import fold_average


def query_entity_stats(qm: DataFrame) -> DataFrame:
    """Per query and entity, all texts pooled: mean, count, both single-value deviation rules, strength."""
    st = qm.groupBy("query_id", "entity").agg(
        F.avg("sentiment").alias("avg_sent"),
        F.count(F.lit(1)).alias("mentions"),
        F.stddev_samp("sentiment").alias("__std"),
        histogram_agg("sentiment").alias("tst_hist"),
    )
    return st.select(
        "query_id", "entity", "avg_sent", "mentions",
        clean_std("__std", 0.0).alias("std_match"),
        clean_std("__std", F.abs(F.col("avg_sent"))).alias("std_classify"),
        is_strong("avg_sent").alias("strong"),
        "tst_hist",
    )


def query_summaries(qm: DataFrame) -> DataFrame:
    """Per query: its strong entities sorted, aligned (entity, mean, deviation) structs, and pooled moments.

    A query's list is bounded by the entities of its own texts.
    """
    st = query_entity_stats(qm).where("strong")
    per_q = st.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "entity", "avg_sent", F.col("std_classify").alias("std_sent")))).alias("stats")
    )
    strong_mentions = qm.join(st.select("query_id", "entity"), ["query_id", "entity"])
    moments = strong_mentions.groupBy("query_id").agg(
        F.avg("sentiment").alias("avg_sent"), F.stddev_samp("sentiment").alias("__std")
    )
    return per_q.join(moments, "query_id").select(
        "query_id",
        F.size("stats").cast("bigint").alias("n_entities"),
        F.transform("stats", lambda s: s["entity"]).alias("entities"),
        "stats",
        "avg_sent",
        clean_std("__std", 0.0).alias("std_sent"),
    )


def pooled_query_sentiment(qm: DataFrame) -> DataFrame:
    """Per query and entity: the running pairwise average over text_no, then entity_pos."""
    # a run per text
    fold = fold_average(qm, ["query_id", "entity"], ["text_no", "entity_pos"], out="sentiment", span=1)
    return fold.select("query_id", "entity", "sentiment", F.col("n").alias("mentions"), F.col("runs").alias("texts"))
