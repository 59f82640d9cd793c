"""Genre profiles: per-entity statistics, vocabulary, TF-IDF weights and reports.

Every genre of a (collection, orientation) group is one document; ``tf``
counts an entity's facts in a genre and ``df`` the genres holding it. All
per-entity numbers come from one aggregate over ``(group, genre, entity)``
(count, moments, histogram), so the facts are shuffled once; later steps
work on that aggregate, whose size is bounded by distinct genre-entity pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrelens.functions.stats import HIST_BINS, clean_std, histogram_agg, is_strong
from genrelens.operators.ranking import rank_in_groups
from genrelens.session import bounded_broadcast

GROUP = ["collection", "orientation"]
VOCAB_CAP = 262_144
PROFILE_COLS = [
    "collection", "orientation", "genre", "entity", "tf", "tfidf", "vocab_index",
    "avg_sent", "std_sent", "num_sents", "sent_hist",
]


def entity_stats(facts: DataFrame, group: list[str] = GROUP, *more: Column) -> DataFrame:
    """Per group, genre and entity: tf, avg_sent, raw sample deviation, num_sents, sent_hist.

    ``std_raw`` is null for a single value. Out-of-range sentiments count
    in the moments but not in the histogram. ``more`` aggregates may follow.
    """
    s = F.col("sentiment")
    return facts.groupBy(*group, "genre", "entity").agg(
        F.count(F.lit(1)).alias("tf"),
        F.avg(s).alias("avg_sent"),
        F.stddev_samp(s).alias("std_raw"),
        histogram_agg(s).alias("sent_hist"),
        *more,
    ).withColumn("num_sents", F.col("tf"))


def stats_parts(facts: DataFrame, part: list[str]) -> DataFrame:
    """``entity_stats`` of parts of the groups, with what ``merged_stats`` needs to put them together."""
    return entity_stats(facts, part, F.sum("sentiment").alias("total"), F.min("sentiment").alias("lowest"), F.max("sentiment").alias("highest"))


def merged_stats(parts: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """``entity_stats`` of whole groups from those of their parts.

    Squared deviations add up, each part's own and those between the means
    of the parts. An entity brings one small row per part, so the list of its
    means is as short as the number of parts. Equal values have deviation 0
    whatever the rounding of their means.
    """
    own = F.coalesce(F.pow("std_raw", F.lit(2.0)) * (F.col("tf") - 1), F.lit(0.0))
    rows = parts.groupBy(*group, "genre", "entity").agg(
        F.sum("tf").alias("tf"), F.sum("total").alias("total"), F.sum(own).alias("within"),
        F.collect_list(F.struct("tf", "avg_sent")).alias("means"), (F.min("lowest") == F.max("highest")).alias("equal"),
        F.array(*[F.sum(F.col("sent_hist")[i]) for i in range(HIST_BINS)]).alias("sent_hist"),
    ).withColumn("avg_sent", F.col("total") / F.col("tf"))
    between = F.aggregate("means", F.lit(0.0), lambda acc, m: acc + m["tf"] * F.pow(m["avg_sent"] - F.col("avg_sent"), F.lit(2.0)))
    std = F.when(F.col("tf") > 1, F.when(F.col("equal"), 0.0).otherwise(F.sqrt((F.col("within") + between) / (F.col("tf") - 1))))
    return rows.select(*group, "genre", "entity", "tf", "avg_sent", std.alias("std_raw"), "sent_hist", F.col("tf").alias("num_sents"))


def entity_sentiment_stats(facts: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Statistics of every genre-entity pair, before the strength filter."""
    return sentiment_report(entity_stats(facts, group), group)


def sentiment_report(stats: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return stats.select(
        *group, "genre", "entity", "avg_sent",
        clean_std("std_raw", None).alias("std_sent"), "num_sents", "sent_hist",
        is_strong("avg_sent").alias("strong"),
    )


def group_sizes(stats: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Number of genres (documents) per group; one row per group, so it is broadcast."""
    return stats.groupBy(*group).agg(F.countDistinct("genre").alias("n_genres"))


def vocabulary(stats: DataFrame, group: list[str] = GROUP, cap: int = VOCAB_CAP) -> DataFrame:
    """Entity vocabulary per group: vocab_index by total facts desc, then entity; capped.

    Columns: group, entity, vocab_index (int, dense from 0), total, genres
    (document frequency), n_genres.
    """
    totals = stats.groupBy(*group, "entity").agg(
        F.sum("tf").alias("total"), F.count(F.lit(1)).alias("genres")
    )
    ranked = rank_in_groups(
        totals, group, [F.col("total").desc(), F.col("entity").asc()], out="vocab_index", start=0
    ).where(F.col("vocab_index") < cap)
    sizes = bounded_broadcast(group_sizes(stats, group))
    return ranked.join(sizes, group).select(
        *group, "entity", F.col("vocab_index").cast("int").alias("vocab_index"), "total", "genres", "n_genres"
    )


def idf(df_col: str = "df", n_col: str = "n_genres", min_doc_freq: int = 0):
    """ln((N + 1) / (df + 1)), or 0 when df is below ``min_doc_freq``."""
    val = F.log((F.col(n_col) + F.lit(1.0)) / (F.col(df_col) + F.lit(1.0)))
    return F.when(F.col(df_col) < F.lit(min_doc_freq), F.lit(0.0)).otherwise(val)


def tf_idf(stats: DataFrame, vocab: DataFrame, group: list[str] = GROUP, min_doc_freq: int = 0) -> DataFrame:
    """TF-IDF of every genre-entity pair inside the vocabulary, unnormalised."""
    v = vocab.select(*group, "entity", "vocab_index", F.col("genres").alias("df"), "n_genres")
    return (
        stats.join(v, group + ["entity"])
        .withColumn("idf", idf("df", "n_genres", min_doc_freq))
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def profiles(stats: DataFrame, vocab: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Profile rows: strongly felt entities with TF-IDF weight, position and sentiment statistics.

    Weights use every fact; the |avg_sent| > 0.3 filter applies afterwards.
    """
    w = tf_idf(stats, vocab, group)
    return w.where(is_strong("avg_sent")).select(
        *group, "genre", "entity", "tf", "tfidf", "vocab_index", "avg_sent",
        clean_std("std_raw", 0.0).alias("std_sent"), "num_sents", "sent_hist",
    )


def genre_tfidf(stats: DataFrame, vocab: DataFrame, min_doc_freq: int = 0, group: list[str] = GROUP) -> DataFrame:
    return tf_idf(stats, vocab, group, min_doc_freq).select(
        *group, "genre", "entity", "tf", "df", "idf", "tfidf"
    )


def genre_tfidf_min_tf(
    stats: DataFrame, vocab: DataFrame, min_tf: float = 0.01, group: list[str] = GROUP
) -> DataFrame:
    """TF-IDF after dropping, from each bag, entities under ``min_tf`` of the bag's size.

    The vocabulary is not affected; ``df`` counts only bags where the entity
    survived, ``N`` all bags.
    """
    sizes = bounded_broadcast(
        stats.groupBy(*group, "genre").agg(F.sum("tf").alias("bag_size"))
    )
    kept = (
        stats.join(sizes, group + ["genre"])
        .where(F.col("tf") >= F.lit(min_tf) * F.col("bag_size"))
        .join(vocab.select(*group, "entity", "n_genres"), group + ["entity"])
    )
    df_ = kept.groupBy(*group, "entity").agg(F.count(F.lit(1)).alias("df"))
    return (
        kept.join(df_, group + ["entity"])
        .withColumn("idf", idf("df", "n_genres"))
        .select(*group, "genre", "entity", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))
    )


def term_weights(stats: DataFrame, vocab: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return tf_idf(stats, vocab, group).select(*group, "genre", "entity", "vocab_index", "tfidf")


def genre_bags(stats: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Each genre's bag as rows: tf per entity, the bag's total and its distinct entities."""
    per_genre = bounded_broadcast(
        stats.groupBy(*group, "genre").agg(
            F.sum("tf").alias("entity_count"), F.count(F.lit(1)).alias("bag_entities")
        )
    )
    return stats.select(*group, "genre", "entity", "tf").join(per_genre, group + ["genre"])


def hashed_term_counts(facts: DataFrame, num_features: int = 1024, group: list[str] = GROUP) -> DataFrame:
    """Facts per genre counted in ``num_features`` buckets of a hash of the entity string."""
    bucket = F.pmod(F.xxhash64("entity"), F.lit(num_features)).cast("int")
    return facts.groupBy(*group, "genre", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("tf"))


def genre_sentiment_summary(facts: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Count, distinct reviews, sum, mean, deviation, range and histogram of each genre's facts."""
    s = F.col("sentiment")
    return facts.groupBy(*group, "genre").agg(
        F.count(F.lit(1)).alias("facts"),
        F.countDistinct("review_id").alias("reviews"),
        F.sum(s).alias("sum_sent"),
        F.avg(s).alias("avg_sent"),
        F.stddev_samp(s).alias("std_raw"),
        F.min(s).alias("min_sent"),
        F.max(s).alias("max_sent"),
        histogram_agg(s).alias("sent_hist"),
    ).select(
        *group, "genre", "facts", "reviews", "sum_sent", "avg_sent",
        clean_std("std_raw", 0.0).alias("std_sent"), "min_sent", "max_sent", "sent_hist",
    )


def top_per_group(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group in ``order``, ranked from 1.

    ``row_number`` with a filter lets Spark insert a partial group limit
    before the shuffle, so a large group sends only k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_genre_entities(profile: DataFrame, k: int = 10, group: list[str] = GROUP) -> DataFrame:
    top = top_per_group(profile, group + ["genre"], [F.col("tfidf").desc(), F.col("entity").asc()], k)
    return top.select(
        *group, "genre", F.col("rank").cast("int").alias("rank"), "entity", "tfidf", "tf",
        "avg_sent", "std_sent", "num_sents",
    )


def genre_stat_lists(profile: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per genre, the aligned (entity, avg_sent, std_sent) of its strong entities, sorted by entity.

    The output row holds a whole genre's strong entities by definition.
    """
    return profile.groupBy(*group, "genre").agg(
        F.array_sort(F.collect_list(F.struct("entity", "avg_sent", "std_sent"))).alias("stats")
    ).select(*group, "genre", F.size("stats").cast("bigint").alias("entities"), "stats")


def approx_genre_entity_counts(facts: DataFrame, rsd: float = 0.01, group: list[str] = GROUP) -> DataFrame:
    """Exact facts and a HyperLogLog++ estimate of distinct entities per genre."""
    return facts.groupBy(*group, "genre").agg(
        F.count(F.lit(1)).alias("facts"),
        F.approx_count_distinct("entity", rsd).alias("approx_entities"),
    )


def most_positive_mentions(facts: DataFrame, k: int = 20) -> DataFrame:
    """The k facts with the highest sentiment, with a total tie-break; a top-k, not a sort."""
    order = [F.col("sentiment").desc(), "collection", "orientation", "review_id", "entity_pos", "genre"]
    top = facts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "collection", "orientation", "review_id", "entity_pos", "genre", "entity", "sentiment"
    )


def stage_row_counts(mentions: DataFrame, facts: DataFrame, stats: DataFrame, profile: DataFrame,
                     group: list[str] = GROUP) -> DataFrame:
    """Rows per stage, per genre and for the whole group (genre null)."""
    nul = F.lit(None).cast("string").alias("genre")
    m = mentions.groupBy(*group).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("mentions").alias("stage"), *group, nul, "rows")
    f = facts.groupBy(*group, "genre").agg(F.count(F.lit(1)).alias("rows"))
    per_genre = stats.groupBy(*group, "genre").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(is_strong("avg_sent")).alias("strong_groups")
    )
    p = profile.groupBy(*group, "genre").agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        f.select(F.lit("facts").alias("stage"), *group, "genre", "rows"),
        per_genre.select(F.lit("groups").alias("stage"), *group, "genre", F.col("groups").alias("rows")),
        per_genre.select(F.lit("strong_groups").alias("stage"), *group, "genre",
                         F.col("strong_groups").alias("rows")),
        p.select(F.lit("profiles").alias("stage"), *group, "genre", "rows"),
    ]
    out = m
    for part in parts:
        out = out.unionByName(part)
        out = out.unionByName(
            part.groupBy("stage", *group).agg(F.sum("rows").alias("rows")).select("stage", *group, nul, "rows")
        )
    return out.select("stage", *group, "genre", F.col("rows").cast("bigint").alias("rows"))
