"""Reports for readers: genres by resemblance and why, films against their genres, how well the methods do, and sorted statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrelens.operators import classify as C
from genrelens.operators import labels as L
from genrelens.operators import matching as X
from genrelens.operators import queries as Q
from genrelens.operators.joins import join_split
from genrelens.operators.ranking import rank_in_groups
from genrelens.plans import jobs
from genrelens.plans import stages as S
from genrelens.session import checkpointed
from genrelens.sources.stages import read_stage, write_stage
from genrelens.sources.tables import Tables


def _review() -> Column:
    """A review in the place of a query."""
    return F.struct("orientation", "review_id").alias("query_id")


def sorted_statistics(stats: DataFrame) -> DataFrame:
    """Strongly felt entities, numbered within their group by genre and entity, both descending."""
    rows = stats.where("strong").withColumn("std_sent", F.coalesce("std_sent", F.lit(0.0)))
    ranked = rank_in_groups(rows, S.GROUP, [F.col("genre").desc(), F.col("entity").desc()], start=1)
    return ranked.select(*S.GROUP, "position", "genre", "entity", "avg_sent", "std_sent", "num_sents", "sent_hist")


def sorted_statistics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sentiment statistics of all strongly felt entities, written and returned in reading order."""
    path = S.workspace(spark, source_dir).path("sorted_statistics")
    order = [*S.GROUP, "position"]
    rows = sorted_statistics(jobs.entity_sentiment_stats(spark, source_dir))
    write_stage(rows.orderBy(*order), path)
    return read_stage(spark, path, schema=rows.schema).orderBy(*order)


def genre_ranks(matches: DataFrame) -> DataFrame:
    """One score per query and profile: the mean similarity of its matched entities, weighted by tfidf."""
    key = ["query_id", *S.GROUP]
    totals = matches.groupBy(*key, "genre").agg(
        F.sum(F.col("similarity") * F.col("tfidf")).alias("felt"), F.sum("tfidf").alias("weight"), F.count(F.lit(1)).alias("matched"))
    scores = totals.where("weight > 0").withColumn("score", F.round(F.col("felt") / F.col("weight"), 9))
    order = Window.partitionBy(*key).orderBy(F.col("score").desc(), F.col("genre").asc())
    return scores.select(*key, F.row_number().over(order).cast("int").alias("rank"), "genre", "score", "matched")


def rank_genres_by_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which genres' profiles each query's sentiments resemble most."""
    return genre_ranks(jobs.match_texts_gaussian(spark, source_dir))


def films_against_genres(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """What a film's reviews feel about each entity, beside all reviews of its genres.

    Facts are added up per film, genre and entity once; the genres' own means
    come from these sums.
    """
    films = labels.select("collection", "orientation", "review_id", "film_id")
    sums = facts.join(films, ["collection", "orientation", "review_id"]).groupBy("film_id", "genre", "entity").agg(
        F.avg("sentiment").alias("film_avg"), F.sum("sentiment").alias("total"), F.count(F.lit(1)).alias("film_mentions"))
    usual = sums.groupBy("genre", "entity").agg(
        F.sum("total").alias("genre_total"), F.sum("film_mentions").alias("genre_mentions"))
    genre_avg = F.col("genre_total") / F.col("genre_mentions")
    return sums.where("film_id is not null").join(usual, ["genre", "entity"]).select(
        "film_id", "genre", "entity", "film_avg", "film_mentions", genre_avg.alias("genre_avg"), "genre_mentions",
        (F.round(F.col("film_avg") - genre_avg, 6) + F.lit(0.0)).alias("gap"))


def film_against_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """What reviewers like more or less about a film than is usual in its genres."""
    labels = L.review_labels(L.decoded_labels(Tables(spark, source_dir).label_rows))
    return films_against_genres(S.facts_stage(spark, source_dir), labels)


def single_review_scores(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """Precision and recall per genre where a review can have several true genres.

    ``truth`` holds (orientation, review_id, genre), one row per true genre;
    ``predicted`` has one genre for each review. Per orientation, the row
    without a genre counts reviews.
    """
    key = ["orientation", "review_id"]
    guess = predicted.select(*key, F.col("genre").alias("guess"))
    rows = truth.select(*key, "genre").distinct().join(guess, key)
    hit = F.col("genre") == F.col("guess")
    per_review = rows.groupBy(*key, "guess").agg(F.max(hit).alias("hit"))
    one = F.lit(1)
    parts = rows.select("orientation", "genre", one.alias("t"), F.lit(0).alias("p"), hit.cast("int").alias("c")).unionByName(
        per_review.select("orientation", F.col("guess").alias("genre"), F.lit(0).alias("t"), one.alias("p"), F.lit(0).alias("c"))).unionByName(
        per_review.select("orientation", F.lit(None).cast("string").alias("genre"), one.alias("t"), one.alias("p"), F.col("hit").cast("int").alias("c")))
    counts = parts.groupBy("orientation", "genre").agg(
        F.sum("t").alias("reviews"), F.sum("p").alias("predicted"), F.sum("c").alias("correct"))
    share = lambda whole: F.try_divide(F.col("correct").cast("double"), F.col(whole))
    return counts.select("*", share("predicted").alias("precision"), share("reviews").alias("recall"))


def evaluate_single_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the saved classifier names the genre of single test reviews."""
    facts = S.facts_stage(spark, source_dir).where(F.col("collection") == jobs.TEST_COLLECTION)
    truth = facts.select("orientation", "review_id", "genre").distinct()
    reviews = truth.select(_review()).distinct()
    best = C.classify(review_stats(spark, source_dir), reviews, jobs.saved_classifier(spark, source_dir), top=1)
    return single_review_scores(truth, best.select("query_id.*", "genre"))


def review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity statistics of every test review, as if each were a query; ``query_id`` holds its orientation and id."""
    mentions = S.mentions_stage(spark, source_dir).where(F.col("collection") == jobs.TEST_COLLECTION)
    return Q.query_entity_stats(mentions.select(_review(), "entity", "sentiment"))


def told_orientations(truth: DataFrame, stats: DataFrame, profile: DataFrame) -> DataFrame:
    """How often each matching method tells a review's orientation by the pos and neg profiles of its genres.

    ``truth`` holds (orientation, review_id, genre), one row per review and
    genre; ``stats`` the entities of the reviews. A review is undecided where
    both profiles score the same or one has no score. Entities are joined
    within the genre, so a review meets the profiles of its own genres only.
    """
    within = F.struct("genre", "entity").alias("entity")
    felt = stats.join(truth.select(_review(), "genre"), "query_id").select("query_id", within, "avg_sent", "std_match", "tst_hist")
    matches = X.weighted_scores(felt, profile.withColumn("entity", within))

    def score(side: str) -> Column:
        of_side = lambda c: F.sum(F.when(F.col("orientation") == side, F.col(c)))
        return F.round(F.try_divide(of_side("weighted"), of_side("tfidf")), 9).alias(side)

    told = F.when(F.col("pos") > F.col("neg"), "pos").when(F.col("pos") < F.col("neg"), "neg")
    decided = matches.groupBy("method", "query_id", "genre").agg(score("pos"), score("neg")).withColumn("told", told).where("told is not null")
    key = ["method", "orientation", "genre"]
    hits = decided.groupBy("method", F.col("query_id.orientation").alias("orientation"), "genre").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("told") == F.col("query_id.orientation")).alias("correct"))
    reviews = truth.groupBy("orientation", "genre").agg(F.count(F.lit(1)).alias("reviews")).withColumn(
        "method", F.explode(F.array(F.lit("gaussian"), F.lit("histogram"))))
    n, correct = F.coalesce("decided", F.lit(0)), F.coalesce("correct", F.lit(0))
    return reviews.join(hits, key, "left").select(
        *key, "reviews", (F.col("reviews") - n).alias("undecided"), correct.cast("bigint").alias("correct"),
        F.try_divide(correct.cast("double"), n).alias("accuracy"))


def evaluate_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each matching method tells positive test reviews from negative ones by the stored profiles."""
    facts = S.facts_stage(spark, source_dir).where(F.col("collection") == jobs.TEST_COLLECTION)
    truth = facts.select("orientation", "review_id", "genre").distinct()
    profile = S.profiles_stage(spark, source_dir, collection=jobs.TRAIN_COLLECTION)
    return told_orientations(truth, review_stats(spark, source_dir), profile)


def choice_contributions(ranks: DataFrame, stats: DataFrame, theta: DataFrame) -> DataFrame:
    """How much each entity of a query speaks for its first genre (positive) or for its second (negative).

    ``ranks`` holds the first two genres of the queries, ``stats`` their
    entities and ``theta`` the classifier's weights. The contributions of a
    query add up to the difference between the log scores of the two genres.
    """
    placed = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("genre")))
    choices = ranks.groupBy("query_id").agg(placed(1).alias("genre"), placed(2).alias("runner_up")).where("runner_up is not null")
    sides = F.explode(F.create_map("genre", F.lit(1.0), "runner_up", F.lit(-1.0))).alias("side", "sign")
    key = ["query_id", "entity", "genre", "runner_up", "avg_sent"]
    used = stats.where("strong").join(choices, "query_id").select(*key, sides).withColumn("term", F.struct("entity", F.col("side").alias("genre")))
    weights = theta.select(F.struct("entity", "genre").alias("term"), (F.col("idf") * F.col("theta")).alias("weight"))
    parts = join_split(used, weights, "term", ["query_id"]).groupBy(*key).agg(
        (F.round(F.sum(F.col("sign") * F.col("weight")), 9) + F.lit(0.0)).alias("contribution"))
    ranked = rank_in_groups(parts, ["query_id"], [F.col("contribution").desc(), F.col("entity").asc()], start=1)
    return ranked.select("query_id", F.col("position").cast("int"), "entity", "genre", "runner_up", "avg_sent", "contribution")


def explain_genre_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which entities of a query made the saved classifier prefer its first genre to the second."""
    ranks = checkpointed(jobs.classify_texts(spark, source_dir).where("rank <= 2").select("query_id", "rank", "genre"))
    return choice_contributions(ranks, jobs.query_entity_stats(spark, source_dir), jobs.saved_classifier(spark, source_dir).theta)
