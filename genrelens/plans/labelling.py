"""Genres for reviews that the label files leave without any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.functions.genres import NA_GENRE
from genrelens.operators import classify as C
from genrelens.operators import labels as L
from genrelens.operators import queries as Q
from genrelens.plans import jobs
from genrelens.plans import stages as S
from genrelens.session import bounded_broadcast, checkpointed
from genrelens.sources.tables import Tables

REVIEW = ["collection", "orientation", "review_id"]


def film_genres(decoded: DataFrame) -> DataFrame:
    """The distinct genres of each film over all its readable label lines, ascending."""
    readable = decoded.where(F.col("film_id").isNotNull() & (F.col("genres") != F.array(F.lit(NA_GENRE))))
    pairs = readable.select("film_id", F.explode("genres").alias("genre")).distinct()
    return pairs.groupBy("film_id").agg(F.array_sort(F.collect_list("genre")).alias("film_genres"))


def reviews_without_genres(reviews: DataFrame, decoded: DataFrame) -> DataFrame:
    """Reviews without a label line, or whose line is unreadable, with their film and its genres from other lines."""
    labelled = reviews.select(*REVIEW).distinct().join(L.review_labels(decoded), REVIEW, "left")
    lacking = labelled.where(F.col("genres").isNull() | (F.col("genres") == F.array(F.lit(NA_GENRE)))).drop("genres")
    return lacking.join(bounded_broadcast(film_genres(decoded)), "film_id", "left").select(*REVIEW, "film_id", "film_genres")


def likeliest_genres(stats: DataFrame, model: C.NaiveBayesModel) -> DataFrame:
    """The best real genre of every text that has an entity the model knows; the NA genre is left out."""
    features = C.query_features(stats, model)
    scores = model.scores(features, ["query_id"], features).where(F.col("genre") != NA_GENRE)
    return C.softmax_rank(scores, ["query_id"], top=1).select("query_id", "genre")


def filled_genres(lacking: DataFrame, guesses: DataFrame) -> DataFrame:
    """Genres by the film's other label lines, else by the classifier's guess (review key, genre), else none."""
    source = F.when(F.col("film_genres").isNotNull(), "film").when(F.col("genre").isNotNull(), "classifier").otherwise("none")
    genres = F.coalesce("film_genres", F.when(F.col("genre").isNotNull(), F.array("genre")), F.array().cast("array<string>"))
    return lacking.join(guesses, REVIEW, "left").select(*REVIEW, "film_id", source.alias("source"), genres.alias("genres"))


def fill_missing_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres for reviews whose label is missing or unreadable; only reviews of unknown films are classified."""
    t = Tables(spark, source_dir)
    # decode once: filters on the decoded lists would otherwise be pushed into the decoder
    decoded = checkpointed(L.decoded_labels(t.label_rows))
    lacking = checkpointed(reviews_without_genres(L.review_ids(t.review_files), decoded))
    mentions = S.mentions_stage(spark, source_dir).join(lacking.where("film_genres is null"), REVIEW, "left_semi")
    stats = Q.query_entity_stats(mentions.select(F.struct(*REVIEW).alias("query_id"), "entity", "sentiment"))
    guesses = likeliest_genres(stats, jobs.saved_classifier(spark, source_dir))
    return filled_genres(lacking, guesses.select("query_id.*", "genre"))
