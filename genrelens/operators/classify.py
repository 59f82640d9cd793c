"""Genre classification: multinomial Naive Bayes in join form, and a random forest.

Naive Bayes with one training bag per genre, smoothing 1 and equal priors:
with TF-IDF weights w, a genre's total W and vocabulary size V,
``theta = ln((w + 1) / (W + V))`` and a bag x scores
``-ln(N) + sum(x * theta)``. These are the numbers MLlib's NaiveBayes fits
on the same vectors; here they are tables, so scoring many queries is one
join and one aggregate on the executors instead of a vector per query.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from genrelens.operators.joins import join_split
from genrelens.operators.profiles import VOCAB_CAP
from genrelens.session import bounded_broadcast
from genrelens.sources.stages import write_stage

# label indexes are held on the driver, as MLlib's indexers hold theirs
MAX_LABELS = 100_000
TOP_GENRES = 9
THETA_COLS = ["genre", "genre_id", "entity", "idf", "weight", "theta"]


def _labels(bags: DataFrame) -> list[str]:
    genres = bags.select("genre").distinct()
    n = genres.count()
    if n > MAX_LABELS:
        raise ValueError(f"{n} distinct genres exceed the label index bound {MAX_LABELS}")
    return sorted(r["genre"] for r in genres.collect())


class NaiveBayesModel:
    """A fitted genre classifier: vocabulary with idf, label index and theta table."""

    def __init__(self, vocabulary: DataFrame, theta: DataFrame, labels: list[str], n_genres: int, vocab_size: int):
        self.vocabulary = vocabulary  # entity, vocab_index, idf
        self.theta = theta  # genre, genre_id, entity, idf, weight, theta
        self.labels = labels
        self.n_genres = n_genres
        self.vocab_size = vocab_size

    # --- persistence -------------------------------------------------------------
    def save(self, path: str) -> dict:
        """Save as one model folder, overwriting: vocabulary, labels, theta and parameters. Returns a digest of theta."""
        spark = self.theta.sparkSession
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        written = write_stage(self.theta, f"{path}/theta")
        spark.createDataFrame([(g, i) for i, g in enumerate(self.labels)], "genre string, genre_id int") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")
        params = json.dumps({"n_genres": self.n_genres, "vocab_size": self.vocab_size, "smoothing": 1.0})
        spark.createDataFrame([(params,)], "params string").coalesce(1).write.mode("overwrite").text(f"{path}/params")
        return written

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        params = json.loads(spark.read.text(f"{path}/params").first()[0])
        labels = [r["genre"] for r in spark.read.parquet(f"{path}/labels").orderBy("genre_id").collect()]
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/theta"),
            labels,
            params["n_genres"],
            params["vocab_size"],
        )

    # --- scoring ------------------------------------------------------------------
    def scores(self, features: DataFrame, key: list[str], universe: DataFrame) -> DataFrame:
        """log_score of every genre for every key of ``universe``.

        ``features`` holds ``key + [entity, x]``; entities outside the
        vocabulary are ignored. Keys of ``universe`` without features score
        ``-ln(N)`` for every genre. Features of weight 0, such as entities that
        every genre uses, add nothing to any score and are not joined.
        """
        contrib = (
            join_split(features.where("x <> 0"), self.theta.select("entity", "genre", "theta"), "entity", key)
            .groupBy(*key, "genre")
            .agg(F.sum(F.col("x") * F.col("theta")).alias("__s"))
        )
        genres = F.array(*[F.lit(g) for g in self.labels])
        base = universe.select(*key).distinct().withColumn("genre", F.explode(genres))
        return base.join(contrib, key + ["genre"], "left").withColumn(
            "log_score", F.lit(-math.log(self.n_genres)) + F.coalesce("__s", F.lit(0.0))
        ).drop("__s")


def fit_naive_bayes(bags: DataFrame, vocab: DataFrame) -> tuple[NaiveBayesModel, DataFrame]:
    """Fit on genre bags (genre, entity, tf) of one group with its vocabulary.

    Returns the model and the TF-IDF table it was fitted on.
    """
    labels = _labels(bags)
    n = len(labels)
    v = vocab.select("entity", "vocab_index", F.col("genres").alias("df"))
    vocab_size = v.count()
    v = v.withColumn("idf", F.log(F.lit(n + 1.0) / (F.col("df") + F.lit(1.0)))).select("entity", "vocab_index", "idf")
    tfidf = bags.select("genre", "entity", "tf").join(v, "entity").withColumn("tfidf", F.col("tf") * F.col("idf"))
    totals = bounded_broadcast(tfidf.groupBy("genre").agg(F.sum("tfidf").alias("W")), MAX_LABELS)
    label_map = F.create_map(*[x for i, g in enumerate(labels) for x in (F.lit(g), F.lit(i))])
    dense = v.withColumn("genre", F.explode(F.array(*[F.lit(g) for g in labels])))
    theta = (
        dense.join(tfidf.select("genre", "entity", "tfidf"), ["genre", "entity"], "left")
        .select(
            "genre",
            label_map[F.col("genre")].cast("int").alias("genre_id"),
            "entity",
            "idf",
            F.coalesce("tfidf", F.lit(0.0)).alias("weight"),
        )
        .join(totals, "genre", "left")
        .withColumn(
            "theta",
            F.log((F.col("weight") + F.lit(1.0)) / (F.coalesce("W", F.lit(0.0)) + F.lit(float(vocab_size)))),
        )
        .drop("W")
    )
    model = NaiveBayesModel(v, theta, labels, n, vocab_size)
    return model, tfidf.select("genre", "entity", "tf", "idf", "tfidf")


def softmax_rank(scores: DataFrame, key: list[str], score: str = "log_score", top: int = TOP_GENRES) -> DataFrame:
    """Probability (softmax over all genres of a key) and rank 1..top, ties by genre ascending."""
    wk = Window.partitionBy(*key)
    m = F.max(score).over(wk)
    e = F.exp(F.col(score) - m)
    prob = scores.withColumn("__e", e).withColumn("probability", F.col("__e") / F.sum("__e").over(wk)).drop("__e")
    wr = Window.partitionBy(*key).orderBy(F.col("probability").desc(), F.col("genre").asc())
    return prob.withColumn("rank", F.row_number().over(wr).cast("int")).where(F.col("rank") <= top)


def query_features(q_stats: DataFrame, model: NaiveBayesModel, raw_tf: bool = False) -> DataFrame:
    """Strong query entities, each once, weighted by training idf (or 1)."""
    kept = q_stats.where("strong").select("query_id", "entity")
    known = kept.join(model.vocabulary.select("entity", "idf"), "entity")
    return known.select("query_id", "entity", (F.lit(1.0) if raw_tf else F.col("idf")).alias("x"))


def classify(q_stats: DataFrame, analysed: DataFrame, model: NaiveBayesModel, raw_tf: bool = False,
             top: int = TOP_GENRES) -> DataFrame:
    """Genre ranking per analysed query: rank, genre, log_score, probability."""
    sc = model.scores(query_features(q_stats, model, raw_tf), ["query_id"], analysed)
    return softmax_rank(sc, ["query_id"], top=top).select("query_id", "rank", "genre", "log_score", "probability")


def relative_scores(q_stats: DataFrame, analysed: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """1 - log_score / (sum of the query's log_scores), for every genre."""
    sc = model.scores(query_features(q_stats, model), ["query_id"], analysed)
    total = F.sum("log_score").over(Window.partitionBy("query_id"))
    return sc.withColumn(
        "relative", F.when(total != 0, F.lit(1.0) - F.col("log_score") / total)
    ).select("query_id", "genre", "log_score", "relative")


def evaluate(bags: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Weighted F1 and accuracy of labelled bags (split, genre, entity, tf) under ``model``."""
    known_labels = F.array(*[F.lit(g) for g in model.labels])
    genres = bags.select("split", "genre").distinct().withColumn("known", F.array_contains(known_labels, F.col("genre")))
    skipped = genres.groupBy("split").agg(F.count_if(~F.col("known")).alias("skipped"))
    feats = bags.join(model.vocabulary.select("entity", "idf"), "entity").select(
        "split", F.col("genre").alias("true_genre"), "entity", (F.col("tf") * F.col("idf")).alias("x")
    )
    universe = genres.where("known").select("split", F.col("genre").alias("true_genre"))
    sc = model.scores(feats, ["split", "true_genre"], universe)
    w = Window.partitionBy("split", "true_genre").orderBy(F.col("log_score").desc(), F.col("genre").asc())
    pred = sc.withColumn("__r", F.row_number().over(w)).where("__r = 1").select(
        "split", "true_genre", F.col("genre").alias("pred")
    )
    per_genre_true = pred.groupBy("split", F.col("true_genre").alias("g")).agg(
        F.count(F.lit(1)).alias("actual"), F.count_if(F.col("true_genre") == F.col("pred")).alias("tp")
    )
    per_genre_pred = pred.groupBy("split", F.col("pred").alias("g")).agg(F.count(F.lit(1)).alias("predicted"))
    f1 = per_genre_true.join(per_genre_pred, ["split", "g"], "left").withColumn(
        "f1", F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (F.col("actual") + F.col("predicted"))).otherwise(0.0)
    )
    summary = f1.groupBy("split").agg(
        F.sum("actual").alias("rows"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("f1") * F.col("actual")).alias("__wf1"),
    ).join(skipped, "split", "right")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    metrics = summary.select(
        "split", rows.alias("rows"), F.col("skipped").cast("bigint").alias("skipped"),
        F.explode(F.array(
            F.struct(F.lit("weighted_f1").alias("metric"), (F.col("__wf1") / F.col("rows")).alias("value")),
            F.struct(F.lit("accuracy").alias("metric"), (F.col("correct") / F.col("rows")).alias("value")),
        )).alias("m"),
    )
    return metrics.select("split", "m.metric", F.col("m.value").cast("double").alias("value"), "rows", "skipped")


# --- random forest --------------------------------------------------------------

def to_vectors(entries: DataFrame, keys: DataFrame, size: int, path: str, index: str = "vocab_index", value: str = "x") -> DataFrame:
    """The rows of ``keys``, each with the sparse vector ``features`` of its (index, value) rows in ``entries``.

    Keys without entries get a vector of zeros. Spark SQL puts the vectors
    together in the form in which Parquet holds them; they are written to the
    new folder ``path`` and read back as vectors, so no Python runs on
    executors. A vector holds at most ``size`` entries, the capped vocabulary.
    """
    pair = F.struct(F.col(index).cast("int").alias("i"), F.col(value).cast("double").alias("v"))
    pairs = entries.groupBy(*keys.columns).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    held = F.coalesce("pairs", F.array().cast("array<struct<i:int,v:double>>"))
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(size).cast("int").alias("size"),
        held["i"].alias("indices"), held["v"].alias("values"))
    keys.join(pairs, keys.columns, "left").select(*keys.columns, sparse.alias("features")).write.parquet(path)
    schema = StructType([*keys.schema.fields, StructField("features", VectorUDT())])
    return keys.sparkSession.read.schema(schema).parquet(path)


def fit_forest(tfidf_min_tf: DataFrame, vocab: DataFrame, path: str, seed: int = 42, num_trees: int = 20, max_depth: int = 5):
    """Random forest on per-genre TF-IDF vectors, kept in the new folder ``path``; returns (model, labels, size)."""
    labels = _labels(tfidf_min_tf)
    size = vocab.count()
    rows = tfidf_min_tf.join(vocab.select("entity", "vocab_index"), "entity").select(
        "genre", "vocab_index", F.col("tfidf").alias("x")
    )
    label_map = F.create_map(*[x for i, g in enumerate(labels) for x in (F.lit(g), F.lit(float(i)))])
    train = to_vectors(rows, rows.select("genre").distinct(), size, path).withColumn("label", label_map[F.col("genre")])
    rf = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, impurity="gini", maxBins=32, seed=seed,
        featuresCol="features", labelCol="label",
    )
    return rf.fit(train), labels, size


def forest_features(model, tfidf_min_tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """The entities that the forest's trees ask for, with their place in its vectors and their training idf."""
    used = [int(i) for i in model.featureImportances.indices]
    weights = tfidf_min_tf.select("entity", "idf").distinct()
    return vocab.where(F.col("vocab_index").isin(used)).select("entity", "vocab_index").join(weights, "entity")


def forest_scores(model, labels: list[str], vectors: DataFrame, key: list[str]) -> DataFrame:
    """Raw forest score per key and genre (sum over trees of the leaf's class share)."""
    from pyspark.ml.functions import vector_to_array

    pred = model.transform(vectors).select(*key, vector_to_array("rawPrediction").alias("raw"))
    names = F.array(*[F.lit(g) for g in labels])
    return pred.select(*key, F.posexplode("raw").alias("i", "score")).select(
        *key, F.element_at(names, F.col("i") + 1).alias("genre"), "score"
    )


def rank_scores(scores: DataFrame, key: list[str], top: int = 3) -> DataFrame:
    total = F.sum("score").over(Window.partitionBy(*key))
    w = Window.partitionBy(*key).orderBy(F.col("score").desc(), F.col("genre").asc())
    return scores.withColumn("relative", F.lit(1.0) - F.col("score") / total).withColumn(
        "rank", F.row_number().over(w).cast("int")
    ).where(F.col("rank") <= top)


__all__ = [
    "NaiveBayesModel", "fit_naive_bayes", "classify", "relative_scores", "evaluate",
    "fit_forest", "forest_scores", "forest_features", "rank_scores", "to_vectors",
]


def cross_validate_nb(facts: DataFrame, folds: int, grid: list[tuple[int, int]], cap: int = VOCAB_CAP) -> DataFrame:
    """Held-out accuracy of Naive Bayes for every (min_tf, min_df) setting and fold, in one keyed job.

    ``facts`` carries a ``fold`` column (0..folds-1, drawn by review). Counts
    are aggregated per (fold, genre, entity) once; the training counts of a
    held-out fold are the totals minus that fold, so raw facts are never
    replicated, only aggregates, once per setting. A setting keeps training
    (genre, entity) counts of at least ``min_tf`` and entities found in at
    least ``min_df`` genres. Held-out bags are scored with the sparse form
    ``-ln N + sum x ln(w + 1) - (sum x) ln(W + V)``, so no dense theta table is
    built. Returns min_tf, min_df, fold, accuracy, rows.
    """
    from genrelens.operators.ranking import rank_in_groups

    per_fold = facts.groupBy("fold", "genre", "entity").agg(F.count(F.lit(1)).alias("tf_h"))
    total = per_fold.groupBy("genre", "entity").agg(F.sum("tf_h").alias("tf_all"))
    held = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("h")
    train = (
        total.select("genre", "entity", "tf_all", held)
        .join(per_fold.withColumnRenamed("fold", "h"), ["h", "genre", "entity"], "left")
        .select("h", "genre", "entity", (F.col("tf_all") - F.coalesce("tf_h", F.lit(0))).alias("tf"))
        .where(F.col("tf") > 0)
    )
    settings = F.explode(F.array(*[F.struct(F.lit(a).alias("min_tf"), F.lit(b).alias("min_df")) for a, b in grid]))
    key = ["min_tf", "min_df", "h"]
    tr = train.select("*", settings.alias("s")).select("s.min_tf", "s.min_df", "h", "genre", "entity", "tf") \
        .where(F.col("tf") >= F.col("min_tf"))
    ent = tr.groupBy(*key, "entity").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")) \
        .where(F.col("df") >= F.col("min_df"))
    ent = rank_in_groups(ent, key, [F.col("total").desc(), F.col("entity").asc()], out="vi").where(F.col("vi") < cap)
    tr = tr.join(ent.select(*key, "entity", "df"), key + ["entity"])
    groups = tr.groupBy(*key).agg(F.countDistinct("genre").alias("n"), F.countDistinct("entity").alias("v"))
    voc = ent.select(*key, "entity", "df").join(groups, key).withColumn(
        "idf", F.log((F.col("n") + F.lit(1.0)) / (F.col("df") + F.lit(1.0))))
    w = tr.join(voc.select(*key, "entity", "idf"), key + ["entity"]).withColumn("w", F.col("tf") * F.col("idf"))
    wt = w.groupBy(*key, "genre").agg(F.sum("w").alias("W"))
    model_genres = tr.select(*key, "genre").distinct().join(wt, key + ["genre"], "left").join(groups, key)
    test = per_fold.select(F.col("fold").alias("h"), F.col("genre").alias("true_genre"), "entity",
                           F.col("tf_h").alias("tf"))
    feats = test.join(voc.select(*key, "entity", "idf"), ["h", "entity"]).withColumn("x", F.col("tf") * F.col("idf"))
    s2 = feats.groupBy(*key, "true_genre").agg(F.sum("x").alias("sx"))
    s1 = feats.join(w.select(*key, "entity", "genre", "w"), key + ["entity"]).groupBy(*key, "true_genre", "genre") \
        .agg(F.sum(F.col("x") * F.log(F.col("w") + F.lit(1.0))).alias("s1"))
    known = test.select("h", "true_genre").distinct().join(model_genres.select(*key, F.col("genre").alias("true_genre")),
                                                             ["h", "true_genre"])
    pairs = known.join(model_genres, key).join(s1, key + ["true_genre", "genre"], "left") \
        .join(s2, key + ["true_genre"], "left")
    score = (-F.log(F.col("n").cast("double")) + F.coalesce("s1", F.lit(0.0))
             - F.coalesce("sx", F.lit(0.0)) * F.log(F.coalesce("W", F.lit(0.0)) + F.col("v")))
    wr = Window.partitionBy(*key, "true_genre").orderBy(F.col("log_score").desc(), F.col("genre").asc())
    pred = pairs.withColumn("log_score", score).withColumn("r", F.row_number().over(wr)).where("r = 1")
    return pred.groupBy(*key).agg(
        F.avg((F.col("genre") == F.col("true_genre")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    ).select("min_tf", "min_df", F.col("h").cast("int").alias("fold"), "accuracy", "rows")
