"""One job per report or model: each takes ``(spark, source_dir, **parameters)``.

``source_dir`` is a folder of input tables (see ``genrelens.sources.tables``).
Jobs that write (stages, models, stores, work lists) write below the
workspace of that folder, in the shared checkpoint folder of the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.functions.text import entity_from_name, joined_lines, normalize_name, review_key
from genrelens.operators import classify as C
from genrelens.operators import health as H
from genrelens.operators import labels as L
from genrelens.operators import matching as X
from genrelens.operators import mentions as M
from genrelens.operators import profiles as P
from genrelens.operators import queries as Q
from genrelens.operators.folds import fold_average
from genrelens.plans import stages as S
from genrelens.session import Workspace, checkpointed, path_exists
from genrelens.sources.manifests import Manifests
from genrelens.sources.stages import append_documents, digest, read_stage, with_emptied, write_stage
from genrelens.sources.tables import Tables

TRAIN_COLLECTION = "reviews"
TEST_COLLECTION = "test_reviews"
TRAIN_ORIENTATION = "pos"
FOREST_SCHEMA = "tree int, depth int, nodes int, num_features bigint, num_classes int"
CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _ws(spark: SparkSession, source_dir: str) -> Workspace:
    return S.workspace(spark, source_dir)


# --- analyzer rows ---------------------------------------------------------------

def mention_sentiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sentiment per analyzer entity row: score x magnitude, bad factors as 0."""
    return M.mention_sentiments(Tables(spark, source_dir).analyzer_entities)


def normalized_entity_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw entity name with its normalised form, trimmed entity and row count."""
    ents = Tables(spark, source_dir).analyzer_entities.dropDuplicates(["call_id", "entity_pos"])
    return ents.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).select(
        "name", normalize_name("name").alias("normalized"), entity_from_name("name").alias("entity"), "rows"
    )


def entity_lemmas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Noun lemma of every distinct normalised entity form."""
    t = Tables(spark, source_dir)
    forms = t.analyzer_entities.select(entity_from_name("name").alias("form"))
    return M.entity_lemmas(forms, t.noun_index, t.lemma_exceptions, t.suffix_rules)


def review_file_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collection, orientation, review id, rating, length and lines of every review file.

    Files whose names yield no review id are written to ``bad_paths``.
    """
    t = Tables(spark, source_dir)
    ws = _ws(spark, source_dir)
    write_stage(S.unkeyed_review_files(t.review_files), ws.path("bad_paths"))
    k = review_key("path")
    text = F.col("text")
    lines = F.when(F.length(text) == 0, F.lit(0)).otherwise(F.size(F.split(text, "\n", -1)))
    return t.review_files.select(
        "path", k["collection"].alias("collection"), k["orientation"].alias("orientation"),
        k["review_id"].alias("review_id"), k["rating"].alias("rating"),
        F.length(text).cast("bigint").alias("n_chars"), lines.cast("int").alias("lines"),
    )


def read_reviews_joined(spark: SparkSession, source_dir: str, collection: str = TRAIN_COLLECTION,
                        orientation: str = TRAIN_ORIENTATION, n: int = 100) -> DataFrame:
    """The first n review files of a folder by review id, lines joined by single spaces."""
    t = Tables(spark, source_dir)
    k = review_key("path")
    files = t.review_files.select("path", "text", k.alias("k")).where(
        (F.col("k.collection") == collection) & (F.col("k.orientation") == orientation)
        & F.col("k.review_id").isNotNull()
    )
    top = files.orderBy(F.col("k.review_id"), F.col("path")).limit(n)
    return top.select(F.col("k.review_id").alias("doc_id"), "path", joined_lines("text").alias("text"))


# --- stages ----------------------------------------------------------------------

def build_mentions(spark: SparkSession, source_dir: str, collection: str | None = None,
                   orientation: str | None = None) -> DataFrame:
    return S.build_mentions(spark, source_dir, collection, orientation)


def build_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.build_facts(spark, source_dir)


def build_profiles(spark: SparkSession, source_dir: str, collection: str | None = None,
                   orientation: str | None = None) -> DataFrame:
    return S.build_profiles(spark, source_dir, collection, orientation)


def _facts(spark, source_dir) -> DataFrame:
    return S.facts_stage(spark, source_dir)


def _stats(spark, source_dir) -> tuple[DataFrame, DataFrame]:
    """Statistics of genres and entities, and the vocabulary."""
    return S.stats_stage(spark, source_dir)


def _profiles(spark, source_dir) -> DataFrame:
    return S.profiles_stage(spark, source_dir)


# --- labels ----------------------------------------------------------------------

def decoded_genre_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct label line with its decoded genres; NA counts per file are written beside."""
    decoded = L.decoded_labels(Tables(spark, source_dir).label_rows)
    write_stage(L.na_counts(decoded), _ws(spark, source_dir).path("label_na_counts"))
    return decoded


def label_rows_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label lines with copy numbers and reasons; valid rows and the quarantine are written apart."""
    ws = _ws(spark, source_dir)
    rows = L.validated_label_rows(Tables(spark, source_dir).label_rows)
    path = ws.path("label_rows_checked")
    write_stage(rows, path)
    checked = read_stage(spark, path)
    write_stage(checked.where("valid").drop("valid", "reasons"), ws.path("label_rows_clean"))
    write_stage(checked.where("NOT valid"), ws.path("label_rows_quarantine"))
    return checked


def label_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.label_row_ids(Tables(spark, source_dir).label_rows)


def pair_reviews_labels_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return L.pair_by_position(t.review_files, t.label_rows)


def label_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return L.coverage_report(t.review_files, t.label_rows)


def genre_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.genre_domain(L.decoded_labels(Tables(spark, source_dir).label_rows))


def film_genre_reviews(spark: SparkSession, source_dir: str, genre: str = "Horror",
                       film_id: str | None = None) -> DataFrame:
    t = Tables(spark, source_dir)
    # decode once: a filter on the decoded list would otherwise be pushed into the decoder
    decoded = checkpointed(L.decoded_labels(t.label_rows))
    return L.film_genre_reviews(decoded, t.review_files, genre, film_id)


# --- weights and statistics --------------------------------------------------------

def entity_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stats(spark, source_dir)[1]


def genre_tfidf(spark: SparkSession, source_dir: str, min_doc_freq: int = 0) -> DataFrame:
    return P.genre_tfidf(*_stats(spark, source_dir), min_doc_freq)


def genre_tfidf_min_tf(spark: SparkSession, source_dir: str, min_tf: float = 0.01) -> DataFrame:
    return P.genre_tfidf_min_tf(*_stats(spark, source_dir), min_tf)


def term_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.term_weights(*_stats(spark, source_dir))


def genre_bags(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.genre_bags(_stats(spark, source_dir)[0])


def hashed_term_counts(spark: SparkSession, source_dir: str, num_features: int = 1024) -> DataFrame:
    return P.hashed_term_counts(_facts(spark, source_dir), num_features)


def entity_sentiment_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.sentiment_report(_stats(spark, source_dir)[0])


def genre_sentiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.genre_sentiment_summary(_facts(spark, source_dir))


def approx_genre_entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_genre_entity_counts(_facts(spark, source_dir))


def top_genre_entities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return P.top_genre_entities(_profiles(spark, source_dir), k)


def genre_stat_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.genre_stat_lists(_profiles(spark, source_dir))


def most_positive_mentions(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return P.most_positive_mentions(_facts(spark, source_dir), k)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = _facts(spark, source_dir)
    return P.stage_row_counts(
        S.mentions_stage(spark, source_dir), facts, _stats(spark, source_dir)[0], _profiles(spark, source_dir)
    )


# --- folds -------------------------------------------------------------------------

def merge_duplicate_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review and entity: the running pairwise average in mention order, the mean and the count."""
    m = S.mentions_stage(spark, source_dir)
    key = ["collection", "orientation", "review_id", "entity"]
    fold = fold_average(m, key, ["entity_pos"], out="fold_sentiment")
    return fold.select(*key, "fold_sentiment", (F.col("total") / F.col("n")).alias("mean_sentiment"), F.col("n").alias("mentions"))


def genre_merged_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre and entity: the running pairwise average over reviews, then mention order."""
    f = _facts(spark, source_dir)
    key = ["collection", "orientation", "genre", "entity"]
    fold = fold_average(f, key, ["review_id", "entity_pos"], out="sentiment")
    return fold.select(*key, "sentiment", F.col("n").alias("facts"))


# --- mention lists ---------------------------------------------------------------------

def _mention_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    keyed = L.review_ids(t.review_files)
    analysed = keyed.join(
        M.current_calls(t.analyzer_calls, ["review_path"]).withColumnRenamed("review_path", "path"), "path"
    ).select("collection", "orientation", "review_id").distinct()
    m = S.mentions_stage(spark, source_dir)
    lists = m.groupBy("collection", "orientation", "review_id").agg(
        F.array_sort(F.collect_list(F.struct("entity_pos", "entity", "sentiment"))).alias("__m")
    )
    return analysed.join(lists, ["collection", "orientation", "review_id"], "left").select(
        "collection", "orientation", "review_id",
        F.coalesce(
            F.transform("__m", lambda s: F.struct(s["entity"].alias("entity"), s["sentiment"].alias("sentiment"))),
            F.array().cast("array<struct<entity:string,sentiment:double>>"),
        ).alias("mentions"),
    )


def review_mention_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per analysed review with its (entity, sentiment) list in mention order, written as Parquet."""
    path = _ws(spark, source_dir).path("mention_lists")
    write_stage(_mention_lists(spark, source_dir), path)
    return read_stage(spark, path, ["collection", "orientation", "review_id", "mentions"])


def dump_mentions_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mention lists as one JSON object per line, written as a text folder."""
    lists = _mention_lists(spark, source_dir)
    lines = lists.select(
        "collection", "orientation", "review_id",
        F.to_json(F.struct("collection", "orientation", "review_id", "mentions")).alias("line"),
    )
    path = _ws(spark, source_dir).path("mentions_json")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


# --- query texts -------------------------------------------------------------------------

def _query_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.query_mentions_stage(spark, source_dir)


def _analysed_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries with at least one listed text that has an OK call."""
    t = Tables(spark, source_dir)
    texts = t.query_texts.select("query_id", "text_no").distinct()
    return M.current_calls(t.analyzer_calls, ["query_id", "text_no"]).join(texts, ["query_id", "text_no"]) \
        .select("query_id").distinct()


def query_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _query_mentions(spark, source_dir)


def query_entity_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.query_entity_stats(_query_mentions(spark, source_dir)).drop("tst_hist")


def query_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.query_summaries(_query_mentions(spark, source_dir))


def pooled_query_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.pooled_query_sentiment(_query_mentions(spark, source_dir))


# --- Naive Bayes -----------------------------------------------------------------------------

def _train_group(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _facts(spark, source_dir)
    return f.where((F.col("collection") == TRAIN_COLLECTION) & (F.col("orientation") == TRAIN_ORIENTATION))


def _train_stats(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> list[DataFrame]:
    """Statistics and vocabulary of the training bags."""
    return [df.where((F.col("collection") == TRAIN_COLLECTION) & (F.col("orientation") == TRAIN_ORIENTATION))
            for df in S.stats_stage(spark, source_dir, ws)]


def train_genre_classifier(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Fit Naive Bayes on the training bags; save the model folder and the TF-IDF table beside it."""
    ws = ws or _ws(spark, source_dir)
    with Manifests(ws).building("classifier", S.LABELLED_INPUTS) as entry:
        stats, vocabulary = _train_stats(spark, source_dir, ws)
        model, tfidf = C.fit_naive_bayes(stats.select("genre", "entity", "tf"), vocabulary)
        entry["written"] = model.save(ws.path("model", "naive_bayes"))
        write_stage(tfidf, ws.path("model", "naive_bayes_tfidf"))
    return C.NaiveBayesModel.load(spark, ws.path("model", "naive_bayes")).theta.select(*C.THETA_COLS)


def saved_classifier(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> C.NaiveBayesModel:
    """The saved genre classifier; trained first where missing or out of date."""
    ws = ws or _ws(spark, source_dir)
    if not Manifests(ws).is_current("classifier", S.LABELLED_INPUTS):
        train_genre_classifier(spark, source_dir, ws)
    return C.NaiveBayesModel.load(spark, ws.path("model", "naive_bayes"))


def genre_label_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """genre_id of the training bags of each orientation, most frequent first, then by name."""
    f = _facts(spark, source_dir).where(F.col("collection") == TRAIN_COLLECTION)
    bags = f.select("orientation", "genre").distinct()
    from pyspark.sql import Window

    w = Window.partitionBy("orientation").orderBy(F.col("genre").asc())
    return bags.withColumn("genre_id", (F.row_number().over(w) - 1).cast("int")).select(
        "orientation", "genre", "genre_id"
    )


def classify_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine best genres of every analysed query by the saved Naive Bayes model."""
    qs = Q.query_entity_stats(_query_mentions(spark, source_dir))
    return C.classify(qs, _analysed_queries(spark, source_dir), saved_classifier(spark, source_dir))


def classify_texts_raw_tf(spark: SparkSession, source_dir: str) -> DataFrame:
    qs = Q.query_entity_stats(_query_mentions(spark, source_dir))
    return C.classify(qs, _analysed_queries(spark, source_dir), saved_classifier(spark, source_dir), raw_tf=True)


def relative_genre_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    qs = Q.query_entity_stats(_query_mentions(spark, source_dir))
    return C.relative_scores(qs, _analysed_queries(spark, source_dir), saved_classifier(spark, source_dir))


def _labelled_bags(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _facts(spark, source_dir).where(F.col("orientation") == TRAIN_ORIENTATION)
    split = F.when(F.col("collection") == TRAIN_COLLECTION, "train").when(F.col("collection") == TEST_COLLECTION, "test")
    return f.withColumn("split", split).where(F.col("split").isNotNull()).groupBy("split", "genre", "entity").agg(
        F.count(F.lit(1)).alias("tf")
    )


def evaluate_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the Naive Bayes model on training and test genre bags."""
    return C.evaluate(_labelled_bags(spark, source_dir), saved_classifier(spark, source_dir))


def save_reload_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the trained model to another folder, load it back, and check that it is the same and ranks alike."""
    ws = _ws(spark, source_dir)
    model = saved_classifier(spark, source_dir)
    path = ws.path("model", "naive_bayes_copy")
    equal = model.save(path) == digest(model.theta)
    copy = C.NaiveBayesModel.load(spark, path)
    equal = equal and digest(copy.theta) == digest(model.theta) and digest(copy.vocabulary) == digest(model.vocabulary)
    qs = Q.query_entity_stats(_query_mentions(spark, source_dir))
    analysed = _analysed_queries(spark, source_dir)
    before = C.classify(qs, analysed, model).select("query_id", "rank", F.col("genre").alias("g0"), F.col("probability").alias("p0"))
    # sums of the same numbers can differ in the last bit from run to run
    same = (F.col("genre") == F.col("g0")) & (F.abs(F.col("probability") - F.col("p0")) <= 1e-12) & F.lit(equal)
    return C.classify(qs, analysed, copy).join(before, ["query_id", "rank"], "full").select(
        "query_id", "rank", "genre", "probability", F.coalesce(same, F.lit(False)).alias("same"))


# --- random forest -------------------------------------------------------------------------------

def train_forest_classifier(spark: SparkSession, source_dir: str, seed: int = 42, ws: Workspace | None = None) -> DataFrame:
    """Fit the random forest (20 trees, depth 5, Gini, 32 bins) and save it with its labels and features.

    Returns one row per tree (depth, nodes) with the feature and class counts.
    """
    ws = ws or _ws(spark, source_dir)
    with Manifests(ws).building("forest", S.LABELLED_INPUTS) as entry:
        stats, vocabulary = _train_stats(spark, source_dir, ws)
        tf = P.genre_tfidf_min_tf(stats, vocabulary, 0.01)
        model, labels, size = C.fit_forest(tf, vocabulary, ws.scratch("forest_vectors"), seed=seed)
        model.write().overwrite().save(ws.path("model", "forest"))
        write_stage(C.forest_features(model, tf, vocabulary), ws.path("model", "forest_features"))
        names = spark.createDataFrame([(g, i, size) for i, g in enumerate(labels)], "genre string, genre_id int, size bigint")
        write_stage(names.coalesce(1), ws.path("model", "forest_labels"))
        trees = [(i, t.depth, t.numNodes, size, len(labels)) for i, t in enumerate(model.trees)]
        rows = spark.createDataFrame(trees, FOREST_SCHEMA)
        entry["written"] = write_stage(rows.coalesce(1), ws.path("model", "forest_trees"))
        entry["seed"] = seed
    return read_stage(spark, ws.path("model", "forest_trees"), schema=FOREST_SCHEMA)


def _forest(spark: SparkSession, source_dir: str, seed: int = 42):
    """The saved forest (fitted first where missing or out of date), its labels, size and features."""
    from pyspark.ml.classification import RandomForestClassificationModel

    ws = _ws(spark, source_dir)
    held = Manifests(ws)
    if not held.is_current("forest", S.LABELLED_INPUTS) or held.entries("forest")[0]["seed"] != seed:
        train_forest_classifier(spark, source_dir, seed)
    model = RandomForestClassificationModel.load(ws.path("model", "forest"))
    lab = spark.read.parquet(ws.path("model", "forest_labels")).orderBy("genre_id").collect()
    features = read_stage(spark, ws.path("model", "forest_features"))
    return model, [r.genre for r in lab], int(lab[0]["size"]), features


def classify_texts_forest(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """The three best genres of every query by the forest's raw vote score."""
    model, labels, size, features = _forest(spark, source_dir, seed)
    qs = Q.query_entity_stats(_query_mentions(spark, source_dir))
    kept = qs.where("strong").select("query_id", "entity").join(features, "entity").select(
        "query_id", "vocab_index", F.col("idf").alias("x"))
    analysed = _analysed_queries(spark, source_dir)
    vec = C.to_vectors(kept, analysed, size, _ws(spark, source_dir).scratch("query_vectors"))
    scores = C.forest_scores(model, labels, vec, ["query_id"])
    return C.rank_scores(scores, ["query_id"], 3).select("query_id", "rank", "genre", "score", "relative")


def evaluate_forest(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of the forest on training and test genre bags (features: tf x forest idf).

    Bags of genres that the forest was not trained on are not scored; ``skipped`` counts them.
    """
    model, labels, size, features = _forest(spark, source_dir, seed)
    bags = _labelled_bags(spark, source_dir)
    genres = bags.select("split", F.col("genre").alias("true_genre")).distinct()
    feats = bags.join(features, "entity").select(
        "split", F.col("genre").alias("true_genre"), "vocab_index", (F.col("tf") * F.col("idf")).alias("x"))
    known = C.to_vectors(feats, genres.where(F.col("true_genre").isin(labels)), size, _ws(spark, source_dir).scratch("bag_vectors"))
    pred = P.top_per_group(C.forest_scores(model, labels, known, ["split", "true_genre"]), ["split", "true_genre"],
                           [F.col("score").desc(), F.col("genre").asc()], 1)
    hits = pred.select("split", "true_genre", (F.col("genre") == F.col("true_genre")).alias("hit"))
    return genres.join(hits, ["split", "true_genre"], "left").groupBy("split").agg(
        F.avg(F.col("hit").cast("double")).alias("value"), F.count("hit").alias("rows"), F.count_if(F.col("hit").isNull()).alias("skipped"),
    ).select("split", F.lit("accuracy").alias("metric"), "value", "rows", "skipped")


# --- matching ---------------------------------------------------------------------------------------

def _q_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.query_entity_stats(_query_mentions(spark, source_dir))


def match_texts_gaussian(spark: SparkSession, source_dir: str, then_by: list[str] | None = None) -> DataFrame:
    return X.gaussian_matches(_q_stats(spark, source_dir), _profiles(spark, source_dir), then_by)


def match_texts_histogram(spark: SparkSession, source_dir: str, then_by: list[str] | None = None) -> DataFrame:
    return X.histogram_matches(_q_stats(spark, source_dir), _profiles(spark, source_dir), then_by)


def match_texts_premerged(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.premerged_matches(Q.pooled_query_sentiment(_query_mentions(spark, source_dir)),
                               _profiles(spark, source_dir))


def weighted_match_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.weighted_scores(_q_stats(spark, source_dir), _profiles(spark, source_dir))


def compare_orientations(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.compare_orientations(match_texts_gaussian(spark, source_dir, ["query_id", "collection", "genre", "entity"]))


def orientation_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.orientation_overlap(_profiles(spark, source_dir))


def top_match_entities(spark: SparkSession, source_dir: str, k: int = 100, method: str = "gaussian") -> DataFrame:
    match = match_texts_histogram if method == "histogram" else match_texts_gaussian
    return X.top_match_entities(match(spark, source_dir, ["query_id", *X.PROFILE_KEY]), k)


# --- profile stores ------------------------------------------------------------------------------------

def read_selected_profiles(spark: SparkSession, source_dir: str, genres: tuple[str, ...] = ("Drama", "Comedy"),
                           orientation: str = "pos", collection: str = TRAIN_COLLECTION) -> DataFrame:
    """Profiles of chosen genres, one orientation and collection, read from the stored partitions only."""
    _profiles(spark, source_dir)
    return S.read_profiles(spark, _ws(spark, source_dir).path("profiles"), list(genres), orientation, collection)


def write_profiles_partitioned(spark: SparkSession, source_dir: str, genres: tuple[str, ...] | None = None) -> DataFrame:
    """Write profiles (all genres, or the given ones) into the profile store; return the store."""
    prof = _profiles(spark, source_dir)
    if genres is not None:
        prof = prof.where(F.col("genre").isin(list(genres)))
    path = _ws(spark, source_dir).path("profile_store")
    if genres is not None and path_exists(spark, path):
        prof = with_emptied(prof, S.read_profiles(spark, path, list(genres)), S.PROFILE_KEY)
    write_stage(prof, path, S.PROFILE_KEY, replace_all=genres is None, cluster=True)
    return S.read_profiles(spark, path)


def append_profiles_store(spark: SparkSession, source_dir: str, collection: str = TRAIN_COLLECTION,
                          orientation: str = TRAIN_ORIENTATION, genre: str = "Drama",
                          fmt: str = "json", store: str | None = None) -> DataFrame:
    """Append one genre's profile rows as documents to an append-only store; return the appended rows."""
    prof = S.profiles_stage(spark, source_dir, None, collection, orientation).where(F.col("genre") == genre)
    docs = prof.select(
        "collection", "orientation", "genre", "entity", "tfidf", "vocab_index", "avg_sent", "std_sent",
        "sent_hist", F.current_timestamp().alias("appended_at"),
    )
    run = _ws(spark, source_dir).scratch("append")
    docs.write.mode("overwrite").parquet(run)
    appended = spark.read.parquet(run)
    append_documents(appended, store or _ws(spark, source_dir).path("document_store"), fmt)
    return appended


# --- analyzer log health ---------------------------------------------------------------------------------

def analyzer_call_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls, failures and outcome per text; failed texts with their last error are written apart."""
    t = Tables(spark, source_dir)
    out = H.call_outcomes(t.analyzer_calls, t.analyzer_entities)
    path = _ws(spark, source_dir).path("call_outcomes")
    write_stage(out, path)
    res = read_stage(spark, path)
    write_stage(res.where(F.col("outcome") == "failed").select(*H.TEXT_KEY, "calls", "last_error"),
                _ws(spark, source_dir).path("failed_texts"))
    return res


def pending_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts still needing an analyzer call and why; written as the next run's work list."""
    t = Tables(spark, source_dir)
    path = _ws(spark, source_dir).path("pending_analysis")
    write_stage(H.pending_analysis(t.review_files, t.query_texts, t.analyzer_calls), path)
    return read_stage(spark, path)


# --- legacy and incremental jobs ---------------------------------------------------------------------------

def build_legacy_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older profile: untrimmed, unlemmatised entities merged within a review by the
    pairwise running average, a mean per genre and entity, TF-IDF over the merged facts,
    no strength filter and no histogram; written one output per genre and orientation."""
    t = Tables(spark, source_dir)
    rows = M.review_mentions(t.review_files, t.analyzer_calls, t.analyzer_entities, t.noun_index,
                             t.lemma_exceptions, t.suffix_rules, lemmas=False)
    rows = rows.withColumn("entity", normalize_name("name"))
    key = ["collection", "orientation", "review_id", "entity"]
    merged = fold_average(rows, key, ["entity_pos"], out="sentiment").withColumn("entity_pos", F.lit(0))
    facts = L.fan_out(merged, L.review_labels(L.decoded_labels(t.label_rows)))
    stats = P.entity_stats(facts).persist()
    weights = P.tf_idf(stats, P.vocabulary(stats))
    out = weights.select("collection", "orientation", "genre", "entity", "tfidf", "vocab_index",
                         F.col("avg_sent").alias("sentiment"))
    path = _ws(spark, source_dir).path("legacy_profiles")
    write_stage(out, path, ["collection", "orientation", "genre"], cluster=True)
    stats.unpersist()
    return read_stage(spark, path, ["collection", "orientation", "genre", "entity", "tfidf", "vocab_index",
                                    "sentiment"])


def upsert_mentions(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Start from mentions of calls before ``cutoff``, merge the later calls by review; return the store."""
    from genrelens.plans import incremental as I

    t = Tables(spark, source_dir)
    ws = _ws(spark, source_dir)
    store = ws.scratch("mentions_store")
    calls = t.analyzer_calls
    early = calls.where(F.col("called_at") < F.lit(cutoff))
    I.write_mentions_store(spark, store, I.mentions_from_calls(t, early))
    late = calls.where(F.col("called_at") >= F.lit(cutoff))
    I.upsert_mentions(spark, store, t, late, calls, staging=ws.scratch("mentions_staging"))
    return I.read_mentions_store(spark, store).drop("bucket")


def incremental_profiles(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Profiles built from calls before ``cutoff``, refreshed with all calls; only changed genres rewritten."""
    from genrelens.plans import incremental as I

    t = Tables(spark, source_dir)
    ws = _ws(spark, source_dir)
    store = ws.scratch("profile_store")
    calls = t.analyzer_calls
    early = I.mentions_from_calls(t, calls.where(F.col("called_at") < F.lit(cutoff))).drop("call_id")
    write_stage(I.profiles_from_mentions(t, early), store, ["collection", "orientation", "genre"])
    after = _profiles(spark, source_dir)
    return I.refresh_profiles(spark, store, after, ws.scratch("profile_refresh"))


def cross_validate_classifier(spark: SparkSession, source_dir: str, folds: int = 3,
                              min_tf_grid: tuple[int, ...] = (1, 2), min_df_grid: tuple[int, ...] = (1, 2)) -> DataFrame:
    """k-fold cross-validation of the Naive Bayes classifier over minimum term and document frequency.

    Folds are drawn by review (a hash of the review id), so every genre keeps
    rows in each fold. For each fold and setting the model is fitted on the
    other folds' genre bags and scored on the held-out fold's bags, all
    settings and folds in one keyed job. Rows:
    one per setting and fold, plus the mean per setting (fold null) with the
    best setting by mean accuracy flagged.
    """
    facts = _train_group(spark, source_dir).withColumn(
        "fold", F.pmod(F.xxhash64("review_id"), F.lit(folds)).cast("int"))
    grid = [(a, b) for a in min_tf_grid for b in min_df_grid]
    df = checkpointed(C.cross_validate_nb(facts, folds, grid))
    mean = df.groupBy("min_tf", "min_df").agg(F.avg("accuracy").alias("accuracy"), F.sum("rows").alias("rows"))
    best = mean.orderBy(F.col("accuracy").desc(), "min_tf", "min_df").first()
    mean = mean.select("min_tf", "min_df", F.lit(None).cast("int").alias("fold"), "accuracy", "rows",
                       ((F.col("min_tf") == best.min_tf) & (F.col("min_df") == best.min_df)).alias("best"))
    return df.withColumn("best", F.lit(None).cast("boolean")).unionByName(mean)


def unkeyed_review_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review files whose names yield no review id, with the file name: they never enter the pipeline."""
    k = review_key("path")
    return S.unkeyed_review_files(Tables(spark, source_dir).review_files).select(
        "path", k["file_name"].alias("file_name"))


def label_na_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label file: distinct lines and lines whose payload decoded to ["NA"]."""
    return L.na_counts(L.decoded_labels(Tables(spark, source_dir).label_rows))
