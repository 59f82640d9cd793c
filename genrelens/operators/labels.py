"""Genre label lines: decoding, validation, numbering and their join with reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.functions.genres import NA_GENRE, genres_or_na, with_decoded_genres
from genrelens.functions.text import label_collection, label_orientation, review_key
from genrelens.operators.ranking import rank_in_groups
from genrelens.session import bounded_broadcast

LINE_COLS = ["label_file", "line_no", "review_index", "film_id", "genre"]
LABEL_FILE_NAME = r"^genres_(train|test)_urls_(pos|neg)\.csv\z"
FILM_ID = r"^[0-9]{7}\z"
# copies of one line are regenerated in chunks of this many rows, so a line
# logged a huge number of times is expanded by many tasks
COPY_CHUNK = 100_000


def decoded_labels(label_rows: DataFrame) -> DataFrame:
    """Distinct label lines with their genres decoded; unreadable payloads give ``["NA"]``."""
    lines = label_rows.select(*LINE_COLS).distinct()
    lines = with_decoded_genres(lines, "genre", "decoded")
    return lines.select(
        "label_file",
        "line_no",
        "review_index",
        "film_id",
        F.col("genre").alias("payload"),
        label_collection("label_file").alias("collection"),
        label_orientation("label_file").alias("orientation"),
        genres_or_na("decoded").alias("genres"),
    )


def na_counts(decoded: DataFrame) -> DataFrame:
    """Per label file: lines, and lines whose payload decoded to ``["NA"]``."""
    return decoded.groupBy("label_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("genres") == F.array(F.lit(NA_GENRE))).alias("na_lines"),
    )


def review_labels(decoded: DataFrame) -> DataFrame:
    """Genres of each labelled review: the line with the lowest ``line_no`` wins.

    Columns: collection, orientation, review_id, film_id, genres (repeats
    removed, order and case kept). ``min`` of a struct combines partially, so
    a review named by many lines costs no more than one.
    """
    keyed = decoded.where(
        F.col("collection").isNotNull() & F.col("orientation").isNotNull() & F.col("review_index").isNotNull()
    )
    best = keyed.groupBy("collection", "orientation", F.col("review_index").alias("review_id")).agg(
        F.min(F.struct("line_no", "payload", "film_id", "genres")).alias("line")
    )
    return best.select(
        "collection",
        "orientation",
        "review_id",
        F.col("line.film_id").alias("film_id"),
        F.array_distinct("line.genres").alias("genres"),
    )


def fan_out(mentions: DataFrame, labels: DataFrame) -> DataFrame:
    """One fact per mention and genre of its review; unlabelled reviews drop out."""
    return mentions.join(labels.select("collection", "orientation", "review_id", "genres"),
                         ["collection", "orientation", "review_id"]).select(
        "collection", "orientation", "review_id", "entity_pos",
        F.explode("genres").alias("genre"), "entity", "sentiment",
    )


def expand_copies(df: DataFrame, count_col: str, out: str = "copy_no") -> DataFrame:
    """One row per copy, numbered 1..count, generated in bounded chunks."""
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((F.col(count_col) - 1) / COPY_CHUNK).cast("bigint")))
    )
    chunks = chunks.repartition("__chunk", *[c for c in df.columns if c != count_col])
    lo = F.col("__chunk") * COPY_CHUNK + 1
    hi = F.least(F.col(count_col), (F.col("__chunk") + 1) * COPY_CHUNK)
    expanded = chunks.withColumn(out, F.explode(F.sequence(lo, hi)))
    return expanded.withColumn(out, F.col(out).cast("int")).drop("__chunk", count_col)


def validated_label_rows(label_rows: DataFrame) -> DataFrame:
    """Every stored label line with its copy number, validity and the reasons it is bad."""
    counted = label_rows.select(*LINE_COLS).groupBy(*LINE_COLS).agg(F.count(F.lit(1)).alias("__copies"))
    decoded = with_decoded_genres(counted, "genre", "decoded")
    rows = expand_copies(decoded, "__copies")
    payload = F.col("genre")
    no_payload = payload.isNull() | (payload == "") | (payload == "b''") | (payload == 'b""')
    checks = [
        ("duplicate_line", F.col("copy_no") > 1),
        ("no_index", F.col("review_index").isNull() | (F.col("review_index") < 1)),
        ("bad_film_id", F.col("film_id").isNull() | ~F.col("film_id").rlike(FILM_ID)),
        ("no_payload", no_payload),
        ("bad_payload", ~no_payload & F.col("decoded").isNull()),
        ("unknown_file", ~F.coalesce(F.col("label_file").rlike(LABEL_FILE_NAME), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return rows.select(
        "label_file", "line_no", "review_index", "film_id", F.col("genre").alias("payload"), "copy_no",
        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
    )


def label_row_ids(label_rows: DataFrame) -> DataFrame:
    """Dense row numbers per label file in line order, copies numbered consecutively.

    One row per (label_file, line_no): the first number, the copies, and
    whether the stored ``review_index`` equals that first number.
    """
    ranked = rank_in_groups(
        label_rows.select(*LINE_COLS),
        ["label_file"],
        [F.col("line_no").asc(), F.col("review_index").asc_nulls_first(), F.col("film_id").asc_nulls_first(),
         F.col("genre").asc_nulls_first()],
        out="row_no",
        start=1,
    )
    return ranked.groupBy("label_file", "line_no").agg(
        F.min("row_no").alias("first_row"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("review_index").alias("__ri"),
    ).select(
        "label_file", "line_no", "first_row", "copies",
        F.coalesce(F.col("__ri") == F.col("first_row"), F.lit(False)).alias("row_id_matches"),
    )


def review_ids(review_files: DataFrame) -> DataFrame:
    """Files with a review id: collection, orientation, review_id, path."""
    return (
        review_files.select("path")
        .withColumn("k", review_key("path"))
        .select("path", "k.collection", "k.orientation", "k.review_id")
        .where(F.col("review_id").isNotNull() & F.col("collection").isNotNull())
    )


def pair_by_position(review_files: DataFrame, label_rows: DataFrame) -> DataFrame:
    """The i-th review of a folder (by id) beside the i-th line of its label file (by line_no)."""
    reviews = rank_in_groups(
        review_ids(review_files), ["collection", "orientation"],
        [F.col("review_id").asc(), F.col("path").asc()], out="position", start=1,
    ).select("collection", "orientation", "position", "review_id")
    lines = label_rows.select(
        label_collection("label_file").alias("collection"),
        label_orientation("label_file").alias("orientation"),
        *LINE_COLS,
    ).where(F.col("collection").isNotNull() & F.col("orientation").isNotNull())
    lines = rank_in_groups(
        lines, ["collection", "orientation"],
        [F.col("line_no").asc(), F.col("review_index").asc_nulls_first(), F.col("film_id").asc_nulls_first(),
         F.col("genre").asc_nulls_first(), F.col("label_file").asc()],
        out="position", start=1,
    ).select("collection", "orientation", "position", "line_no", "review_index")
    key = ["collection", "orientation"]
    counts = (
        reviews.groupBy(*key).agg(F.count(F.lit(1)).alias("n_reviews"))
        .join(lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n_lines")), key, "full")
        .select(*key, (F.coalesce("n_reviews", F.lit(0)) == F.coalesce("n_lines", F.lit(0))).alias("counts_equal"))
    )
    paired = reviews.join(lines, key + ["position"], "full")
    return paired.join(bounded_broadcast(counts), key, "left").select(
        *key, "position", "review_id", "line_no", "review_index", "counts_equal",
        F.coalesce(F.col("review_id") == F.col("review_index"), F.lit(False)).alias("index_agrees"),
    )


def join_coverage(review_files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per collection and orientation: reviews, labelled and unlabelled reviews, orphan and duplicate lines."""
    key = ["collection", "orientation"]
    reviews = review_ids(review_files).select(*key, "review_id").distinct().withColumn("has_review", F.lit(True))
    keyed = decoded.where(
        F.col("collection").isNotNull() & F.col("orientation").isNotNull() & F.col("review_index").isNotNull()
    )
    stored = keyed.select(*key, F.col("review_index").alias("review_id"))
    # identical copies were removed by decoding; count the stored lines per key separately
    labels = keyed.groupBy(*key, F.col("review_index").alias("review_id")).agg(
        F.min(F.struct("line_no", "payload", "genres")).alias("line")
    ).withColumn("has_label", F.lit(True))
    both = reviews.join(labels, key + ["review_id"], "full")
    per_key = both.groupBy(*key).agg(
        F.count_if(F.col("has_review")).alias("reviews"),
        F.count_if(F.col("has_review") & F.col("has_label")).alias("labelled"),
        F.count_if(F.col("has_label")).alias("label_keys"),
        F.count_if(F.col("has_label") & F.col("has_review").isNull()).alias("orphan_labels"),
        F.count_if(F.col("has_review") & F.col("has_label")
                   & (F.col("line.genres") == F.array(F.lit(NA_GENRE)))).alias("na_labels"),
    )
    return per_key, stored


def coverage_report(review_files: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Reviews without labels and labels without reviews, per collection and orientation."""
    key = ["collection", "orientation"]
    per_key, _ = join_coverage(review_files, decoded_labels(label_rows))
    stored = label_rows.select(
        label_collection("label_file").alias("collection"),
        label_orientation("label_file").alias("orientation"),
        F.col("review_index").alias("review_id"),
    ).where(F.col("collection").isNotNull() & F.col("orientation").isNotNull() & F.col("review_id").isNotNull())
    dups = stored.groupBy(*key, "review_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.sum(F.col("n") - 1).alias("duplicate_lines")
    )
    return per_key.join(dups, key, "full").select(
        *key,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("reviews", "labelled")],
        (F.coalesce(F.col("reviews"), F.lit(0)) - F.coalesce(F.col("labelled"), F.lit(0))).cast("bigint")
        .alias("unlabelled_reviews"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("label_keys", "orphan_labels", "duplicate_lines", "na_labels")],
    )


def genre_domain(decoded: DataFrame) -> DataFrame:
    """Distinct genres per collection and orientation, with lines and films carrying each."""
    g = decoded.select("collection", "orientation", "label_file", "line_no", "review_index", "film_id",
                       "payload", F.explode(F.array_distinct("genres")).alias("genre"))
    return g.groupBy("collection", "orientation", "genre").agg(
        F.count(F.lit(1)).alias("label_lines"),
        F.countDistinct("film_id").alias("films"),
    ).select("collection", "orientation", "genre", F.lower("genre").alias("genre_lower"), "label_lines", "films")


def film_genre_reviews(
    decoded: DataFrame, review_files: DataFrame, genre: str | None = "Horror", film_id: str | None = None
) -> DataFrame:
    """Films with a genre (or one film): their genres, label lines and existing labelled reviews."""
    if film_id is not None:
        lines = decoded.where(F.col("film_id") == film_id)
    else:
        lines = decoded.where(F.array_contains("genres", genre))
    lines = lines.where(F.col("film_id").isNotNull())
    genres = (
        lines.select("film_id", F.explode("genres").alias("g")).distinct()
        .groupBy("film_id").agg(F.array_sort(F.collect_list("g")).alias("genres"))
    )
    n_lines = lines.groupBy("film_id").agg(F.count(F.lit(1)).alias("label_lines"))
    existing = review_ids(review_files).select(
        "collection", "orientation", F.col("review_id").alias("review_index")
    ).distinct()
    reviews = (
        lines.select("film_id", "collection", "orientation", "review_index").distinct()
        .join(existing, ["collection", "orientation", "review_index"])
        .groupBy("film_id").agg(F.count(F.lit(1)).alias("reviews"))
    )
    return genres.join(n_lines, "film_id").join(reviews, "film_id", "left").select(
        "film_id", "genres", "label_lines", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")
    )
