"""Paths, entity names and sentiment values as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review file is <collection>/<orientation>/<digits>_<rating>.txt; the review
# id is the number before the underscore plus one.
REVIEW_NAME = r"(?s)^([0-9]+)_(.*)\.txt\z"


def review_key(path: Column | str) -> Column:
    """Struct of collection, orientation, file name, review_id and rating of a review path.

    The last three path segments are collection, orientation and file name.
    A file name of digits, ``_``, anything and a final ``.txt`` gives
    ``review_id = digits + 1`` and, when the middle part is a whole number, a
    rating; any other name gives null for both (never 0).
    """
    path = F.col(path) if isinstance(path, str) else path
    segs = F.split(path, "/")
    n = F.size(segs)
    name = F.when(n >= 1, F.element_at(segs, -1))
    orientation = F.when(n >= 2, F.element_at(segs, -2))
    collection = F.when(n >= 3, F.element_at(segs, -3))
    matches = name.rlike(REVIEW_NAME)
    digits = F.regexp_extract(name, REVIEW_NAME, 1)
    rest = F.regexp_extract(name, REVIEW_NAME, 2)
    review_id = F.when(matches, F.try_add(_try_bigint(digits), F.lit(1)))
    rating = F.when(matches & rest.rlike(r"^[0-9]+\z"), _try_int(rest))
    return F.struct(
        collection.alias("collection"),
        orientation.alias("orientation"),
        name.alias("file_name"),
        review_id.alias("review_id"),
        rating.alias("rating"),
    )


def _try_bigint(c: Column) -> Column:
    return c.try_cast("bigint")


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def joined_lines(text: Column | str) -> Column:
    """The lines of a text joined by single spaces, without one final line break."""
    return F.regexp_replace(F.regexp_replace(text, r"(\r\n|\n)\z", ""), r"\r\n|\n|\r", " ")


def normalize_name(name: Column | str) -> Column:
    """Lower-case (Unicode rules), then delete every character but a-z and space."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(name), "[^a-z ]", "")


def entity_from_name(name: Column | str) -> Column:
    """The normalised name without leading and trailing spaces."""
    return F.trim(normalize_name(name))


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def mention_sentiment(score: Column | str = "score", magnitude: Column | str = "magnitude") -> Column:
    """score x magnitude, a null or NaN factor counting as 0; never null or NaN."""
    s = F.col(score) if isinstance(score, str) else score
    m = F.col(magnitude) if isinstance(magnitude, str) else magnitude
    s0 = F.when(_usable(s), s).otherwise(F.lit(0.0))
    m0 = F.when(_usable(m), m).otherwise(F.lit(0.0))
    return (s0 * m0).cast("double")


def sentiment_defaulted(score: Column | str = "score", magnitude: Column | str = "magnitude") -> Column:
    """True when either factor of the sentiment was replaced by 0."""
    s = F.col(score) if isinstance(score, str) else score
    m = F.col(magnitude) if isinstance(magnitude, str) else magnitude
    return ~(_usable(s) & _usable(m))


def label_collection(label_file: Column | str) -> Column:
    """Collection of a label file: ``_train_`` labels ``reviews``, ``_test_`` ``test_reviews``."""
    f = F.col(label_file) if isinstance(label_file, str) else label_file
    return (
        F.when(f.contains("_train_"), F.lit("reviews"))
        .when(f.contains("_test_"), F.lit("test_reviews"))
    )


def label_orientation(label_file: Column | str) -> Column:
    """Orientation (pos or neg) named in a label file's name."""
    f = F.col(label_file) if isinstance(label_file, str) else label_file
    o = F.regexp_extract(f, r"_(pos|neg)(?:[._]|$)", 1)
    return F.when(o != "", o)
