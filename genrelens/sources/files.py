"""Readers for the raw inputs as they sit in storage: review folders and label files.

Both produce the declared schemas of ``genrelens.sources.tables``, so every
job runs the same on raw folders and on tables derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrelens.functions.text import joined_lines, review_key

LABEL_FILE_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("index", T.LongType()),
    T.StructField("ID", T.StringType()),
    T.StructField("GENRE", T.StringType()),
])


def read_review_folder(spark: SparkSession, root: str, pattern: str = "*/*/*") -> DataFrame:
    """One row per file below ``root`` (``<collection>/<orientation>/<file>``): path, whole text, mtime.

    Ids are derived from names, never from read order. An empty file gives a
    row with an empty text.
    """
    df = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{pattern}")
    return df.select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("text"), F.col("modificationTime").alias("mtime"))


def read_label_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Label rows of tab-separated genre files with a header (position, index, ID, GENRE).

    Film ids stay strings (leading zeros kept) and payloads stay raw text;
    ``label_file`` is the file's name and ``line_no`` its position column.
    """
    df = (
        spark.read.option("sep", "\t").option("header", True).option("quote", "\u0000")
        .option("mode", "PERMISSIVE").schema(LABEL_FILE_SCHEMA).csv(paths)
    )
    return df.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("label_file"),
        F.col("position").alias("line_no"),
        F.col("index").alias("review_index"),
        F.col("ID").alias("film_id"),
        F.col("GENRE").alias("genre"),
    )


def read_reviews_joined(spark: SparkSession, root: str, collection: str, orientation: str, n: int = 100) -> DataFrame:
    """The first ``n`` files of one folder by review id, each file's lines joined by single spaces."""
    files = read_review_folder(spark, root, f"{collection}/{orientation}/*")
    k = review_key("path")
    keyed = files.select("path", "text", k["review_id"].alias("doc_id")).where(F.col("doc_id").isNotNull())
    top = keyed.orderBy("doc_id", "path").limit(n)
    return top.select("doc_id", "path", joined_lines("text").alias("text"))
