"""Declared schemas of the input tables and a reader for a source folder.

A source folder holds one Parquet dataset per table: ``<dir>/<name>.parquet``.
Schemas are declared, never inferred, so a drifting file fails loudly and
the scan reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one row per file under the review folders
    "review_files": _schema(("path", S), ("text", S), ("mtime", TS)),
    # one row per line of a tab-separated genre label file
    "label_rows": _schema(
        ("label_file", S), ("line_no", L), ("review_index", L), ("film_id", S), ("genre", S)
    ),
    # one row per request to the entity-sentiment service
    "analyzer_calls": _schema(
        ("call_id", L), ("review_path", S), ("query_id", L), ("text_no", I), ("attempt", I),
        ("called_at", TS), ("status", S), ("error_message", S), ("model_version", S),
    ),
    # one row per entity of an OK response
    "analyzer_entities": _schema(
        ("call_id", L), ("entity_pos", I), ("name", S), ("entity_type", S),
        ("salience", D), ("score", D), ("magnitude", D),
    ),
    # new texts to classify or match
    "query_texts": _schema(("query_id", L), ("text_no", I), ("text", S), ("submitted_at", TS)),
    # lemmatiser dictionaries
    "noun_index": _schema(("lemma", S)),
    "lemma_exceptions": _schema(("form", S), ("lemma", S), ("lemma_rank", I)),
    "suffix_rules": _schema(("rule_no", I), ("suffix", S), ("replacement", S)),
    # words that express an opinion, with how favourable they are
    "opinion_words": _schema(("word", S), ("score", D)),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table of ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
