"""Incremental maintenance: merging later analyzer runs into stored mentions and profiles.

Stores are plain Parquet folders. The mentions store is partitioned by
collection, orientation and a hash bucket of the review id, so an upsert
rewrites only the buckets that hold changed reviews; the profile store is
partitioned by collection, orientation and genre, so a refresh rewrites only
the genres whose rows changed. New partition contents are staged in a fresh
folder first, because Spark cannot overwrite a folder it is reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.operators import labels as L
from genrelens.operators import mentions as M
from genrelens.operators import profiles as P
from genrelens.plans import stages as S
from genrelens.session import checkpointed
from genrelens.sources.stages import read_stage, with_emptied, write_stage
from genrelens.sources.tables import Tables

CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
MENTION_BUCKETS = 64
DOUBLE_COLS = {"tfidf", "avg_sent", "std_sent"}
REVIEW = ["collection", "orientation", "review_id"]
STORE_COLS = S.MENTION_COLS + ["call_id"]
STORE_SCHEMA = (
    "review_id bigint, entity_pos int, name string, entity string, sentiment double, call_id bigint, "
    "collection string, orientation string, bucket int"
)
STORE_KEY = ["collection", "orientation", "bucket"]


def _bucket(n: int) -> F.Column:
    return F.pmod(F.xxhash64("review_id"), F.lit(n)).cast("int")


def mentions_from_calls(t: Tables, calls: DataFrame) -> DataFrame:
    return M.review_mentions(
        t.review_files, calls, t.analyzer_entities, t.noun_index, t.lemma_exceptions, t.suffix_rules,
        with_call_id=True,
    )


def upsert_mentions(
    spark: SparkSession, store: str, t: Tables, new_calls: DataFrame, all_calls: DataFrame,
    buckets: int = MENTION_BUCKETS, staging: str | None = None,
) -> None:
    """Replace, in ``store``, the mentions of every review whose newest OK call is in ``new_calls``.

    Such a review gets exactly the mentions of that call, even when it has
    fewer entities than before; other reviews keep theirs. Re-running with
    the same calls rewrites the same rows, so the merge is idempotent.
    """
    newest = M.current_calls(all_calls, ["review_path"])
    changed_calls = newest.join(new_calls.select("call_id"), "call_id").select("call_id", "review_path")
    incoming = mentions_from_calls(t, all_calls.join(changed_calls.select("call_id"), "call_id"))
    changed_reviews = L.review_ids(t.review_files).join(
        changed_calls.withColumnRenamed("review_path", "path"), "path").select(*REVIEW).distinct()
    changed_reviews = changed_reviews.withColumn("bucket", _bucket(buckets)).persist()
    touched = changed_reviews.select("collection", "orientation", "bucket").distinct()
    kept = read_mentions_store(spark, store).join(touched, STORE_KEY).join(
        changed_reviews, REVIEW + ["bucket"], "left_anti")
    rows = kept.select(*STORE_COLS, "bucket").unionByName(
        incoming.withColumn("bucket", _bucket(buckets)).select(*STORE_COLS, "bucket"))
    staging = staging or f"{store}_staging"
    write_stage(rows, staging)
    write_stage(with_emptied(spark.read.schema(STORE_SCHEMA).parquet(staging), touched, STORE_KEY), store, STORE_KEY)
    changed_reviews.unpersist()


def read_mentions_store(spark: SparkSession, store: str) -> DataFrame:
    return read_stage(spark, store, STORE_COLS + ["bucket"], STORE_SCHEMA, STORE_KEY)


def write_mentions_store(spark: SparkSession, store: str, rows: DataFrame, buckets: int = MENTION_BUCKETS) -> None:
    write_stage(rows.withColumn("bucket", _bucket(buckets)).select(*STORE_COLS, "bucket"), store,
                STORE_KEY)


def profiles_from_mentions(t: Tables, mentions: DataFrame) -> DataFrame:
    labels = L.review_labels(L.decoded_labels(t.label_rows))
    facts = L.fan_out(mentions, labels)
    # the vocabulary and the weights both start from these
    stats = checkpointed(P.entity_stats(facts))
    return P.profiles(stats, P.vocabulary(stats))


def refresh_profiles(spark: SparkSession, store: str, after: DataFrame, staging: str,
                     groups: DataFrame | None = None) -> DataFrame:
    """Rewrite in ``store`` only the genres whose profile rows differ from ``after``.

    Returns per (collection, orientation, genre): rows before and after and
    whether the genre changed. With ``groups``, only those (collection,
    orientation) groups are compared.
    """
    key = ["collection", "orientation", "genre"]
    row_key = key + ["entity"]
    before = S.read_profiles(spark, store)
    if groups is not None:
        before = before.join(groups, ["collection", "orientation"])
    vals = [c for c in P.PROFILE_COLS if c not in row_key]
    b = before.select(*row_key, *[F.col(c).alias(f"b_{c}") for c in vals], F.lit(1).alias("in_b"))
    a = after.select(*row_key, *[F.col(c).alias(f"a_{c}") for c in vals], F.lit(1).alias("in_a"))
    cmp = b.join(a, row_key, "full")
    same = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    for c in vals:
        x, y = F.col(f"b_{c}"), F.col(f"a_{c}")
        if c in DOUBLE_COLS:
            # equal up to rounding: the same facts summed in another order may differ in the last bit
            close = F.abs(x - y) <= F.lit(1e-12) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0))
            same = same & (x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
        else:
            same = same & x.eqNullSafe(y)
    cmp = cmp.withColumn("diff", ~same)
    per_genre = cmp.groupBy(*key).agg(
        F.count("in_b").alias("rows_before"), F.count("in_a").alias("rows_after"),
        F.max(F.col("diff").cast("int")).cast("boolean").alias("changed"),
    )
    write_stage(per_genre, f"{staging}/summary")
    summary = read_stage(spark, f"{staging}/summary")
    changed = summary.where("changed").select(*key)
    write_stage(after.join(changed, key), f"{staging}/rows")
    held = spark.read.schema(S.PROFILE_SCHEMA).parquet(f"{staging}/rows").select(*P.PROFILE_COLS)
    write_stage(with_emptied(held, changed, key), store, key, cluster=True)
    return summary.select(*key, "rows_before", "rows_after", "changed")
