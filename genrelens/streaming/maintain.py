"""Streaming maintenance of the mentions store, profiles and query rankings.

The analyzer log (calls and entity rows) and the review files arrive as
Parquet files in any order. One streaming query reads the three folders as a
union of one envelope schema; ``foreachBatch`` then

1. appends the batch's raw rows to raw tables under ``<state>/raw/<kind>/batch=<id>``
   (overwriting that batch's folder, so a replayed batch id writes the same rows),
2. finds the reviews (or query texts) the batch can change: new calls, new
   files, and calls that received entity rows,
3. recomputes their current analysis from the raw tables and rewrites only
   the store buckets holding them.

Entity rows that arrive before their call, or a call before its file, stay in
the raw tables until the partner arrives and the review is recomputed.
Progress is checkpointed by Spark; every step is a function of the raw
tables, so resuming after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.operators import mentions as M
from genrelens.plans import incremental as I
from genrelens.session import checkpointed, path_exists
from genrelens.sources.stages import read_stage, with_emptied, write_stage
from genrelens.sources.tables import SCHEMAS

KINDS = ("analyzer_calls", "analyzer_entities", "review_files", "query_texts")


def _envelope(spark: SparkSession, folders: dict[str, str], max_files: int) -> DataFrame:
    """One stream of all three inputs: ``kind`` plus every column of each, nulls elsewhere."""
    kinds = [k for k in KINDS if k in folders]
    fields = []
    for kind in KINDS:
        for f in SCHEMAS[kind].fields:
            fields.append((f"{kind}__{f.name}", f.dataType))
    parts = []
    for kind in kinds:
        s = spark.readStream.schema(SCHEMAS[kind]).option("maxFilesPerTrigger", max_files).parquet(folders[kind])
        cols = [F.lit(kind).alias("kind")]
        for name, dtype in fields:
            k, col = name.split("__", 1)
            cols.append((F.col(col) if k == kind else F.lit(None)).cast(dtype).alias(name))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RawTables:
    """The rows seen so far, one folder per kind and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def append(self, batch: DataFrame, batch_id: int, kinds=KINDS) -> dict[str, DataFrame]:
        new = {}
        for kind in kinds:
            cols = [F.col(f"{kind}__{f.name}").alias(f.name) for f in SCHEMAS[kind].fields]
            rows = batch.where(F.col("kind") == kind).select(*cols)
            path = f"{self.root}/{kind}/batch={batch_id}"
            write_stage(rows, path)
            new[kind] = self.spark.read.schema(SCHEMAS[kind]).parquet(path)
        return new

    def table(self, kind: str) -> DataFrame:
        path = f"{self.root}/{kind}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[kind])
        return self.spark.read.schema(SCHEMAS[kind]).parquet(path)


class _Dictionaries:
    """Input tables that do not stream (lemma dictionaries, labels, query texts)."""

    def __init__(self, tables, raw: RawTables, streamed):
        self._t = tables
        self._raw = raw
        self._streamed = set(streamed)

    def __getattr__(self, name):
        if name in self._streamed:
            return self._raw.table(name)
        return getattr(self._t, name)


def affected_reviews(raw: RawTables, new: dict[str, DataFrame]) -> DataFrame:
    """Paths of reviews the batch can change."""
    calls = raw.table("analyzer_calls")
    by_calls = new["analyzer_calls"].where(F.col("review_path").isNotNull()).select(F.col("review_path").alias("path"))
    by_files = new["review_files"].select("path")
    by_entities = new["analyzer_entities"].select("call_id").distinct().join(calls, "call_id").where(
        F.col("review_path").isNotNull()).select(F.col("review_path").alias("path"))
    return by_calls.unionByName(by_files).unionByName(by_entities).distinct()


def recompute_mentions(tables, raw: RawTables, paths: DataFrame) -> DataFrame:
    """Current mentions (with call_id) of the given review paths, from the raw tables."""
    files = raw.table("review_files").join(paths, "path")
    calls = raw.table("analyzer_calls").join(paths.withColumnRenamed("path", "review_path"), "review_path")
    return M.review_mentions(files, calls, raw.table("analyzer_entities"), tables.noun_index,
                             tables.lemma_exceptions, tables.suffix_rules, with_call_id=True)


def upsert_reviews(spark: SparkSession, store: str, rows: DataFrame, reviews: DataFrame, staging: str,
                   buckets: int = I.MENTION_BUCKETS) -> None:
    """Replace the mentions of ``reviews`` in the bucketed store by ``rows``."""
    reviews = reviews.withColumn("bucket", I._bucket(buckets)).persist()
    touched = reviews.select("collection", "orientation", "bucket").distinct()
    new_rows = rows.withColumn("bucket", I._bucket(buckets)).select(*I.STORE_COLS, "bucket")
    if path_exists(spark, store):
        kept = I.read_mentions_store(spark, store).join(touched, I.STORE_KEY).join(
            reviews, I.REVIEW + ["bucket"], "left_anti")
        new_rows = kept.unionByName(new_rows)
    # computed once; looking for emptied buckets reads the staged rows
    write_stage(new_rows, staging)
    held = spark.read.schema(new_rows.schema).parquet(staging)
    # clustered: else every task writes a file to every bucket
    write_stage(with_emptied(held, touched, I.STORE_KEY), store, I.STORE_KEY, cluster=True)
    reviews.unpersist()


def run_review_mentions(
    spark: SparkSession,
    folders: dict[str, str],
    tables,
    store: str,
    state: str,
    max_files: int = 1,
    on_batch=None,
) -> None:
    """Run the mentions stream until the arrived files are processed (``availableNow``).

    ``folders`` maps each streamed table (the analyzer's calls and entity
    rows, review files, optionally query texts) to its arrival folder;
    ``tables`` gives the non-streamed inputs; ``state`` holds the raw tables, staging
    folders and the streaming checkpoint.
    ``on_batch(batch_id, reviews, raw, new, inputs)`` runs after each upsert
    with the changed review keys, the raw tables, the batch's new rows and
    the inputs (streamed kinds read from the raw tables).
    """
    raw = RawTables(spark, f"{state}/raw")
    streamed = [k for k in KINDS if k in folders]
    dicts = _Dictionaries(tables, raw, streamed)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = raw.append(batch, batch_id, streamed)
        paths = affected_reviews(raw, new).persist()
        keyed = M.review_key_rows(paths)
        rows = recompute_mentions(dicts, raw, paths)
        upsert_reviews(spark, store, rows, keyed, f"{state}/staging/{batch_id}")
        if on_batch is not None:
            on_batch(batch_id, keyed, raw, new, dicts)
        paths.unpersist()

    q = (
        _envelope(spark, folders, max_files).writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()


def profile_updater(spark: SparkSession, tables, mentions_store: str, profile_store: str, state: str):
    """A batch hook that refreshes the profiles of every group a batch touched.

    ``<state>/statistics`` keeps the count, sums and histogram of every genre
    and entity for each bucket of reviews. A batch counts only the buckets
    that it touched again, which takes back replaced analyses and makes a
    repeated batch harmless. Any change in a group's facts can change its
    genre count N and so every tfidf of the group, so weights are derived for
    the whole group, from these statistics; only genres whose rows differ are
    rewritten. Labels are read once, when the hook is made.
    """
    from genrelens.operators import labels as L
    from genrelens.operators import profiles as P

    labels = checkpointed(L.review_labels(L.decoded_labels(tables.label_rows)))
    statistics = f"{state}/statistics"

    def hook(batch_id: int, reviews: DataFrame, raw: RawTables, new: dict, inputs) -> None:
        bucket = I._bucket(I.MENTION_BUCKETS)
        touched = reviews.withColumn("bucket", bucket).select(*I.STORE_KEY).distinct().persist()
        mentions = I.read_mentions_store(spark, mentions_store).join(touched, I.STORE_KEY)
        parts = P.stats_parts(L.fan_out(mentions, labels).withColumn("bucket", bucket), I.STORE_KEY)
        parts = parts.select(*[c for c in parts.columns if c not in I.STORE_KEY], *I.STORE_KEY)
        staging = f"{state}/statistics_staging/{batch_id}"
        write_stage(parts, staging)
        held = spark.read.schema(parts.schema).parquet(staging)
        write_stage(with_emptied(held, touched, I.STORE_KEY), statistics, I.STORE_KEY, cluster=True)
        groups = touched.select("collection", "orientation").distinct()
        known = read_stage(spark, statistics, schema=parts.schema, partition_by=I.STORE_KEY)
        stats = P.merged_stats(known.join(groups, ["collection", "orientation"])).persist()
        after = P.profiles(stats, P.vocabulary(stats))
        if not path_exists(spark, profile_store):
            write_stage(after, profile_store, ["collection", "orientation", "genre"])
        else:
            I.refresh_profiles(spark, profile_store, after, f"{state}/profile_refresh/{batch_id}", groups)
        stats.unpersist()
        touched.unpersist()

    return hook


def ranking_updater(spark: SparkSession, tables, model, ranking_store: str, state: str, buckets: int = 16):
    """A batch hook that re-ranks every query whose texts got a new current analysis."""
    from genrelens.operators import classify as C
    from genrelens.operators import queries as Q

    def hook(batch_id: int, reviews: DataFrame, raw: RawTables, new: dict, inputs) -> None:
        calls = raw.table("analyzer_calls")
        by_calls = new["analyzer_calls"].where(F.col("query_id").isNotNull()).select("query_id")
        by_entities = new["analyzer_entities"].select("call_id").distinct().join(calls, "call_id").where(
            F.col("query_id").isNotNull()).select("query_id")
        touched = by_calls.unionByName(by_entities)
        if "query_texts" in new:
            touched = touched.unionByName(new["query_texts"].select("query_id"))
        touched = touched.distinct().persist()
        texts = inputs.query_texts.join(touched, "query_id")
        # ranking reads them several times
        qm = checkpointed(M.query_mentions(texts, calls, raw.table("analyzer_entities"), tables.noun_index,
                                           tables.lemma_exceptions, tables.suffix_rules))
        analysed = M.current_calls(calls, ["query_id", "text_no"]).join(
            texts.select("query_id", "text_no").distinct(), ["query_id", "text_no"]).select("query_id").distinct()
        ranks = C.classify(Q.query_entity_stats(qm), analysed, model)
        bucket = F.pmod(F.xxhash64("query_id"), F.lit(buckets)).cast("int")
        rows = ranks.withColumn("bucket", bucket)
        tb = touched.withColumn("bucket", bucket)
        if path_exists(spark, ranking_store):
            old = read_stage(spark, ranking_store, schema=rows.schema, partition_by=["bucket"])
            kept = old.join(tb.select("bucket").distinct(), "bucket").join(tb, ["query_id", "bucket"], "left_anti")
            rows = kept.select(*rows.columns).unionByName(rows)
        staging = f"{state}/ranking_staging/{batch_id}"
        write_stage(rows, staging)
        write_stage(with_emptied(spark.read.schema(rows.schema).parquet(staging), tb, ["bucket"]), ranking_store, ["bucket"])
        touched.unpersist()

    return hook


def chain(*hooks):
    def hook(*args):
        for h in hooks:
            h(*args)
    return hook
