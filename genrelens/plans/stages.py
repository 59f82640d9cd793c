"""The stage jobs: mentions, facts, statistics and profiles of reviews, and the mentions of query texts.

Each job reads its input tables with declared schemas, writes its stage as
Parquet into the workspace and returns the stage as written. Later jobs read
the saved stage, unless its inputs have changed since: then it is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.functions.text import review_key
from genrelens.operators import labels as L
from genrelens.operators import mentions as M
from genrelens.operators import profiles as P
from genrelens.operators.joins import in_tasks
from genrelens.session import Workspace, path_exists
from genrelens.sources.manifests import Manifests
from genrelens.sources.stages import read_stage, replace_part, write_stage
from genrelens.sources.tables import Tables

MENTION_COLS = ["collection", "orientation", "review_id", "entity_pos", "name", "entity", "sentiment"]
FACT_COLS = ["collection", "orientation", "review_id", "entity_pos", "genre", "entity", "sentiment"]
GROUP = ["collection", "orientation"]
PROFILE_KEY = GROUP + ["genre"]
MENTION_SCHEMA = (
    "review_id bigint, entity_pos int, name string, entity string, sentiment double, collection string, orientation string"
)
FACT_SCHEMA = (
    "review_id bigint, entity_pos int, genre string, entity string, sentiment double, collection string, orientation string"
)
PROFILE_SCHEMA = (
    "entity string, tf bigint, tfidf double, vocab_index int, avg_sent double, std_sent double, "
    "num_sents bigint, sent_hist array<bigint>, collection string, orientation string, genre string"
)

STATS_SCHEMA = (
    "collection string, orientation string, genre string, entity string, tf bigint, avg_sent double, std_raw double, "
    "sent_hist array<bigint>, num_sents bigint"
)
VOCABULARY_SCHEMA = (
    "collection string, orientation string, entity string, vocab_index int, total bigint, genres bigint, n_genres bigint"
)
QUERY_MENTION_SCHEMA = "query_id bigint, text_no int, entity_pos int, name string, entity string, sentiment double"
# the tables that each stage is built from
MENTION_INPUTS = ["review_files", "analyzer_calls", "analyzer_entities", "noun_index", "lemma_exceptions", "suffix_rules"]
LABELLED_INPUTS = [*MENTION_INPUTS, "label_rows"]
QUERY_INPUTS = ["query_texts", *MENTION_INPUTS[1:]]


def workspace(spark: SparkSession, source_dir: str, root: str | None = None) -> Workspace:
    return Workspace(spark, source_dir, root)


def unkeyed_review_files(review_files: DataFrame) -> DataFrame:
    """Review files whose path yields no review id (reported, never given id 0)."""
    k = review_key("path")
    return review_files.select("path").where(k["review_id"].isNull() | k["collection"].isNull())


def _exists(ws: Workspace, stage: str) -> bool:
    return path_exists(ws.spark, ws.path(stage))


def build_mentions(
    spark: SparkSession,
    source_dir: str,
    collection: str | None = None,
    orientation: str | None = None,
    ws: Workspace | None = None,
) -> DataFrame:
    """Mention rows of every review's current analysis, written as the mentions stage.

    Reads the analyzer's log (never the analyzer itself), so re-running
    costs no service calls. Files whose names yield no review id are written
    to ``bad_paths`` beside the stage. A run restricted to a collection or
    orientation replaces only that part.
    """
    ws = ws or workspace(spark, source_dir)
    t = Tables(spark, source_dir)
    with Manifests(ws).building("mentions", MENTION_INPUTS, collection, orientation) as entry:
        rows = M.review_mentions(
            t.review_files, t.analyzer_calls, t.analyzer_entities, t.noun_index, t.lemma_exceptions,
            t.suffix_rules, collection, orientation,
        )
        if (collection is None and orientation is None) or not _exists(ws, "mentions"):
            entry["written"] = write_stage(rows, ws.path("mentions"), GROUP, replace_all=True)
        else:
            old = _part(_read_mentions(spark, ws), collection, orientation)
            replace_part(rows, ws.path("mentions"), old, GROUP, ws.scratch("mentions"))
        write_stage(unkeyed_review_files(t.review_files), ws.path("bad_paths"))
    return _part(_read_mentions(spark, ws), collection, orientation)


def _part(stage: DataFrame, collection: str | None, orientation: str | None) -> DataFrame:
    """The rows of one collection or orientation, or all; both are partition columns."""
    if collection is not None:
        stage = stage.where(F.col("collection") == collection)
    return stage if orientation is None else stage.where(F.col("orientation") == orientation)


def _read_mentions(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_stage(spark, ws.path("mentions"), MENTION_COLS, MENTION_SCHEMA, GROUP)


def mentions_stage(spark: SparkSession, source_dir: str, ws: Workspace | None = None, collection: str | None = None,
                   orientation: str | None = None) -> DataFrame:
    """The saved mentions, of one collection or orientation if given; built first where missing or out of date."""
    ws = ws or workspace(spark, source_dir)
    if not Manifests(ws).is_current("mentions", MENTION_INPUTS, collection, orientation):
        return build_mentions(spark, source_dir, collection, orientation, ws)
    return _part(_read_mentions(spark, ws), collection, orientation)


def build_facts(
    spark: SparkSession,
    source_dir: str,
    ws: Workspace | None = None,
) -> DataFrame:
    """Facts: every mention paired with every distinct genre of its review's label line."""
    ws = ws or workspace(spark, source_dir)
    t = Tables(spark, source_dir)
    with Manifests(ws).building("facts", LABELLED_INPUTS) as entry:
        mentions = mentions_stage(spark, source_dir, ws)
        mentions = in_tasks(mentions, mentions.count(), *M.REVIEW_KEY)
        labels = L.review_labels(L.decoded_labels(t.label_rows))
        entry["written"] = write_stage(L.fan_out(mentions, labels), ws.path("facts"), GROUP, replace_all=True)
    return _read_facts(spark, ws)


def _read_facts(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_stage(spark, ws.path("facts"), FACT_COLS, FACT_SCHEMA, GROUP)


def facts_stage(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or workspace(spark, source_dir)
    if not Manifests(ws).is_current("facts", LABELLED_INPUTS):
        return build_facts(spark, source_dir, ws)
    return _read_facts(spark, ws)


def stats_stage(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """Statistics of every genre and entity, and the vocabulary; all weights and reports start from these.

    Both are saved, so the facts are read and counted once for all of them.
    """
    ws = ws or workspace(spark, source_dir)
    stats, vocabulary = ws.path("stats"), ws.path("vocabulary")
    if not Manifests(ws).is_current("stats", LABELLED_INPUTS):
        with Manifests(ws).building("stats", LABELLED_INPUTS) as entry:
            facts = facts_stage(spark, source_dir, ws)
            facts = in_tasks(facts.select(*PROFILE_KEY, "entity", "sentiment"), facts.count(), *PROFILE_KEY, "entity")
            entry["written"] = write_stage(P.entity_stats(facts), stats)
            write_stage(P.vocabulary(read_stage(spark, stats, schema=STATS_SCHEMA)), vocabulary)
    return read_stage(spark, stats, schema=STATS_SCHEMA), read_stage(spark, vocabulary, schema=VOCABULARY_SCHEMA)


def build_profiles(
    spark: SparkSession,
    source_dir: str,
    collection: str | None = None,
    orientation: str | None = None,
    ws: Workspace | None = None,
) -> DataFrame:
    """Profiles of every genre, written partitioned by collection, orientation and genre.

    A run restricted to a collection or orientation replaces only the
    partitions it writes, leaving the stored profiles of the others
    untouched; an unrestricted run replaces the whole stage.
    """
    ws = ws or workspace(spark, source_dir)
    with Manifests(ws).building("profiles", LABELLED_INPUTS, collection, orientation) as entry:
        stats, vocabulary = (_part(df, collection, orientation) for df in stats_stage(spark, source_dir, ws))
        prof = P.profiles(stats, vocabulary)
        if (collection is None and orientation is None) or not _exists(ws, "profiles"):
            entry["written"] = write_stage(prof, ws.path("profiles"), PROFILE_KEY, replace_all=True, cluster=True)
        else:
            old = read_profiles(spark, ws.path("profiles"), None, orientation, collection)
            replace_part(prof, ws.path("profiles"), old, PROFILE_KEY, ws.scratch("profiles"))
    return read_profiles(spark, ws.path("profiles"), None, orientation, collection)


def profiles_stage(spark: SparkSession, source_dir: str, ws: Workspace | None = None, collection: str | None = None,
                   orientation: str | None = None) -> DataFrame:
    """The saved profiles, of one collection or orientation if given; built first where missing or out of date."""
    ws = ws or workspace(spark, source_dir)
    if not Manifests(ws).is_current("profiles", LABELLED_INPUTS, collection, orientation):
        return build_profiles(spark, source_dir, collection, orientation, ws)
    return read_profiles(spark, ws.path("profiles"), None, orientation, collection)


def query_mentions_stage(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Mention rows of the query texts' current analyses, saved for all jobs that classify or match them."""
    ws = ws or workspace(spark, source_dir)
    if not Manifests(ws).is_current("query_mentions", QUERY_INPUTS):
        with Manifests(ws).building("query_mentions", QUERY_INPUTS) as entry:
            t = Tables(spark, source_dir)
            rows = M.query_mentions(t.query_texts, t.analyzer_calls, t.analyzer_entities, t.noun_index,
                                    t.lemma_exceptions, t.suffix_rules)
            entry["written"] = write_stage(rows, ws.path("query_mentions"))
    return read_stage(spark, ws.path("query_mentions"), schema=QUERY_MENTION_SCHEMA)


def read_profiles(
    spark: SparkSession, path: str, genres: list[str] | None = None,
    orientation: str | None = None, collection: str | None = None,
) -> DataFrame:
    """Profiles of chosen genres, orientation and collection from a profile store.

    The filters are on partition columns, so only those folders are listed
    and read.
    """
    df = read_stage(spark, path, schema=PROFILE_SCHEMA, partition_by=PROFILE_KEY)
    if collection is not None:
        df = df.where(F.col("collection") == collection)
    if orientation is not None:
        df = df.where(F.col("orientation") == orientation)
    if genres is not None:
        df = df.where(F.col("genre").isin(list(genres)))
    return df.select(*P.PROFILE_COLS)
