"""Stages and models that outlive the application which made them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.operators import classify as C
from genrelens.plans import jobs
from genrelens.plans import stages as S
from genrelens.session import Workspace
from genrelens.sources.manifests import Manifests
from genrelens.sources.stages import digest, read_stage

# how each part is built and how its saved rows are read
PARTS = {
    "mentions": (S.build_mentions, lambda spark, ws: read_stage(spark, ws.path("mentions"), S.MENTION_COLS, S.MENTION_SCHEMA, S.GROUP)),
    "facts": (S.build_facts, lambda spark, ws: read_stage(spark, ws.path("facts"), S.FACT_COLS, S.FACT_SCHEMA, S.GROUP)),
    "profiles": (S.build_profiles, lambda spark, ws: S.read_profiles(spark, ws.path("profiles"))),
    "classifier": (jobs.train_genre_classifier,
                   lambda spark, ws: C.NaiveBayesModel.load(spark, ws.path("model", "naive_bayes")).theta.select(*C.THETA_COLS)),
    "forest": (jobs.train_forest_classifier, lambda spark, ws: read_stage(spark, ws.path("model", "forest_trees"), schema=jobs.FOREST_SCHEMA)),
}
MODELS = ["classifier", "forest"]


def _inputs(name: str) -> list[str]:
    return S.MENTION_INPUTS if name == "mentions" else S.LABELLED_INPUTS


def _whole(held: Manifests, name: str) -> dict | None:
    """The manifest entry of a part that was saved whole, as it was written."""
    return next((e for e in held.entries(name) if e["collection"] is None and e["orientation"] is None and e.get("written")), None)


def save_all(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Build all stages and models in ``folder``, but for those that it holds whole and up to date."""
    ws = Workspace(spark, source_dir, folder)
    for name, (build, _) in PARTS.items():
        if not _whole(Manifests(ws), name) or not Manifests(ws).is_current(name, _inputs(name)):
            build(spark, source_dir, ws=ws)


def restore(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a stage or model saved in ``folder``, which also knows where its inputs lie.

    What is missing there, or was built from other inputs than there are now, is rebuilt first.
    """
    ws = Workspace(spark, "", folder)
    sources = {e["source"] for part in PARTS for e in Manifests(ws).entries(part)}
    if len(sources) != 1:
        raise ValueError(f"{folder} holds the stages of {len(sources)} source folders, not of one")
    ws.source_dir = sources.pop()
    build, read = PARTS[name]
    if not Manifests(ws).is_current(name, _inputs(name)):
        build(spark, ws.source_dir, ws=ws)
    return read(spark, ws)


def restore_saved_stages(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Save all stages and models in ``folder``, load them from there alone, and report rows and equality.

    One row per name, collection and orientation with any rows. ``same``
    compares a digest of the loaded rows and their types with the one taken
    while they were written.
    """
    folder = folder or S.workspace(spark, source_dir).root
    save_all(spark, source_dir, folder)
    reports = []
    for name in PARTS:
        rows = restore(spark, folder, name)
        same = digest(rows) == _whole(Manifests(Workspace(spark, source_dir, folder)), name)["written"]
        group = [F.lit(jobs.TRAIN_COLLECTION).alias("collection"), F.lit(jobs.TRAIN_ORIENTATION).alias("orientation")] \
            if name in MODELS else S.GROUP
        reports.append(rows.select(F.lit(name).alias("name"), *group).groupBy("name", *S.GROUP).agg(
            F.count(F.lit(1)).alias("rows")).withColumn("same", F.lit(same)))
    return reduce(DataFrame.unionByName, reports)
