"""The corpus pipeline: from raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from genrelens.llm import near_text, packing, passages, quality, toxicity
from genrelens.llm.common import noted_tables, read_table, remove_tables, saved

#: intermediate tables of the stage that ran last
_LAST_TABLES: list[str] = []


def stage(func: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first removes the intermediate tables of the one before, whose result is written by then."""
    @wraps(func)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _LAST_TABLES)
        with noted_tables(_LAST_TABLES):
            return func(spark, docs, sf_dir)

    return run_stage


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half, learned from the labelled ones."""
    model = toxicity.train(toxicity.learning_rows(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.keep_clean(docs, model)


@stage
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return quality.keep_good(docs)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingle sets agree by 80 % or more."""
    return near_text.keep_one_each(docs, percent=80)


@stage
def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that they or an earlier one hold before."""
    return passages.without_passages(docs).drop("removed_passages")


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens that mix the sources alike, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = saved(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    remove_tables(spark, _LAST_TABLES)
    return docs
