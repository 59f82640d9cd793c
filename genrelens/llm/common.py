"""Helpers that several training-data operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.session import shared_dir

#: white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: where ``saved`` notes the folders that it makes, innermost list last
_notes: list[list[str]] = []


@contextmanager
def noted_tables(folders: list[str]) -> Iterator[None]:
    """Note in ``folders`` what ``saved`` writes within the block, for ``remove_tables``."""
    _notes.append(folders)
    try:
        yield
    finally:
        _notes.pop()


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Remove intermediate tables of this run that ``noted_tables`` has listed, once nothing is derived from them any more."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The files survive lost executors and fix the rows, so everything that is
    derived from them later sees the same ones. A Parquet file is written and
    read one row group at a time, by default some thousand rows; where a row
    holds megabytes, ``rows_at_once`` bounds how many of them a task holds.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    if _notes:
        _notes[-1].append(path)
    df.write.options(**{"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_bucket(n: int, *cols: str | Column) -> Column:
    """The row's place among ``n`` equal parts, from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(n))


def text_share(text: str, share: float) -> Column:
    """True for about ``share`` of the distinct texts, chosen by their hash alone."""
    return F.pmod(F.xxhash64(F.lit("share"), F.col(text)), F.lit(1_000_000)) < int(round(share * 1_000_000))


def map_groups(df: DataFrame, keys: list[str], func: Callable[[dict[str, np.ndarray | pa.Array]], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Apply ``func`` to each group of rows with equal ``keys``, at no fixed cost per group beyond the call.

    Rows are dealt out by the keys and sorted by them, so a task reads its
    groups one after the other and holds one group and one Arrow batch at a
    time. Callers keep groups bounded (see ``pair_blocks``). ``func`` gets a
    record batch and returns one with the columns of ``schema``, or None.
    """
    dealt = df.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.RecordBatch] = []
        last = None

        def close() -> pa.RecordBatch | None:
            whole = pa.Table.from_batches(open_rows).combine_chunks()
            return func(whole.to_batches()[0])

        for batch in batches:
            if not batch.num_rows:
                continue
            k = [batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in keys]
            new = np.zeros(batch.num_rows, dtype=bool)
            for v in k:
                new[1:] |= v[1:] != v[:-1]
            cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
            out = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                key = tuple(v[a] for v in k)
                if open_rows and key != last:
                    out.append(close())
                    open_rows.clear()
                open_rows.append(batch.slice(a, b - a))
                last = key
            out = [x for x in out if x is not None and x.num_rows]
            if out:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
        if open_rows:
            rest = close()
            if rest is not None and rest.num_rows:
                yield rest

    return dealt.mapInArrow(run, schema)


def pair_blocks(df: DataFrame, sizes: DataFrame, group: str, member: str, block: str = "block") -> DataFrame:
    """Spread the pairs of large groups over many bounded tasks.

    ``sizes`` holds, per ``group``, ``parts``: into how many parts its members
    are dealt by a hash. Members of a group with one part stay together in
    block 0. Otherwise each two parts meet in a block of their own, so every
    pair of members meets in at least one block and no block holds more than
    two parts. Adds ``block`` (lower part * parts + higher part), ``part`` and ``parts``.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(member)), F.col("parts"))
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = df.join(sizes.select(group, F.col("parts").cast("long").alias("parts")), group)
    dealt = dealt.withColumn("part", part).withColumn("other", other)
    dealt = dealt.where((F.col("parts") <= 2) & (F.col("other") == 0) | (F.col("parts") > 2) & (F.col("other") != F.col("part")))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    at = F.when(F.col("parts") <= 2, F.lit(0)).otherwise(low * F.col("parts") + high)
    return dealt.withColumn(block, at.cast("long")).drop("other")


def forest(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (member, smallest id it reaches) that span the components of a boolean link matrix."""
    order = np.argsort(ids, kind="stable")
    near = linked[np.ix_(order, order)]
    np.fill_diagonal(near, True)
    label = np.arange(len(ids))
    while True:
        lower = np.where(near, label[None, :], len(ids)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    own = np.flatnonzero(label != np.arange(len(ids)))
    sorted_ids = ids[order]
    return sorted_ids[own], sorted_ids[label[own]]


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id that ``edges`` (a, b) name.

    Each round gives every id the smallest label among its neighbours and
    then that label's own label, so chains shrink by half. Labels are written
    after each round; rounds end when none changed. Loops and repeated edges
    are harmless.
    """
    pairs = edges.select("a", "b").where("a <> b").distinct()
    both = saved(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), f"{name}-edges")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select(
        "id", F.least("id", "m").alias("component")), name)
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        step = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        jump = labels.select(F.col("id").alias("up"), F.col("component").alias("upper"))
        step = saved(step.join(jump, "up").select("id", "old", F.least("up", "upper").alias("component")), name)
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels
