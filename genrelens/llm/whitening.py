"""Whitening of embeddings: uncorrelated components of equal spread, fitted on distinct vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved

#: steps per unit that entries are rounded down to, and what is added to keep them positive
SCALE, SHIFT = 64, 1_000_000
#: components that are kept at most
COMPONENTS = 16
#: share of all variance below which a component counts as empty
LEAST_SHARE = 1e-12


def stepped(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Rows (id, x, digest) for the vectors without missing or non-finite entries."""
    v = F.col("v")
    fine = v.isNotNull() & F.coalesce(F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(fine)
    x = F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    return rows.select("id", x.alias("x")).withColumn("digest", F.sha2(F.array_join(F.col("x").cast("array<string>"), " "), 256))


def matrix(x: pa.Array, dim: int) -> np.ndarray:
    """Vectors as rows; those that are shorter than ``dim`` go on with the steps of 0."""
    lengths = x.value_lengths().to_numpy()
    out = np.full((len(x), dim), SHIFT, dtype=np.int64)
    out[np.arange(dim) < lengths[:, None]] = x.flatten().to_numpy()
    return out


def total(df: DataFrame, shape: tuple[int, int], kind: type, func: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``func``'s matrices over all batches of ``df``; tasks add up their own, then single rows are added."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shape, dtype=kind)
        for batch in batches:
            out += func(batch)
        yield pa.record_batch([pa.array(np.arange(shape[0])), pa.array(list(out))], ["row", "v"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, v in zip(*batch.columns):
                rows[row.as_py()] = rows.get(row.as_py(), 0) + v.values.to_numpy()
        yield pa.record_batch([pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.list_(pa.from_numpy_dtype(kind)))], ["row", "v"])

    schema = f"row bigint, v array<{'bigint' if kind is np.int64 else 'double'}>"
    found = df.mapInArrow(own, schema).repartition("row").mapInArrow(add, schema).toArrow()
    out = np.zeros(shape, dtype=kind)
    for row, v in zip(found.column("row"), found.column("v")):
        out[row.as_py()] = v.values.to_numpy()
    return out


def squares(apart: np.ndarray) -> list[int | None]:
    """Exact sums of squares per row; None beyond 63 bits."""
    if len(apart) and np.square(apart.astype(float)).sum(axis=1).max() < 2**62:
        return np.square(apart.astype(np.int64)).sum(axis=1).tolist()
    sums = [sum(int(c) ** 2 for c in row) for row in apart]
    return [s if s < 2**63 else None for s in sums]


def whiten(table: DataFrame, id_col: str = "vec_id", vector: str = "embedding", by_copies: bool = False,
           components: int = COMPONENTS) -> DataFrame:
    """Project every vector of ``table`` on the leading components of all, scaled to variance 1.

    Entries are first rounded down to whole steps of 1 / ``SCALE``. Equal
    vectors are then one: it enters the fit once, or as often as it occurs
    with ``by_copies``, is projected once, and goes back to all its rows.

    Returns, per row and component (from 1, by falling variance), ``id_col``,
    component, n (sum of fit weights), deviation (squared distance from the
    mean in steps, times n squared; exact, null beyond 63 bits), whitened,
    explained (the component's share of all variance) and identity_error
    (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null or hold null or non-finite entries give no rows.
    Shorter vectors go on with zeros. Components without variance are left
    out, so a table of equal vectors gives an empty result, as an empty one
    does. Repeated rows give repeated results.
    """
    spark = table.sparkSession
    rows = stepped(table, id_col, vector)
    distinct = saved(rows.groupBy("digest", "x").agg(F.count("*").alias("copies")), "distinct-vectors").select(
        "digest", "x", (F.col("copies") if by_copies else F.lit(1).cast("long")).alias("weight"))
    size = distinct.agg(F.sum("weight").alias("n"), F.max(F.size("x")).alias("dim")).first()
    n, dim = size["n"] or 0, size["dim"] or 0
    schema = f"{id_col} {table.schema[id_col].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not dim:
        return spark.createDataFrame([], schema)
    weighed = distinct.select("x", "weight")
    sums = total(weighed, (1, dim), np.int64, lambda b: b.column("weight").to_numpy() @ matrix(b.column("x"), dim)[None])[0]

    def apart(x: pa.Array) -> np.ndarray:
        """n times the distance from the mean, in whole numbers."""
        steps = matrix(x, dim)
        wide = float(np.abs(steps).max(initial=0)) * n >= 2**62
        return steps.astype(object) * n - sums if wide else steps * n - sums

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        centred = apart(batch.column("x")).astype(float) / n
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    covariance = total(weighed, (dim, dim), np.float64, spread) / n
    variance, axes = np.linalg.eigh(covariance)
    share = variance[::-1] / max(np.trace(covariance), np.finfo(float).tiny)
    count = int((share[:components] > LEAST_SHARE).sum())
    if not count:
        return spark.createDataFrame([], schema)
    turn = axes[:, ::-1][:, :count] / np.sqrt(variance[::-1][:count])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = apart(batch.column("x"))
            yield pa.record_batch([batch.column("digest"), batch.column("weight"), pa.array(squares(far), pa.int64()),
                                   pa.array(list(far.astype(float) / n @ turn), pa.list_(pa.float64()))], ["digest", "weight", "deviation", "w"])

    white = saved(distinct.mapInArrow(project, "digest string, weight bigint, deviation bigint, w array<double>"), "whitened-vectors")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = np.column_stack([batch.column("w").flatten().to_numpy().reshape(-1, count), np.ones(batch.num_rows)])
        return (w * batch.column("weight").to_numpy()[:, None]).T @ w

    found = total(white.select("w", "weight"), (count + 1, count + 1), np.float64, moments) / n
    error = np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(count)).max()
    back = rows.select("id", "digest").join(white, "digest").select("id", "deviation", F.posexplode("w").alias("k", "whitened"))
    explained = F.get(F.array(*[F.lit(float(s)) for s in share[:count]]), F.col("k"))
    return back.select(F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the 16 leading components of the distinct ones."""
    return whiten(read_table(spark, source_dir, "embeddings"))
