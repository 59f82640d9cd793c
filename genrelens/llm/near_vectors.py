"""Near-duplicate embeddings: binary codes of a random rotation decide which pairs need exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import connected_components, forest, map_groups, pair_blocks, read_table, saved

#: vectors are linked from this cosine on
COSINE = 0.9
#: share of the pairs at exactly that cosine which meet in a bucket; closer pairs meet more often
RECALL = 0.999
#: vectors per bucket that the number of key bits aims at; larger buckets need fewer keys for the same share
BUCKET_ROWS = 128
#: code bits; shorter vectors are padded, which makes the estimates finer
CODE_BITS = 256
#: standard deviations of an estimate's error within which a pair is computed exactly
SPREAD = 6
#: members of a bucket or group that meet in one task
PART = 250


def key_plan(rows: int) -> tuple[int, int]:
    """Bits per key and number of keys for so many vectors: more rows take longer keys, and more of them."""
    bits = max(4, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))) if rows > BUCKET_ROWS else 4
    together = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


@lru_cache(8)
def rotation(dim: int) -> np.ndarray:
    """``dim`` orthonormal rows of a random rotation, the same in every process."""
    width = max(CODE_BITS, -(-dim // 64) * 64)
    q, _ = np.linalg.qr(np.random.default_rng(dim).standard_normal((width, dim)))
    return q.T.copy()


@lru_cache(8)
def planes(dim: int, count: int) -> np.ndarray:
    return np.random.default_rng(dim + 1_000_003).standard_normal((dim, count))


def unit(vectors: list[bytes]) -> np.ndarray:
    """Vectors of one dimension, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of the rotated unit vectors, and each code's inner product with its vector."""
    turned = x @ rotation(x.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / turned.shape[1] ** 0.5


def linked(x: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Which pairs of unit vectors reach the cosine.

    A code's inner product with another vector, divided by the stored factor,
    estimates the cosine without bias. Only pairs whose confidence interval
    reaches the limit are computed exactly.
    """
    width = codes.shape[1] * 8
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    estimate = (signs @ (x @ rotation(x.shape[1])).astype(np.float32).T) / (width ** 0.5 * factors[:, None])
    bound = SPREAD * np.sqrt(np.maximum(1 - factors ** 2, 0) / (width - 1)) / factors
    near = estimate + bound[:, None] >= COSINE
    a, b = np.nonzero(np.triu(near | near.T, 1))
    exact = np.zeros(near.shape, dtype=bool)
    for i in range(0, len(a), 50_000):
        p, q = a[i:i + 50_000], b[i:i + 50_000]
        exact[p, q] = np.einsum("ij,ij->i", x[p], x[q]) >= COSINE
    return exact | exact.T


def coded(rows: DataFrame, bits: int, keys: int) -> DataFrame:
    """Keys, code and factor for the rows (id, vector, copies); a key holds the sides of ``bits`` random planes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            raw = np.array(batch.column("vector").to_pylist(), dtype=object)
            sizes = np.array([len(v) for v in raw], dtype=np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = unit(list(raw[at]))
                codes, factors = encode(x)
                sides = (x @ planes(x.shape[1], bits * keys) > 0).reshape(len(at), keys, bits)
                own = sides @ weights * keys + np.arange(keys)
                yield pa.record_batch([
                    batch.column("id").take(pa.array(at)), batch.column("vector").take(pa.array(at)),
                    batch.column("copies").take(pa.array(at)), pa.array(list(own), pa.list_(pa.int64())),
                    pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors)],
                    ["id", "vector", "copies", "keys", "code", "factor"])

    return rows.mapInArrow(run, "id bigint, vector binary, copies bigint, keys array<bigint>, code binary, factor double")


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
    return linked(unit(batch.column("vector").to_pylist()), codes, batch.column("factor").to_numpy())


def _edges(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    if batch.num_rows < 2:
        return None
    a, b = forest(_pairs(batch), batch.column("id").to_numpy())
    return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def _link_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows linked to each member; pairs within a part count only where the part meets its successor."""
    near = _pairs(batch)
    part, parts = batch.column("part").to_numpy(), batch.column("parts")[0].as_py()
    if parts > 2:
        low, high = divmod(batch.column("block")[0].as_py(), parts)
        first = {1: low, parts - 1: high}.get(high - low, -1)
        near &= (part[:, None] != part[None, :]) | (part == first)[:, None]
    return pa.record_batch([batch.column("id"), pa.array(near @ batch.column("copies").to_numpy())], ["id", "n"])


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and groups of vectors with a cosine of at least ``COSINE``.

    Returns, per row of ``table``, ``id_col``, n_links (other vectors linked
    directly), component_id (smallest id reachable, itself included) and kept
    (its own component's id). Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing, and vectors of different
    dimension do not link. Rows that repeat an id and its vector count as one.
    An empty table gives an empty result.

    Equal vectors are first reduced to one row. Every vector then enters a
    bucket per key; buckets report the links that connect their members, and
    all pairs within a component are counted in bounded blocks. So a link is
    missed only between components that share no bucket.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    fine = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.exists(
        "v", lambda x: x != 0)

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if v is None else (np.asarray(v, dtype=np.float64) + 0.0).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(packed, pa.binary())], ["id", "vector"])

    rows = saved(rows.withColumn("v", F.when(fine, F.col("v"))).mapInArrow(to_bytes, "id bigint, vector binary"), "vectors")
    rows = rows.withColumn("digest", F.sha2("vector", 256))
    unique = rows.where("vector is not null").dropDuplicates(["id", "digest"]).groupBy("digest").agg(
        F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    unique = saved(unique, "unique-vectors")
    codes = saved(coded(unique.select("id", "vector", "copies"), *key_plan(unique.count())), "codes")

    keys = codes.select("id", F.explode("keys").alias("bucket"))
    sizes = keys.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / PART).alias("parts"))
    met = pair_blocks(keys, sizes, "bucket", "id").join(codes.select("id", "vector", "code", "factor"), "id")
    met = met.withColumn("size", F.length("vector")).select("bucket", "block", "size", "id", "vector", "code", "factor")
    groups = connected_components(map_groups(met, ["bucket", "block", "size"], _edges, "a bigint, b bigint"), "near-vectors")

    sizes = groups.groupBy("component").count().select("component", F.ceil(F.col("count") / PART).alias("parts"))
    placed = pair_blocks(groups, sizes, "component", "id").join(codes.select("id", "vector", "code", "factor", "copies"), "id")
    counts = map_groups(
        placed.select("component", "block", "id", "part", "parts", "vector", "code", "factor", "copies"),
        ["component", "block"], _link_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = unique.join(groups, "id", "left").join(counts, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    component = F.coalesce("component", "id")
    return rows.select("id", "digest").join(saved(found, "found-vectors"), "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups among all embeddings."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
