"""Near-duplicate documents by b-bit MinHash: one kept document per group of similar ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import connected_components, forest, map_groups, pair_blocks, read_table, saved

#: words in a shingle
WORDS = 5
#: documents are linked when 100 * intersection >= percent * union of their shingle sets; the usual percent
PERCENT = 85
#: minima in a signature, and how often at most two sets right at the limit may share none of the bands made of them
MINIMA, MISSED = 180, 1e-6
#: low bits kept of each minimum
BITS = 4
#: standard deviations that an estimate may lie below the limit before a pair is dropped
SPREAD = 6
#: members of a bucket, and shingles of a group, that meet in one task
BUCKET_PART, GROUP_PART, SHINGLE_PART = 250, 250, 400_000

U = np.uint64
_random = np.random.default_rng(20_240_607)
_BYTE = _random.integers(1, 2**63, 256, dtype=U) | U(1)
_STEP = U(0x9E3779B97F4A7C15)
_PERMUTE = _random.integers(1, 2**63, MINIMA, dtype=U) | U(1)
_SHIFT = _random.integers(1, 2**63, MINIMA, dtype=U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of an ASCII-lower-cased text, in order.

    Words are runs of bytes other than space and 0x09 to 0x0D; each hash sums
    the word's bytes times powers of an odd number.
    """
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    inside = np.flatnonzero(~blank)
    if not len(inside):
        return np.empty(0, dtype=U)
    first = np.empty(len(inside), dtype=bool)
    first[0] = True
    first[1:] = np.diff(inside) > 1
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=U))
    return mix(np.add.reduceat(_BYTE[raw[inside]] * powers[place], starts))


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of hashes of a text's five-word windows; of the whole sequence if it has fewer words."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    width = min(WORDS, len(words))
    out = np.zeros(len(words) - width + 1, dtype=U)
    for k in range(width):
        out = out * _STEP + words[k:len(words) - width + 1 + k]
    return np.unique(mix(out))


def minima(items: np.ndarray) -> np.ndarray:
    """The 32-bit minimum of a set under each permutation; long sets are taken in pieces."""
    low = np.full(MINIMA, np.iinfo(U).max, dtype=U)
    for i in range(0, len(items), 4096):
        low = np.minimum(low, (items[None, i:i + 4096] * _PERMUTE[:, None] + _SHIFT[:, None]).min(axis=1))
    return low >> U(32)


def pack(low: np.ndarray) -> bytes:
    """The lowest ``BITS`` bits of each minimum, side by side in whole 64-bit words."""
    bits = (low[:, None] >> np.arange(BITS, dtype=U)) & U(1)
    packed = np.packbits(bits.astype(np.uint8)).tobytes()
    return packed + bytes(-len(packed) % 8)


def similarity(codes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity of each code to each other one, corrected for minima that agree by chance."""
    n = MINIMA
    differ = np.zeros((len(codes), len(other)), dtype=np.int32)
    for k in range(codes.shape[1]):
        x = codes[:, None, k] ^ other[None, :, k]
        x |= x >> U(2)
        x = (x | (x >> U(1))) & U(0x1111111111111111)
        differ += np.bitwise_count(x)
    chance = 1 / (1 << BITS)
    return ((n - differ) / n - chance) / (1 - chance)


def band_rows(percent: int) -> int:
    """Minima in a band: as many as possible while sets with this similarity still share a band but for ``MISSED``."""
    fit = [k for k in range(1, MINIMA + 1) if MINIMA % k == 0 and (1 - (percent / 100) ** k) ** (MINIMA // k) <= MISSED]
    if not fit:
        raise ValueError(f"signatures of {MINIMA} minima cannot find sets that share {percent} %")
    return max(fit)


def least_estimate(percent: int) -> float:
    """The estimated similarity below which a pair is not compared in full."""
    s, chance = percent / 100, 1 / (1 << BITS)
    agree = s + (1 - s) * chance
    return s - SPREAD * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """n_shingles, digest of the set, band keys and packed signature for the rows (id, text) of ``docs``."""
    rows = band_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n, digests, bands, codes = [], [], [], []
                for text in part.column(1):
                    items = shingles(text.as_py())
                    n.append(len(items))
                    if not len(items):
                        digests.append(None), bands.append(None), codes.append(None)
                        continue
                    low = minima(items)
                    keys = np.arange(MINIMA // rows, dtype=U)
                    for k in range(rows):
                        keys = mix(keys * _STEP + low[k::rows])
                    digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                    bands.append(keys.view(np.int64))
                    codes.append(pack(low))
                yield pa.record_batch([
                    part.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(codes, pa.binary())],
                    ["id", "n_shingles", "digest", "bands", "code"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, bands array<bigint>, code binary")


def candidates(reps: DataFrame, percent: int) -> DataFrame:
    """Edges that span the groups of sets which share a band and may be similar by their signatures.

    Members of a bucket are compared by signature inside the task that holds
    them; it reports only edges that connect them, not every pair.
    """
    keys = reps.select("id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / BUCKET_PART).alias("parts"))
    rows = pair_blocks(keys, shared, "bucket", "id").join(reps.select("id", "code"), "id")
    least = least_estimate(percent)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        ids = batch.column("id").to_numpy()
        if len(ids) < 2:
            return None
        codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=U).reshape(len(ids), -1)
        a, b = forest(similarity(codes, codes) >= least, ids)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return map_groups(rows.select("bucket", "block", "id", "code"), ["bucket", "block"], compare, "a bigint, b bigint")


def confirmed(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges that span the documents linked by their full sets, for ``groups`` (id, component, n_shingles).

    Sets that share a group meet in bounded blocks, where one sparse product
    gives every intersection; only connecting edges leave the task.
    """
    parts = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / GROUP_PART), F.ceil(F.sum("n_shingles") / SHINGLE_PART)).alias("parts"))
    placed = pair_blocks(groups.select("id", "component"), parts, "component", "id").select("component", "block", "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield pa.record_batch([part.column(0), pa.array(
                    [shingles(x.as_py()).tobytes() for x in part.column(1)], pa.binary())], ["id", "items"])

    wanted = docs.join(groups.select("id"), "id").select("id", "text").mapInArrow(sets, "id bigint, items binary")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        ids = batch.column("id").to_numpy()
        if len(ids) < 2:
            return None
        items = [np.frombuffer(x, dtype=U) for x in batch.column("items").to_pylist()]
        a, b = forest(linked(items, percent), ids)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return map_groups(placed.join(wanted, "id").select("component", "block", "id", "items"), ["component", "block"],
                      compare, "a bigint, b bigint")


def linked(items: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of these sets are similar enough, by exact counts of what they share."""
    sizes = np.array([len(x) for x in items])
    owner = np.repeat(np.arange(len(items)), sizes)
    values = np.concatenate(items)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], column[often]
    common = np.zeros((len(items), len(items)), dtype=np.float64)
    if len(column):
        column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1
        for start in range(0, int(column[-1]) + 1, 8192):
            a, b = np.searchsorted(column, [start, start + 8192])
            part = np.zeros((len(items), 8192), dtype=np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            common += part @ part.T
    shared = np.rint(common).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def near_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The group of similar documents that each row of ``docs`` belongs to.

    Words are split at space and U+0009 to U+000D after lower-casing A to Z. A
    document's set holds its distinct five-word shingles, or its whole word
    sequence if that is shorter. Two documents are linked when their sets share
    at least ``percent`` of all that they hold. Returns ``id_col``, n_shingles, component_id
    (smallest id reachable over links, itself included) and kept (its own
    component's id). Null texts and texts without words have no shingles and
    link with nothing. Rows that repeat an id give repeated rows; their texts
    count as one document's. An empty table gives an empty result.

    Equal sets are first reduced to the smallest id, so thousands of copies
    cost one row. Bands then propose groups, packed signatures thin them out,
    and full sets confirm the links.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sketched = saved(sketches(source, percent), "sketches")
    sets = saved(sketched.where("digest is not null").groupBy("digest").agg(F.min("id").alias("rep")), "sets")
    first = sketched.join(sets, "digest").where("id = rep").dropDuplicates(["id", "digest"])
    first = saved(first.select("id", "n_shingles", "bands", "code"), "representatives")
    maybe = connected_components(candidates(first, percent), "candidates")
    groups = saved(maybe.join(first.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"), "groups")
    # an id with several texts ties their groups together
    several = sketched.join(sets, "digest").groupBy("id").agg(F.min("rep").alias("low"), F.max("rep").alias("high"))
    several = sketched.join(sets, "digest").join(several.where("low < high"), "id").select(
        F.col("id").alias("a"), F.col("rep").alias("b"))
    near = connected_components(confirmed(source, groups, percent).union(several), "near")
    sets = saved(sets.join(near.withColumnRenamed("id", "rep"), "rep", "left").select(
        "digest", F.coalesce("component", "rep").alias("component")), "set-components")
    component = F.coalesce("component", "id")
    return sketched.select("id", "n_shingles", "digest").join(sets, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id, and without repeated rows."""
    copies = near_documents(docs, id_col, text, percent).where("not kept").select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(*docs.columns).dropDuplicates([id_col, text])


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_documents(read_table(spark, source_dir, "documents"))
