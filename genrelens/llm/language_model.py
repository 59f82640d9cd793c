"""Language-model scores by context-tree weighting over bytes, with statistics of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved

#: bytes of context at most
DEPTH = 6
#: bytes of text that share one lookup of the statistics, about
BLOCK_BYTES = 12_000_000
#: bytes of text that are sorted at a time, about
STEP_BYTES = 2_000_000
#: added to every token count of the plain model
SMOOTHING = 0.1
#: keys that gather, beyond twice the distinct ones, before their counts are merged
STEP_ROWS = 500_000
#: steps per unit that log probabilities are rounded to on their way to the texts
STEPS = 1 << 22
#: parts that words are dealt into
WORD_PARTS = 1024

#: marks the keys of words among those of byte strings
_WORD = 1 << 62
#: first part of words; those below hold byte strings
_WORD_PART = 1 << 16
_END = b"\n"
_END_KEY = _WORD
#: an odd base and multiplier, and a number for every byte, for the keys of words
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(64).integers(0, 1 << 64, 256, dtype=np.uint64)
_POWERS: tuple = (np.zeros(0, dtype=np.uint64),) * 2
_PACKER, _UNPACKER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def canonical(text: str | None) -> bytes:
    """The text as the model reads it: A to Z in lower case, single spaces between words, an end mark."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + _END


def strings(body: bytes) -> np.ndarray:
    """The byte string that ends at each byte, its context before it; end marks stand before the text."""
    raw = np.frombuffer(_END * DEPTH + body, dtype=np.uint8).astype(np.int64)
    out = np.zeros(len(body), dtype=np.int64)
    for k in range(DEPTH + 1):
        out = out << 8 | raw[k:k + len(body)]
    return out


def word_keys(body: bytes) -> np.ndarray:
    """Keys of the words before the end mark, and of the end itself.

    A word's key is a polynomial in its bytes, so all words of a text come
    from one running sum. A byte stands for a random number there.
    """
    raw = np.frombuffer(body, dtype=np.uint8)
    cuts = np.flatnonzero((raw == 32) | (raw == 10))
    if len(body) == 1:
        return np.array([_END_KEY])
    power, inverse = powers(len(body))
    total = np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)])
    before = np.append(np.uint64(0), total[cuts[:-1]])
    first = np.append(0, cuts[:-1] + 1)
    found = (total[cuts - 1] - before) * inverse[first]
    return np.append((found ^ found >> np.uint64(31)) * _MIX >> np.uint64(2), np.uint64(_END_KEY)).astype(np.int64) | _WORD


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    global _POWERS
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        _POWERS = tuple(np.cumprod(np.append(np.uint64(1), np.full(size, x, dtype=np.uint64))) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _POWERS


def compress(raw: bytes) -> bytes:
    return _PACKER.compress(raw)


def decompress(packed: bytes) -> bytes:
    return _UNPACKER.decompress(packed)


def pack(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed byte by byte; sorted ones take little room."""
    return compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all tables (keys, counts) in order, and their summed counts."""
    keys, at = np.unique(np.concatenate([c[0] for c in counts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([c[1] for c in counts]), len(keys)).astype(np.int64)


def merged_in_steps(tables: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As ``merged``, but holds little more than twice the distinct keys at a time."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += len(table[0])
        if size > 2 * len(held[0][0]) + STEP_ROWS:
            held = [merged(held)]
            size = len(held[0][0])
    return merged(held)


def part_of(keys: np.ndarray) -> np.ndarray:
    """The part of each key: strings by their last two context bytes, words by hash."""
    return np.where(keys < _WORD, keys >> 8 & 0xFFFF, _WORD_PART + keys % WORD_PARTS)


def in_parts(keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """Sorted keys and their counts, packed by part."""
    part = part_of(keys)
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return [(int(part[a]), pack(keys[a:b]), pack(counts[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]


def blocks(docs: DataFrame) -> DataFrame:
    """Rows (id, training, text) gathered into blocks of texts, with the keys that occur in each block.

    A key is a byte string or a word; ``counts`` holds how often training
    texts show it. The texts of a block stand in part -1, its keys in the
    parts of ``in_parts``. A text longer than a block has a block of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            recent, size = ([], []), 0
            for k, (_, training, body) in enumerate(rows):
                recent[training].extend([strings(body), word_keys(body)])
                size += len(body)
                if size > STEP_BYTES or k == len(rows) - 1:
                    for weight, own in enumerate(recent):
                        if own:
                            keys, n = np.unique(np.concatenate(own), return_counts=True)
                            yield keys, n * weight
                    recent, size = ([], []), 0

        def close() -> pa.RecordBatch:
            part, keys, counts = zip(*in_parts(*merged_in_steps(counted())))
            none = [None] * len(part)
            return pa.record_batch([
                pa.array([task << 32 | made] * (len(part) + 1), pa.int64()), pa.array([-1, *part], pa.int32()),
                pa.array([[r[0] for r in rows], *none], pa.list_(pa.int64())), pa.array([[len(r[2]) for r in rows], *none], pa.list_(pa.int64())),
                pa.array([compress(b"".join(r[2] for r in rows)), *none], pa.binary()),
                pa.array([None, *keys], pa.binary()), pa.array([None, *counts], pa.binary())],
                ["block", "part", "ids", "sizes", "bodies", "keys", "counts"])

        size = 0
        for batch in batches:
            for i, training, text in zip(*(batch.column(k) for k in range(3))):
                body = canonical(text.as_py())
                if rows and size + len(body) > BLOCK_BYTES:
                    yield close()
                    rows, size, made = [], 0, made + 1
                rows.append((i.as_py(), training.as_py(), body))
                size += len(body)
        if rows:
            yield close()

    return docs.mapInArrow(run, "block bigint, part int, ids array<bigint>, sizes array<bigint>, bodies binary, keys binary, counts binary")


#: logarithms of the gamma function for the small counts that nearly all nodes have, plus a half and plus one
_SMALL = np.arange(4096.0)
_AT_HALF = np.cumsum(np.append(np.log(np.pi) / 2, np.log(_SMALL[:-1] + 0.5)))
_AT_ONE = np.cumsum(np.append(0.0, np.log(_SMALL[1:])))


def log_gamma(n: np.ndarray, table: np.ndarray, above: float) -> np.ndarray:
    """Logarithm of the gamma function at counts ``n`` plus ``above``, which ``table`` holds for small counts."""
    out = table[np.minimum(n, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(n >= len(table))
    if len(large):
        x = n[large] + above
        out[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a node's bits under the Krichevsky-Trofimov estimator."""
    return (log_gamma(zeros, _AT_HALF, 0.5) + log_gamma(ones, _AT_HALF, 0.5)
            - np.log(np.pi) - log_gamma(zeros + ones, _AT_ONE, 1.0))


def weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node that mixes its own estimate with its subtrees', and the weight of its own."""
    both = np.logaddexp(own, below) - np.log(2)
    return both, 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def shorten(grams: np.ndarray, n: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct strings and their counts for contexts of every depth, from the deepest up to ``top``.

    The third array tells where each string of the table before (for the
    first table, of ``grams``) stands once its context is cut.
    """
    out = []
    for depth in range(DEPTH, top - 1, -1):
        grams, at = np.unique(grams & (1 << 8 * depth + 8) - 1, return_inverse=True)
        n = np.bincount(at, n, len(grams))
        out.append((grams, n, at))
    return out


def climb(tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]], level: int) -> tuple[np.ndarray, ...]:
    """Mix the context trees of one bit of the last byte over all depths in ``tables``.

    Returns the mixed probability of the bit for each string; then, per node
    of the last table, a string there, zeros, ones and log probability.
    """
    steps, total, first = [], None, None
    for grams, n, place in tables:
        # strings are sorted, so those of a node (context and earlier bits) stand together
        prefix, bit = grams >> 8 - level, grams >> 7 - level & 1
        new = np.append(True, prefix[1:] != prefix[:-1])
        at, child, first = np.cumsum(new) - 1, first, np.flatnonzero(new)
        ones = np.bincount(at, n * bit, len(first))
        zeros = np.bincount(at, n, len(first)) - ones
        here = (np.where(bit, ones[at], zeros[at]) + 0.5) / (zeros + ones + 1.0)[at]
        own = estimate(zeros, ones)
        if child is None:
            total, weight = own, np.ones(len(first))
        else:
            total, weight = weigh(own, np.bincount(at[place[child]], total, len(first)))
        steps.append((here, weight[at], place))
    chance, rest = np.zeros(len(tables[-1][0])), np.ones(len(tables[-1][0]))
    for here, weight, place in reversed(steps):
        chance, rest = (chance + rest * weight * here)[place], (rest * (1 - weight))[place]
    return chance, grams[first], zeros, ones, total


def summits(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes above the two-byte contexts that all ``grams`` share: place in the upper table, zeros, ones, log probability below."""
    tables = shorten(grams, n, 2)
    found = [climb(tables, level)[1:] for level in range(8)]
    # last context byte and node of the bit tree
    node = np.concatenate([f[0] & 0xFF00 | 1 << level | (f[0] & 255) >> 8 - level for level, f in enumerate(found)])
    return node, *(np.concatenate([f[k] for f in found]) for k in (1, 2, 3))


def total_counts(counted: DataFrame) -> DataFrame:
    """One row per part: its distinct keys and their counts over all blocks, and what the parts have to share.

    That is, for byte strings, the nodes of ``summits``; for words, the number
    of tokens and of distinct words in training texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part.as_py(), keys.as_py(), n.as_py()) for batch in batches for part, keys, n in zip(*batch.columns))
        for part, own in groupby(rows, itemgetter(0)):
            keys, n = merged_in_steps((unpack(keys), unpack(n)) for _, keys, n in own)
            word = part >= _WORD_PART
            shared = [np.zeros(0)] * 4 if word else summits(keys, n)
            yield pa.record_batch([
                pa.array([part], pa.int32()), pa.array([pack(keys)], pa.binary()), pa.array([pack(n)], pa.binary()),
                pa.array([int(n.sum()) * word]), pa.array([int((n > 0).sum()) * word]), pa.array([shared[0].astype(np.int64)], pa.list_(pa.int64())),
                *(pa.array([x.astype(float)], pa.list_(pa.float64())) for x in shared[1:])],
                ["part", "keys", "counts", "tokens", "words", "node", "zeros", "ones", "total"])

    dealt = counted.select("part", "keys", "counts").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "part int, keys binary, counts binary, tokens bigint, words bigint, "
                                 "node array<bigint>, zeros array<double>, ones array<double>, total array<double>")


def key_values(totals: DataFrame) -> DataFrame:
    """The value of every key: for a byte string the log10 probability of its last byte after the others, for a word its count.

    Byte strings that share their last two context bytes form a part, whose
    piece of the tree is mixed on its own. What lies above has at most
    256 x 255 nodes, which are mixed from the parts' sums and sent to every task.
    """
    rows = totals.select(F.inline(F.arrays_zip("node", "zeros", "ones", "total"))).groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("total")).orderBy("node").toArrow()
    node, zeros, ones, below = (rows[c].to_numpy() for c in ("node", "zeros", "ones", "total"))
    total, weight = weigh(estimate(zeros, ones), below)
    root_zeros, root_ones, root_below = (np.bincount(node & 255, x, 256) for x in (zeros, ones, total))
    _, root_weight = weigh(estimate(root_zeros, root_ones), root_below)
    table = np.zeros((1 << 16, 3))
    table[node] = np.column_stack([weight, zeros, ones])
    upper = totals.sparkSession.sparkContext.broadcast((table, np.column_stack([root_weight, root_zeros, root_ones])))

    def chances(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        first, root = upper.value
        tables, out, symbol = shorten(grams, n, 2), np.zeros(len(grams)), grams & 255
        for level in range(8):
            bit, at = symbol >> (7 - level) & 1, 1 << level | symbol >> (8 - level)
            chance = climb(tables, level)[0]
            for held in (first[(grams >> 8 & 255) << 8 | at], root[at]):
                own = (np.where(bit, held[:, 2], held[:, 1]) + 0.5) / (held[:, 1] + held[:, 2] + 1.0)
                chance = held[:, 0] * own + (1 - held[:, 0]) * chance
            out += np.log10(chance)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, n in zip(*batch.columns):
                own, counts = unpack(keys.as_py()), unpack(n.as_py())
                value = counts.astype(float) if part.as_py() >= _WORD_PART else chances(own, counts)
                yield pa.record_batch([pa.array([part.as_py()], pa.int32()), pa.array([keys.as_py()], pa.binary()),
                                       pa.array([pack(value)], pa.binary())], ["part", "keys", "value"])

    return totals.select("part", "keys", "counts").mapInArrow(run, "part int, keys binary, value binary")


def look_up(held: DataFrame, values: DataFrame) -> DataFrame:
    """The values of the keys that each block holds, as rows (block, part, value), in the order of the keys.

    The keys stay behind, as a block knows its own. Values are rounded to
    multiples of 1 / ``STEPS``, whole numbers that pack well. Counts stay exact.
    """
    both = values.select("part", F.lit(-1).cast("long").alias("block"), "keys", "value").union(
        held.select("part", "block", "keys", F.lit(None).cast("binary")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = value = None
        for batch in batches:
            out = []
            for part, block, keys, packed in zip(*batch.columns):
                own = unpack(keys.as_py())
                if packed.is_valid:  # the part's values come before its blocks
                    known, value = own, unpack(packed.as_py(), np.float64)
                else:
                    scale = 1 if part.as_py() >= _WORD_PART else -STEPS
                    out.append((block.as_py(), part.as_py(), pack(np.round(value[np.searchsorted(known, own)] * scale).astype(np.int64))))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary()))], ["block", "part", "value"])

    return both.repartition("part").sortWithinPartitions("part", "block").mapInArrow(run, "block bigint, part int, value binary")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text of ``docs``, learned from the rows where ``training`` is true.

    Returns, per row, ``id_col``, n_tokens (words and an end), n_known (tokens
    that training texts hold), train_tokens, base_score (smoothed word
    frequencies) and score (context-tree weighting over the bytes of the same
    tokens). A null text is empty and has only its end; a null id stays null.
    Repeated rows count and are scored one by one; an empty table gives an
    empty result.

    The statistics cover all training texts and stay distributed: each block
    of texts looks up just the strings and words that it holds. They travel as
    packed, sorted arrays, a row per block and part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    packed = saved(blocks(rows), "text-blocks")
    held = packed.where("part >= 0").select("block", "part", "keys", "counts")
    totals = saved(total_counts(held), "text-counts")
    sizes = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("words"), F.lit(0)).alias("v")).first()
    total, distinct = sizes["n"], sizes["v"]

    def score_block(texts: pa.Table, found: pa.Table) -> pa.Table:
        body, sizes = decompress(texts.column("bodies")[0].as_py()), texts.column("sizes")[0].as_py()
        steps, recent, at, done = [], [], 0, 0
        for k, size in enumerate(sizes):
            own = body[at:at + size]
            at += size
            recent.extend([word_keys(own), strings(own)])
            if at - done > STEP_BYTES or k == len(sizes) - 1:
                near, place = np.unique(np.concatenate(recent), return_inverse=True)
                steps.append((near, place.astype(np.int32), np.cumsum([len(x) for x in recent])[:-1]))
                recent, done = [], at
        keys = np.unique(np.concatenate([near for near, _, _ in steps]))
        value = np.empty(len(keys))
        order = np.argsort(found.column("part").to_numpy())
        value[np.argsort(part_of(keys), kind="stable")] = np.concatenate([unpack(found.column("value")[int(i)].as_py()) for i in order])
        out = []
        for near, place, cuts in steps:
            values = np.split(value[np.searchsorted(keys, near)][place], cuts)
            for seen, logs in zip(values[::2], values[1::2]):
                base = np.log10((seen + SMOOTHING) / (total + SMOOTHING * (distinct + 1))).sum()
                out.append((len(seen), int((seen > 0).sum()), base, -logs.sum() / STEPS))
        n, n_known, base, score = zip(*out)
        return pa.table([texts.column("ids")[0].values, pa.array(n, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base), pa.array(score)],
                        ["id", "n_tokens", "n_known", "base_score", "score"])

    texts = packed.where("part = -1").select("block", "ids", "sizes", "bodies")
    scored = texts.groupBy("block").cogroup(look_up(held, key_values(totals)).groupBy("block")).applyInArrow(
        score_block, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document, learned from all outside the held-out tenth."""
    out = score_texts(read_table(spark, source_dir, "documents"), ~held_out())
    return out.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
