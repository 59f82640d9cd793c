"""Mixture-controlled packing: deficit round robin over source queues fills fixed-length sequences."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved
from genrelens.session import bounded_broadcast

#: tokens in a sequence
LENGTH = 2048
#: id that ends each document
END = 1
#: sequences that the round robin works out before its pattern repeats
CYCLE = 64
#: how a byte-level vocabulary splits text before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(2)
def encoder(path: str):
    """A fast encoder with the vocabulary, merges and added tokens of a byte-level tokenizer file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of the rows (id, queue, text), and where each row begins in its queue within its part of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, begun = encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids, begins, counts = [], [], []
                for queue, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    own = np.append(codec.encode_to_numpy(text or "", allowed_special="all"), END).astype("<u4")
                    ids.append(own.tobytes())
                    counts.append(len(own))
                    begins.append(begun.get(queue, 0))
                    begun[queue] = begins[-1] + len(own)
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array([part] * rows.num_rows, pa.int32()),
                     pa.array(begins, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "queue", "part", "begin", "n", "ids"])

    return docs.mapInArrow(run, "id bigint, queue string, part int, begin bigint, n bigint, ids binary")


def round_robin(left: np.ndarray, shares: np.ndarray, owed: np.ndarray, length: int, rounds: int) -> np.ndarray:
    """Tokens that each queue gives to each of the next sequences; changes ``owed`` and ``left``.

    Each sequence adds a queue's share of its tokens to what the queue is
    owed; the queue gives the whole tokens, and the most indebted queues fill
    the rest. What remains is carried to the next sequence. An empty queue's
    share goes to the others; queues without a share come last, by size.
    """
    taken = []
    for _ in range(rounds):
        room = min(length, int(left.sum()))
        if not room:
            break
        open_shares = np.where(left > 0, shares, 0)
        if not open_shares.any():
            open_shares = left
        owed += room * open_shares / open_shares.sum()
        give = np.clip(np.floor(owed), 0, left).astype(np.int64)
        while (rest := room - int(give.sum())) != 0:
            if rest > 0:
                open_queues = np.flatnonzero(give < left)
                order = open_queues[np.argsort(give[open_queues] - owed[open_queues], kind="stable")]
                each = max(1, rest // len(order))
                for s in order:
                    more = min(each, rest, int(left[s] - give[s]))
                    give[s] += more
                    rest -= more
            else:
                s = int(np.argmax(np.where(give > 0, give - owed, -np.inf)))
                give[s] -= min(-rest, int(give[s]))
        owed -= give
        owed[left == give] = 0
        left -= give
        taken.append(give)
    return np.array(taken, dtype=np.int64).reshape(-1, len(shares))


def schedule(totals: list[int], shares: list[float] | None = None, length: int = LENGTH) -> list[dict]:
    """The whole round robin, with its repeating stretches folded.

    Each phase holds, for one cycle of sequences, how many tokens every queue
    has given before each of them, and how often the cycle repeats. Without
    ``shares`` the queues' own sizes are the target, so all end together.
    """
    left = np.array(totals, dtype=np.int64)
    owed = np.zeros(len(left))
    phases, sequence = [], 0
    while left.sum():
        target = np.array(left if shares is None else shares, dtype=float)
        before, rest = left.copy(), owed.copy()
        taken = round_robin(left, target, owed, length, CYCLE)
        given = taken.sum(axis=0)
        moved = given > 0
        more = int((left[moved] // given[moved]).min()) if len(taken) == CYCLE and moved.any() else 0
        left -= more * given
        phases.append({
            "first": sequence, "cycle": len(taken), "starts": (np.array(totals) - before).tolist(), "period": given.tolist(),
            "before": np.vstack([np.zeros_like(given), np.cumsum(taken, axis=0)]).T.tolist(),
            "offset": (np.cumsum(taken, axis=1) - taken).T.tolist()})
        sequence += len(taken) * (1 + more)
    return phases


def cut(phases: list[dict], queue: int, begin: int, n: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (start, length, sequence, offset) of ``n`` tokens that stand at ``begin`` in a queue."""
    at, end = begin, begin + n
    k = bisect_right(phases, at, key=lambda p: p["starts"][queue]) - 1
    while at < end:
        while k + 1 < len(phases) and phases[k + 1]["starts"][queue] <= at:
            k += 1
        p = phases[k]
        before = p["before"][queue]
        cycle, within = divmod(at - p["starts"][queue], p["period"][queue])
        j = bisect_right(before, within) - 1
        size = min(end - at, before[j + 1] - within)
        yield at - begin, size, p["first"] + cycle * p["cycle"] + j, p["offset"][queue][j] + within - before[j]
        at += size


def pack_documents(docs: DataFrame, tokenizer: str, shares: dict[str, float] | None = None, id_col: str = "doc_id",
                   text: str = "text", source: str = "source", length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` into sequences of ``length`` tokens that all mix the sources alike.

    ``tokenizer`` is a byte-level tokenizer file that executors can read. Each
    document is its ids and the id ``END``; a null text is empty, a null
    source forms a queue with the name "". ``shares`` sets the target mixture;
    by default it is the table's own. Only the last sequence has room left.
    Rows that repeat an id are packed one by one; an empty table gives none.

    Returns a row per piece: ``id_col``, start, length, ids_crc32 (of
    little-endian 32-bit ids), doc_tokens, sequence_id, offset, and the piece's
    ids with ``with_ids``. The round robin runs on the token totals of the
    sources alone, a table of one row each; its deficits pass from one part of
    the input to the next through each part's place in the queues.
    """
    rows = saved(tokenized(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source), F.lit("")).alias("queue"), F.col(text).alias("text")), tokenizer), "tokens")
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("queue", "part").agg(F.sum("n").alias("sum"))
    bases = sums.select("queue", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    totals = {r["queue"]: r["total"] for r in sums.groupBy("queue").agg(F.sum("sum").alias("total")).orderBy("queue").collect()}
    place = {queue: i for i, queue in enumerate(totals)}
    phases = schedule(list(totals.values()), None if shares is None else [shares.get(q, 0.0) for q in totals], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out = []
                for i, queue, begin, n, ids in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    for start, size, sequence, offset in cut(phases, place[queue], begin, n):
                        own = ids[4 * start:4 * (start + size)]
                        out.append((i, start, size, zlib.crc32(own), n, sequence, offset, own if with_ids else None))
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
                kinds = [pa.int64()] * 7 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ready = rows.join(bounded_broadcast(bases), ["queue", "part"]).select("id", "queue", (F.col("begin") + F.col("base")).alias("begin"), "n", "ids")
    pieces = ready.mapInArrow(run, "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint, ids binary")
    return pieces.withColumnRenamed("id", id_col) if with_ids else pieces.drop("ids").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with the vocabulary that TOKENIZER_DIR holds."""
    return pack_documents(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
