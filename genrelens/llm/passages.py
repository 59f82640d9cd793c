"""Substring dedup: chunks cut by a gear rolling hash point to repeated text, word windows give its exact extent."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved
from genrelens.llm.near_text import mix

#: words that a passage holds at least
PASSAGE_WORDS = 50
#: a rolling hash looks back 16 bytes, which are at most so many words
REACH = 8
#: bytes of a chunk at most
MOST = 1024

U = np.uint64
_random = np.random.default_rng(77)
_GEAR = _random.integers(0, 2**16, 256, dtype=np.uint16)
_BYTE = _random.integers(1, 2**63, 256, dtype=U)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def rolling(raw: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the hash so far, doubled, plus the byte's number, in 16 bits.

    A byte leaves the hash after 16 steps, so sums over 1, 2, 4,
    ... bytes, each shifted onto the next, give the hash without a loop.
    """
    out = _GEAR[raw]
    for step in (1, 2, 4, 8):
        moved = np.zeros_like(out)
        moved[step:] = out[:-step] << np.uint16(step)
        out = out + moved
    return out


class Words(NamedTuple):
    """Where the words of a text begin and end, also in ``plain``: the text with one space between words."""

    begins: np.ndarray
    ends: np.ndarray
    plain: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        """A 64-bit hash of the ``width`` words from each word on; white space between them makes no difference."""
        if not 0 < width <= len(self.begins):
            return np.empty(0, dtype=U)
        size = len(self.plain)
        sums = np.zeros(size + 1, dtype=U)
        np.cumsum(_BYTE[self.plain] * np.cumprod(np.full(size, _STEP, dtype=U)), out=sums[1:])
        first = self.starts[:len(self.starts) - width + 1]
        back = np.cumprod(np.full(size, _BACK, dtype=U))
        return mix((sums[self.stops[width - 1:]] - sums[first]) * back[first])


def words_of(raw: np.ndarray) -> Words:
    """The words of a UTF-8 text, split at space and 0x09 to 0x0D."""
    blank = np.ones(len(raw) + 2, dtype=np.int8)
    blank[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.diff(blank)
    begins, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    stops = np.cumsum(ends - begins + 1) - 1
    return Words(begins, ends, np.frombuffer(b" ".join(raw.tobytes().split()), dtype=np.uint8), stops - (ends - begins), stops)


def seed_words(least_words: int) -> int:
    """How many words after a cut stand for the chunk that begins there."""
    return max(1, least_words // 5)


def cut_words(words: Words, least_words: int) -> np.ndarray:
    """The words that a chunk begins with, the first chunk's left out.

    A cut follows a word whose rolling hash is the lowest of some stretch of
    words. The stretch is so short that each passage of ``least_words`` words
    holds one in which hashes depend on the passage alone, and the seed words
    after it. So all copies of a passage share a seed.
    """
    span = max(1, least_words - REACH - seed_words(least_words))
    if span == 1 or len(words.stops) < span:
        return np.arange(len(words.stops) if span == 1 else 0)
    low = rolling(words.plain)[words.stops - 1].astype(np.int64) << 32 | np.arange(len(words.stops))
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    cuts = np.unique(low & 0xFFFFFFFF) + 1
    return cuts[cuts < len(words.stops)]


def chunk_ends(raw: np.ndarray, least_words: int = PASSAGE_WORDS) -> list[int]:
    """Where the chunks of a UTF-8 text end; no cut splits a character.

    Cuts look at near words only, so an insertion changes the chunks around it and no others.
    """
    words = words_of(raw)
    first_byte = np.append((raw[1:] & 0xC0) != 0x80, True)
    ends, last = [], 0
    for cut in [*words.begins[cut_words(words, least_words)].tolist(), len(raw)]:
        while cut - last > MOST:
            last += MOST
            while not first_byte[last - 1]:
                last -= 1
            ends.append(last)
        if cut > last:
            ends.append(cut)
            last = cut
    return ends


def seeds_of(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each seed; a text shorter than a passage is one seed."""
    if len(words.begins) < least_words:
        return np.zeros(min(1, len(words.begins)), dtype=np.int64), words.hashes(len(words.begins))
    found = words.hashes(seed_words(least_words))
    at = cut_words(words, least_words)
    at = at[at < len(found)]
    return at, found[at]


def encoded(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def version(raw: np.ndarray) -> int:
    """31 bits that tell texts with the same id apart, above 32 bits for a word's place."""
    return zlib.crc32(raw) >> 1 << 32


def seeds(docs: DataFrame, least_words: int) -> DataFrame:
    """The distinct seeds of the rows (id, text) of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(seeds_of(words_of(encoded(x.as_py())), least_words)[1]) for x in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.concatenate([*found, np.empty(0, U)]).view(np.int64))], ["id", "seed"])

    return docs.mapInArrow(run, "id bigint, seed bigint")


def windows(docs: DataFrame, least_words: int) -> DataFrame:
    """Hash and place of every run of ``least_words`` words around the seeds in the rows (id, text, seeds) of ``docs``."""
    def around(text: str, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        raw = encoded(text)
        words = words_of(raw)
        at, found = seeds_of(words, least_words)
        at = at[np.isin(found.view(np.int64), np.array(wanted, dtype=np.int64))]
        every = words.hashes(min(least_words, len(words.begins)))
        edge = np.zeros(len(every) + 1, dtype=np.int64)
        np.add.at(edge, np.clip(at + seed_words(least_words) - least_words, 0, len(every)), 1)
        np.add.at(edge, np.minimum(at + 1, len(every)), -1)
        near = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        return every[near].view(np.int64), near + version(raw)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                found = [around(t.as_py(), s.as_py()) for t, s in zip(part.column(1), part.column(2))]
                if found:
                    ids = np.repeat(part.column(0).to_numpy(), [len(x) for x, _ in found])
                    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.concatenate([x for x, _ in found])),
                                           pa.array(np.concatenate([x for _, x in found]))], ["id", "window", "place"])

    return docs.mapInArrow(run, "id bigint, window bigint, place bigint")


def shared(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that several ids hold, with the smallest of these."""
    return rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id < last_id").select(key, "first_id")


def without_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove from each text the passages that it or a document with a smaller id holds before.

    Returns all rows and columns of ``docs`` with ``text`` shortened, and
    removed_passages: an array of (begin, size, words, first_id) in bytes of
    the old text, empty where nothing was removed. A passage is a run of at
    least ``least_words`` words, or a whole text if that is shorter, and goes
    from its first to its last repeated word, however white space differs. The
    first place in the smallest id keeps it; in one text, places that overlap are no repeats. A null
    text stays null and an empty one empty. Rows that repeat an id count as
    one document and keep each other's text. Rows with a null id stay as they are.

    Seeds find the texts and places that may hold a repeat; only there are all
    windows compared. Both are counted before anything is joined, so a passage in a
    third of all documents is a few rows of the table that windows are looked up in.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    marks = saved(seeds(source, least_words), "seeds")
    wanted = marks.join(saved(shared(marks, "seed"), "known-seeds"), "seed").groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    near = saved(windows(source.join(wanted, "id").select("id", "text", "seeds"), least_words), "windows")
    repeats = near.join(saved(shared(near, "window"), "known-windows"), "window").where("id > first_id")
    spans = repeats.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("place", "first_id"))).alias("spans"))

    others = [c for c in docs.columns if c != text]
    own = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.struct(*others).alias("_row"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for body, i, found in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "spans"))):
                left, gone = remove(body, i, found, least_words)
                kept.append(left)
                removed.append(gone)
            passages = pa.array(removed, pa.list_(pa.struct([
                ("begin", pa.int32()), ("size", pa.int32()), ("words", pa.int32()), ("first_id", pa.int64())])))
            yield pa.record_batch([batch.column("_row"), pa.array(kept, pa.string()), passages], ["_row", "text", "removed"])

    kind = own.schema["_row"].dataType.simpleString()
    out = own.join(spans, "id", "left").mapInArrow(
        shorten, f"_row {kind}, text string, removed array<struct<begin:int,size:int,words:int,first_id:bigint>>")
    return out.select(*[F.col("text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns],
                      F.col("removed").alias("removed_passages"))


def again(words: Words, width: int) -> np.ndarray:
    """The places of windows that the text holds before, at least a window's length away."""
    if len(words.begins) < 2 * width:
        return np.empty(0, dtype=np.int64)
    _, first, same = np.unique(words.hashes(width), return_index=True, return_inverse=True)
    return np.flatnonzero(np.arange(len(same)) - first[same] >= width)


def remove(text: str | None, id_: int | None, spans: list[dict] | None, least_words: int) -> tuple[str | None, list[dict]]:
    """The text of document ``id_`` without its repeated windows, and the passages that these make up."""
    if not text or id_ is None:
        return text, []
    raw = encoded(text)
    words = words_of(raw)
    own, width = version(raw), min(least_words, len(words.begins))
    found = [(at, s["first_id"]) for s in spans or () if 0 <= (at := s["place"] - own) < 1 << 32]
    found += [(at, id_) for at in again(words, width).tolist()] if width == least_words else []
    if not found:
        return text, []
    runs: list[list[int]] = []
    for at, first in sorted(found):
        if runs and at <= runs[-1][1]:
            runs[-1][1] = at + width
            runs[-1][2] = min(runs[-1][2], first)
        else:
            runs.append([at, at + width, first])
    body, left, gone, last = raw.tobytes(), [], [], 0
    for a, b, first in runs:
        whole = b - a == len(words.begins)
        begin, end = (0, len(body)) if whole else (int(words.begins[a]), int(words.ends[b - 1]))
        left.append(body[last:begin])
        gone.append({"begin": begin, "size": end - begin, "words": b - a, "first_id": first})
        last = end
    left.append(body[last:])
    return b"".join(left).decode("utf-8", "surrogatepass"), gone


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that it or an earlier one holds before."""
    out = without_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", F.coalesce(F.aggregate(
        "removed_passages", F.lit(0).cast("long"), lambda n, p: n + p["size"]), F.lit(0)).alias("removed_bytes"),
        F.size("removed_passages").alias("n_removed"), "removed_passages", "text")
