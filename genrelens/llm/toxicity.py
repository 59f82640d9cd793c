"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved
from genrelens.session import bounded_broadcast

#: words and stems compressed at a time
WINDOW = 24
#: labelled documents that the dictionaries and the calibration learn from, about
SAMPLE = 40_000
#: words and stems in each dictionary's own part and in the part that both share
OWN_WORDS, SHARED_WORDS = 1000, 1000
#: standard deviations by which a class must use a word more often than the other to own it
EVIDENCE = 6.0
#: times by which its share of texts with the word must exceed the other's
RATIO = 10
#: bytes that stand for a word, so that short and long words weigh alike
SPELLING = 12
#: marks around a word that do not belong to it
MARKS = ".,;:!?\"'()[]*#%&$|"
#: letters in a stem
STEM = 4


class Model(NamedTuple):
    """Dictionary contents, and the share of toxic texts from each largest saving on."""

    toxic: bytes
    ordinary: bytes
    scores: tuple[float, ...]


# a worker keeps this cache while it serves later stages, at about 250 bytes a word
@lru_cache(50_000)
def spell(word: bytes) -> bytes:
    return hashlib.blake2b(word, digest_size=SPELLING).digest()


def units_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, each followed by its stem if it is longer than that.

    Stems catch inflected and compounded forms that are rare one by one.
    """
    out = []
    for word in (text or "").lower().split():
        if word := word.strip(MARKS):
            out.append(word.encode("utf-8", "surrogatepass"))
            if len(word) > STEM:
                out.append(b"-" + word[:STEM].encode("utf-8", "surrogatepass"))
    return out


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_dict_id=False)


def savings(text: str | None, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> int:
    """The most bytes that the toxic dictionary saves over the ordinary one in a window of the text, at least 0."""
    words = units_of(text)
    most = 0
    for i in range(0, len(words), WINDOW):
        window = b"".join(map(spell, words[i:i + WINDOW]))
        most = max(most, len(ordinary.compress(window)) - len(toxic.compress(window)))
    return most


def _scored(docs: DataFrame, model: Model) -> DataFrame:
    """The rows (id, text) of ``docs`` as (id, saving)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in batches:
            found = [savings(x.as_py(), toxic, ordinary) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int32())], ["id", "saving"])

    return docs.mapInArrow(run, "id bigint, saving int")


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Dictionaries and calibration from labelled texts (label 1: toxic, 0: ordinary; others are left out).

    Half of the distinct texts build the dictionaries. Each holds the words that its
    class uses far more often, put before the frequent words of both, which
    therefore save nothing. The other half shows which share of texts is toxic
    from each saving on. Without texts of both classes every score is the
    share of the one there is, or 0.
    """
    rows = saved(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)"), "labelled").distinct()
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)) == 0
    learned = rows.where(half)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[bytes, list[int]] = {}
            for body, y in zip(*(c.to_pylist() for c in batch.columns)):
                for word in set(units_of(body)):
                    counts.setdefault(word, [0, 0])[y] += 1
            yield pa.record_batch([pa.array(counts, pa.binary()), pa.array([c[0] for c in counts.values()], pa.int64()),
                                   pa.array([c[1] for c in counts.values()], pa.int64())], ["word", "ordinary", "toxic"])

    size = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
    a, b = max(size.get(0, 0), 1), max(size.get(1, 0), 1)
    counts = learned.mapInArrow(distinct_words, "word binary, ordinary bigint, toxic bigint").groupBy("word").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    pooled = (F.col("ordinary") + F.col("toxic") + 1) / (a + b + 2)
    gap = (F.col("toxic") / b - F.col("ordinary") / a) / F.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    counts = saved(counts.withColumn("gap", gap), "word-counts")
    top = lambda df, order, k: b"".join(spell(bytes(r["word"])) for r in df.orderBy(order, "word").limit(k).collect())
    shared = top(counts.where(F.abs("gap") < EVIDENCE), F.desc(F.col("ordinary") + F.col("toxic")), SHARED_WORDS)
    in_toxic, in_ordinary = F.col("toxic") / b, F.col("ordinary") / a
    toxic = top(counts.where((F.col("gap") >= EVIDENCE) & (in_toxic >= RATIO * in_ordinary)), F.desc("gap"), OWN_WORDS) + shared
    ordinary = top(counts.where((F.col("gap") <= -EVIDENCE) & (in_ordinary >= RATIO * in_toxic)), F.asc("gap"), OWN_WORDS) + shared
    model = Model(toxic, ordinary, ())

    held = _scored(rows.where(~half).select(F.col("label").cast("long").alias("id"), "text"), model)
    seen = np.zeros((2, WINDOW * SPELLING + 1))
    for r in held.groupBy("id", "saving").count().collect():
        seen[r["id"], min(r["saving"], seen.shape[1] - 1)] += r["count"]
    return model._replace(scores=tuple(_rising(seen[1], seen.sum(axis=0))))


def _rising(hits: np.ndarray, total: np.ndarray) -> list[float]:
    """Shares of hits per saving, pooled where needed so that they never fall."""
    pools: list[list[float]] = []
    prior = float(hits.sum() / total.sum()) if total.sum() else 0.0
    for h, t in zip(hits + prior * 1e-3, total + 1e-3):
        pools.append([h, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            h2, t2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + h2, pools[-1][1] + t2, pools[-1][2] + k2]
    return [h / t for h, t, k in pools for _ in range(k)]


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, score (share of toxic texts at this saving, 0 to 1) and predicted (1 from 0.5 on) per row.

    Whole texts are scored window by window; null and empty texts save
    nothing and get the lowest score. Repeated rows give repeated results.
    """
    scores = F.array(*[F.lit(s) for s in model.scores])
    found = _scored(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), model)
    score = F.get(scores, F.least(F.col("saving"), F.lit(len(model.scores) - 1)))
    return found.select(F.col("id").alias(id_col), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns; null and empty texts stay."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in batches:
            found = (min(savings(x.as_py(), toxic, ordinary), len(model.scores) - 1) for x in batch.column(place))
            yield batch.filter(pa.array([model.scores[s] < 0.5 for s in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def learning_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` labelled texts, none from the fifth of the documents held out by a checksum of their id.

    The sample is drawn from the labels, so that only its texts are moved.
    """
    free = labels.select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    parts = max(1, round(free.count() / sample * 1000))
    drawn = free.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(parts)) < 1000)
    return docs.select("doc_id", "text").join(bounded_broadcast(drawn), "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, source_dir, "documents")
    model = train(learning_rows(docs, read_table(spark, source_dir, "labels")))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
