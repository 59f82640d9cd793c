"""Language identification by prediction by partial matching over bytes, with frozen statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, text_share

#: bytes of context at most
ORDER = 3
#: bytes of text per language that the model learns from, about; texts are chosen by their hash
SAMPLE_BYTES = 4_000_000
#: what a text without letters, or a null one, is called
UNDECIDED = "und"

_WIDTH = ORDER + 1


class Model(NamedTuple):
    """Code lengths in bits per language, for each string of bytes that one language at least has shown.

    ``grams[k]`` holds the sorted strings of k + 1 bytes and ``bits[k]`` the
    cost of their last byte after the others; ``escapes[k]`` what it costs to
    give up a context of k bytes, by the sorted ``contexts[k]``.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _strings(raw: np.ndarray, size: int) -> np.ndarray:
    """The string of ``size`` bytes that ends at each byte, as a number; zero bytes stand before the text."""
    out = np.zeros(len(raw), dtype=np.uint32)
    for k in range(size):
        out[k:] |= raw[:len(raw) - k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _body(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)


def count_strings(texts: DataFrame) -> DataFrame:
    """How often each string of four bytes ends a position, per language, for the rows (lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).append(_strings(_body(text), _WIDTH))
            for lang, parts in by_lang.items():
                strings, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(strings)), pa.array(strings.astype(np.int64)),
                                       pa.array(counts.astype(np.int64))], ["lang", "string", "n"])

    return texts.mapInArrow(run, "lang string, string bigint, n bigint").groupBy("lang", "string").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Context trees of every language in ``texts``; null texts and languages are left out.

    A byte seen n times in a context of N bytes with d different ones costs
    -log2(n / (N + d)) there, and leaving the context for the next shorter one
    -log2(d / (N + d)). Bytes never seen at all cost 8 bits in the end.
    Languages are sampled down to ``sample_bytes``, so their number bounds the
    model.
    """
    rows = texts.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["size"] or 0 for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | (F.col("lang") == name) & text_share("text", min(1.0, sample_bytes / max(size, 1)))
    counted = count_strings(rows.where(chosen).distinct()).toArrow()
    languages = sorted(sizes)
    own = np.array([languages.index(x) for x in counted["lang"].to_pylist()], dtype=np.int64)
    strings, n = counted["string"].to_numpy(), counted["n"].to_numpy()
    grams, bits, contexts, escapes = [], [], [], []
    for k in range(_WIDTH):
        mask = (1 << 8 * (k + 1)) - 1
        gram, at = np.unique(strings & mask, return_inverse=True)
        count = np.zeros((len(gram), len(languages)))
        np.add.at(count, (at, own), n)
        context, of = np.unique(gram >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, of, count)
        np.add.at(kinds, of, count > 0)
        leave = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        if k:
            shorter = bits[-1][np.searchsorted(grams[-1], gram & (mask >> 8))]
        else:
            shorter = np.full((len(gram), len(languages)), 8.0)
        bits.append(np.where(count > 0, -np.log2(np.maximum(count, 1) / (total + kinds)[of]), -np.log2(leave)[of] + shorter))
        grams.append(gram.astype(np.uint32))
        contexts.append(context.astype(np.uint32))
        escapes.append(-np.log2(leave))
    return Model(languages, grams, bits, contexts, escapes)


def code_lengths(raw: np.ndarray, model: Model) -> np.ndarray:
    """Bits that each language's model takes for a text.

    Every position is looked up with its longest context; those that no
    language has seen there pay for the escape and go on with the next
    shorter one.
    """
    cost = np.zeros(len(model.languages))
    strings, often = np.unique(_strings(raw, _WIDTH), return_counts=True)
    for k in range(_WIDTH - 1, -1, -1):
        if not len(strings):
            break
        at = np.minimum(np.searchsorted(model.grams[k], strings), len(model.grams[k]) - 1)
        known = model.grams[k][at] == strings
        cost += often[known] @ model.bits[k][at[known]]
        strings, often = strings[~known], often[~known]
        if len(strings):
            context = strings >> np.uint32(8)
            at = np.minimum(np.searchsorted(model.contexts[k], context), len(model.contexts[k]) - 1)
            met = model.contexts[k][at] == context
            cost += often[met] @ model.escapes[k][at[met]]
            strings = strings & np.uint32((1 << 8 * k) - 1)
    return cost + 8.0 * often.sum()


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, lang_pred and score per row: the language that codes the whole text in the fewest bits.

    The score is that language's share when each weighs 2 to the power of
    minus its code length per text, between 0 and 1. Null texts and texts
    without a letter give ``UNDECIDED`` and 0, as does a model without
    languages; ties go to the first language by name.
    """
    shared: Broadcast[Model] = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            names, scores = [], []
            for body in batch.column(1):
                body = body.as_py()
                if not held.languages or body is None or not any(map(str.isalpha, body)):
                    names.append(UNDECIDED)
                    scores.append(0.0)
                    continue
                bits = code_lengths(_body(body), held)
                best = int(np.argmin(bits))
                names.append(held.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()))
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id bigint, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
