"""Alignment of two tokenizers: which ids of one stand for the same text as which ids of the other."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved
from genrelens.llm.packing import encoder

#: bytes of text that share one list of id pairs, about
BLOCK_BYTES = 8_000_000
#: bytes of text that are aligned at a time, about
STEP_BYTES = 500_000
#: room for an id of the second tokenizer in the number that stands for a pair
SHIFT = 24
#: what a linked document row holds
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Vocabularies:
    """A byte-level vocabulary (A) and one of sentence pieces (B), with the bytes of every entry."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece

        self.a, self.b = encoder(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
        names_a = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            names_a[self.a.encode_single_token(token)] = token
        names_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.bytes_a, self.bytes_b = np.array(names_a, dtype=object), np.array(names_b, dtype=object)
        self.size_a, self.size_b = (np.array([len(x) for x in names], dtype=np.int64) for names in (names_a, names_b))
        # the B id with the same bytes as each A id; whole pieces go before single bytes
        order = sorted(range(len(names_b)), key=lambda i: not self.b.is_byte(i))
        known = {names_b[i]: i for i in order if not (self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.array([known.get(x, -1) if x else -1 for x in names_a], dtype=np.int64)
        digits = [str(i) for i in range(max(len(names_a), len(names_b)))]
        #: every id followed by what can stand after it: another id of its side, the other side, the next group
        self.written = np.array([[d + mark for d in digits] for mark in (",", "|", ";")], dtype=object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Both id sequences of a text with a space before it, or None where they do not spell just that."""
        if not text:
            return None
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text, num_threads=1), dtype=np.int64)
        whole = b" " + text.encode()
        return (a, b) if all(b"".join(names[ids].tolist()) == whole for names, ids in ((self.bytes_a, a), (self.bytes_b, b))) else None


@lru_cache(2)
def vocabularies(path_a: str, path_b: str) -> Vocabularies:
    return Vocabularies(path_a, path_b)


def is_exact(v: Vocabularies, pairs: np.ndarray) -> np.ndarray:
    """Which pairs join an A id with the B id of the same bytes."""
    return v.same[pairs >> SHIFT] == pairs & (1 << SHIFT) - 1


def distinct_in_rows(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value), by row and value, and how often each occurs."""
    kinds, at = np.unique(values, return_inverse=True)
    both, times = np.unique(row * len(kinds) + at, return_counts=True)
    return both // max(len(kinds), 1), kinds[both % max(len(kinds), 1)], times


def align(v: Vocabularies, texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
    """Cut token sequences into the smallest groups that span the same bytes.

    Returns, per text, ``COUNTS``, and its written groups; then the distinct
    links as (text, pair, times).
    """
    sides = []
    for ids, size in ((np.concatenate([t[k] for t in texts]), s) for k, s in enumerate((v.size_a, v.size_b))):
        sides.append((ids, np.cumsum(size[ids])))
    (a, end_a), (b, end_b) = sides
    shared = np.zeros((2, int(end_a[-1]) + 1), dtype=bool)
    shared[0, end_a] = shared[1, end_b] = True
    shared = shared.all(axis=0)
    last_a, last_b = shared[end_a], shared[end_b]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    many_a, many_b = np.bincount(group_a), np.bincount(group_b)
    first_b = np.cumsum(many_b) - many_b
    text_a = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    text_of = text_a[last_a]

    # single tokens with the same bytes need no pairs: the A id says it all
    plain = (many_a[group_a] == 1) & (many_b[group_a] == 1) & (v.same[a] == b[first_b[group_a]])
    text, own, times = distinct_in_rows(text_a[plain], a[plain])
    links = [(text, own << SHIFT | v.same[own], times)]
    rest = np.flatnonzero(~plain)
    each = many_b[group_a[rest]]
    cuts = np.searchsorted(np.cumsum(each), np.arange(0, each.sum(), 4 * STEP_BYTES))
    for low, high in zip(cuts, [*cuts[1:], len(rest)]):
        at, n = rest[low:high], each[low:high]
        other = np.arange(n.sum()) + np.repeat(first_b[group_a[at]] - np.cumsum(n) + n, n)
        links.append(distinct_in_rows(np.repeat(text_a[at], n), np.repeat(a[at], n) << SHIFT | b[other]))

    # A ids of a group stand before its B ids
    place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + np.cumsum(many_a)[group_b]
    out = np.empty(len(a) + len(b), dtype=object)
    out[place_a] = v.written[last_a.astype(int), a]
    out[place_b] = v.written[2 * last_b, b]
    cuts = np.cumsum([0, *(len(t[0]) + len(t[1]) for t in texts)])
    written = ["".join(out[x:y].tolist())[:-1] for x, y in zip(cuts[:-1], cuts[1:])]
    counts = np.column_stack([[len(t[0]) for t in texts], [len(t[1]) for t in texts], np.bincount(text_of, minlength=len(texts)),
                              np.bincount(text_of, many_a * many_b, len(texts))]).astype(np.int64)
    return counts, written, summed(*(np.concatenate(x) for x in zip(*links)))


def summed(text: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per text and pair, by text; a pair can come from both kinds of groups."""
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])))[:len(text)]
    return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows (id, text) aligned and gathered into blocks, one row each.

    ``pairs`` lists the distinct id pairs that the block links and ``docs`` in
    how many of its texts; ``refs`` and ``times`` hold every text's pairs as
    places in that list, ``sizes`` of them per text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, task, made = vocabularies(path_a, path_b), TaskContext.get().partitionId(), 0
        ids, parts, waiting = [], [], []

        def step() -> None:
            held = [(k, t) for k, t in enumerate(waiting) if t is not None]
            counts, digests, sizes = np.zeros((len(waiting), 4), dtype=np.int64), [""] * len(waiting), np.zeros(len(waiting), dtype=np.int64)
            pair = times = np.zeros(0, dtype=np.int64)
            if held:
                rows = np.array([k for k, _ in held])
                counts[rows], written, (text, pair, times) = align(v, [t for _, t in held])
                sizes[rows] = np.bincount(text, minlength=len(held))
                for k, groups in zip(rows, written):
                    digests[k] = hashlib.sha256(groups.encode()).hexdigest()
            parts.append((counts, digests, sizes, pair, times))
            waiting.clear()

        def close() -> pa.RecordBatch:
            counts, digests, sizes, pair, times = zip(*parts)
            pairs, refs, seen = np.unique(np.concatenate(pair), return_inverse=True, return_counts=True)
            lists = [ids, *np.concatenate(counts).T, [d for part in digests for d in part], np.concatenate(sizes), pairs, seen,
                     refs.astype(np.int32), np.concatenate(times).astype(np.int32)]
            types = [pa.int64()] * 5 + [pa.string()] + [pa.int64()] * 3 + [pa.int32()] * 2
            return pa.record_batch([pa.array([task << 32 | made]), *(pa.array([x], pa.list_(t)) for x, t in zip(lists, types))],
                                   ["block", "ids", *COUNTS, "digests", "sizes", "pairs", "docs", "refs", "times"])

        size = done = 0
        for batch in batches:
            for i, text in zip(*batch.columns):
                text = text.as_py()
                ids.append(i.as_py())
                waiting.append(v.tokens(text))
                size += len(text or "") + 1
                if size - done > STEP_BYTES:
                    step()
                    done = size
                if size > BLOCK_BYTES:
                    if waiting:
                        step()
                    yield close()
                    ids, made, size, done = [], made + 1, 0, 0
                    parts.clear()
        if ids:
            if waiting:
                step()
            yield close()

    return docs.mapInArrow(run, "block bigint, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
                                "n_links array<bigint>, digests array<string>, sizes array<bigint>, pairs array<bigint>, "
                                "docs array<bigint>, refs array<int>, times array<int>")


def exact_counts(blocks: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows (a, n): texts that link an A id with its B id of the same bytes, added up in one vector per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(path_a, path_b)
        total = np.zeros(len(v.same), dtype=np.int64)
        for batch in batches:
            for pairs, docs in zip(*batch.columns):
                own = pairs.values.to_numpy()
                exact = is_exact(v, own)
                total[own[exact] >> SHIFT] += docs.values.to_numpy()[exact]
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["a", "n"])

    return blocks.select("pairs", "docs").mapInArrow(run, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n"))


def other_pairs(blocks: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows (block, pair, docs) for the pairs whose bytes differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(path_a, path_b)
        for batch in batches:
            for block, pairs, docs in zip(*batch.columns):
                own = pairs.values.to_numpy()
                other = ~is_exact(v, own)
                yield pa.record_batch([pa.array(np.full(other.sum(), block.as_py())), pa.array(own[other]),
                                       pa.array(docs.values.to_numpy()[other])], ["block", "pair", "docs"])

    return blocks.select("block", "pairs", "docs").mapInArrow(run, "block bigint, pair bigint, docs bigint")


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Link the ids that two tokenizers give to the same stretches of every whole text of ``docs``.

    ``path_a`` is a byte-level tokenizer file, read with a space before the
    text, ``path_b`` a sentence-piece model, which adds that space itself.
    Where tokens of both end at the same byte, a group ends; all A ids of a
    group are linked with all its B ids. A pair's count is the number of rows
    of ``docs`` that link it.

    Returns, per row, ``id_col``, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair has its A id's highest count), count_sum (counts
    of all links) and groups_sha256 (of the groups in order, written as
    ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts that either
    tokenizer does not spell byte by byte, have no tokens: zeros, and an
    empty digest. Repeated rows count one by one; an empty table gives an
    empty result.

    Nearly all links join two single tokens with the same bytes. They are
    counted in a vector over the A vocabulary, which is also what is sent to
    every task; only other pairs are shuffled, once per block of texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    blocks = saved(aligned_blocks(rows, path_a, path_b), "aligned-blocks", rows_at_once=1)
    others = other_pairs(blocks, path_a, path_b)
    counted = saved(others.groupBy("pair").agg(F.sum("docs").alias("n")), "pair-counts")
    # at most one row per A id
    top = exact_counts(blocks, path_a, path_b).select("a", "n", F.lit(True).alias("exact")).union(
        counted.groupBy(F.shiftright("pair", SHIFT).alias("a")).agg(F.max("n").alias("n"), F.lit(False).alias("exact"))).toArrow()
    a, n, exact = (top.column(c).to_numpy() for c in ("a", "n", "exact"))
    vectors = np.zeros((2, int(a.max(initial=0)) + 1), dtype=np.int64)
    vectors[0, a[exact]] = n[exact]
    np.maximum.at(vectors[1], a, n)
    known = docs.sparkSession.sparkContext.broadcast(vectors)

    def rate(block: pa.Table, found: pa.Table) -> pa.Table:
        v, (same, best) = vocabularies(path_a, path_b), known.value
        column = {c: block.column(c).chunk(0).values for c in block.column_names if c != "block"}
        pairs, refs, times, sizes = (column[c].to_numpy() for c in ("pairs", "refs", "times", "sizes"))
        count = same[pairs >> SHIFT]
        # both lists hold each other pair once
        count[~is_exact(v, pairs)] = found.column("n").to_numpy()[np.argsort(found.column("pair").to_numpy())]
        top = count == best[pairs >> SHIFT]
        of = np.repeat(np.arange(len(sizes)), sizes)
        total = np.zeros((2, len(sizes)), dtype=np.int64)
        np.add.at(total[0], of, times * top[refs])
        np.add.at(total[1], of, times * count[refs])
        return pa.table([column["ids"], *(column[c] for c in COUNTS), *map(pa.array, total), column["digests"]],
                        ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    values = others.select("block", "pair").join(counted, "pair").select("block", "pair", "n")
    texts = blocks.select("block", "ids", *COUNTS, "digests", "sizes", "pairs", "refs", "times")
    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        rate, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
              "groups_sha256 string").withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer of TOKENIZER_DIR divide every document."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, source_dir, "documents"), a, b)
