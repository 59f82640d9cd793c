"""Exact BPE encoding and decoding; long unsplit text is encoded in halves that are joined like a tree."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from genrelens.llm.common import read_table

#: characters of a run of letters or marks up to which it is encoded in one go
LEAF = 256
#: tokens on each side of a join that are encoded again at first
JOIN = 4
#: different words whose ids a task remembers at a time
REMEMBERED = 400_000


class Codec:
    """A tokenizer file with word ends, applied word by word.

    White space separates words and leaves no token, so a text's ids are those
    of its words in a row. Words are looked up once per task.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"]
        # the same merges, for text that does not end a word
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.final = self.whole.model
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.names = {i: t for t, i in self.whole.get_vocab(with_added_tokens=True).items()}
        self.known: dict[str, tuple[str, str, int]] = {}

    def long_run(self, symbols: str) -> list[int]:
        """Ids of one pre-token, given in the vocabulary's byte symbols, by tree concatenation.

        Leaves of at most ``LEAF`` symbols are encoded on their own; neighbours
        are then joined in pairs until one sequence is left. The last leaf
        ends the word, the others do not.
        """
        cuts = range(0, len(symbols), LEAF)
        parts = [self._encode(symbols[i:i + LEAF], i + LEAF >= len(symbols)) for i in cuts]
        while len(parts) > 1:
            parts = [self._join(parts[i], parts[i + 1], i + 2 == len(parts)) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def _encode(self, symbols: str, ends: bool) -> list[int]:
        return [t.id for t in (self.final if ends else self.inner).tokenize(symbols)]

    def _symbols(self, ids: list[int], ends: bool) -> str:
        out = "".join(self.names[i] for i in ids)
        return out.removesuffix(self.suffix) if ends else out

    def _join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """Ids of two encoded neighbours as one run.

        A window around the join is encoded again. Where it meets what is
        left on either side, both neighbours must come out unchanged when
        encoded as a pair; a sequence in which every pair does is the encoding
        of the whole. Otherwise the window doubles.
        """
        size = JOIN
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            to_end = ends and b == len(right)
            window = self._encode(self._symbols(left[a:] + right[:b], to_end), to_end)
            if (a == 0 or self._agree(left[a - 1], window[0], to_end and len(window) == 1)) and (
                    b == len(right) or self._agree(window[-1], right[b], ends and b == len(right) - 1)):
                return left[:a] + window + right[b:]
            size *= 2

    def _agree(self, a: int, b: int, ends: bool) -> bool:
        return self._encode(self._symbols([a, b], ends), ends) == [a, b]

    def word(self, word: str) -> list[int]:
        """Ids of text without white space, of any length."""
        if len(word) <= LEAF or any(t in word for t in self.added):
            return self.whole.encode(word, add_special_tokens=False).ids
        ids = []
        for symbols, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(word)):
            ids += self.long_run(symbols)
        return ids

    def text(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids in decimal and the decoded text, each joined by spaces."""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        missing = list({w for w in words if w not in self.known})
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = list(set(words))
        short = [w for w in missing if len(w) <= LEAF]
        found = dict(zip(short, (e.ids for e in self.whole.encode_batch_fast(short, add_special_tokens=False))))
        for w in missing:
            ids = found[w] if w in found else self.word(w)
            self.known[w] = (" ".join(map(str, ids)), " ".join(self.names[i] for i in ids), len(ids))
        parts = [p for w in words if (p := self.known[w])[2]]
        return sum(p[2] for p in parts), " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


@lru_cache(2)
def codec(path: str) -> Codec:
    """One codec per process; the threads that the library would start are left to Spark's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids and decoded text of every whole text of ``docs``, exactly as the tokenizers library gives them.

    ``tokenizer`` is a file that executors can read, with word ends and without
    a decoder, so decoding joins the tokens' names by spaces. Returns
    ``id_col``, n_tokens, ids (decimal, joined by spaces) and decoded. A null
    text counts as empty and has no ids; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                n, ids, decoded = zip(*(held.text(x.as_py() or "") for x in rows.column(1)))
                yield pa.record_batch([rows.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                                       pa.array(decoded, pa.string())], ["id", "n_tokens", "ids", "decoded"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id bigint, n_tokens bigint, ids string, decoded string")
    return found.withColumnRenamed("id", id_col)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text, with the vocabulary that TOKENIZER_DIR holds."""
    found = encode_documents(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
