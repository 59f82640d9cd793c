"""Secrets in text: fixed patterns, and formats that are inferred from what the patterns find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log, log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved

#: pattern of each kind, in the order of equal starts; the first group, if any, is the credential
PATTERNS = {
    "assign": r"""(?=[PSTApsta])(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: characters that a credential has at least; a match with a shorter one still uses up its text
LEAST_CHARS = 12
#: what else could be a credential: long runs of the same characters
CANDIDATE = r"[A-Za-z0-9+/_.=-]{12,}"
#: kind of the candidates that no pattern covers, as a format of its own
ORDINARY = "ordinary"
#: classes of characters that a format tells apart; others stand for themselves
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
#: distinct strings of each kind that a format is learned from at most, drawn by hash, and their greatest length
SAMPLE, SAMPLE_CHARS = 3000, 200
#: distinct strings that a format needs at least
FEWEST = 20
#: chance that two states which behave alike are kept apart
ALPHA = 1e-3
#: bits by which a credential's format has to explain a candidate better than the ordinary one
MARGIN = 12.0

_CLASS = str.maketrans({c: k for k, chars in CLASSES.items() for c in chars})
_SYMBOLS = len(CLASSES) + len("+/_.=-")


def base_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Matches of ``PATTERNS`` as (start, place of the kind, kind, end, credential), by start and kind."""
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            if len(value := m[m.re.groups]) >= LEAST_CHARS:
                found.append((m.start(), place, kind, m.end(), value))
    return sorted(found)


def candidates(text: str, spans: list[tuple]) -> list[tuple[int, int, str]]:
    """Runs that could be credentials and share no character with ``spans``, which are sorted by start."""
    out, at, reach = [], 0, 0
    for m in re.finditer(CANDIDATE, text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][3])
            at += 1
        if reach <= m.start():
            out.append((m.start(), m.end(), m[0]))
    return out


class Automaton:
    """A probabilistic automaton over classes of characters.

    ``moves`` maps, per state, a class to [next state, times taken]; ``seen``
    counts arrivals and ``ends`` the strings that end there.
    """

    def __init__(self, strings: list[str]):
        """The prefix tree of ``strings``, with its compatible states merged."""
        self.moves: list[dict[str, list[int]]] = [{}]
        self.seen, self.ends = [0], [0]
        for s in strings:
            state = 0
            self.seen[0] += 1
            for c in s.translate(_CLASS):
                if c not in self.moves[state]:
                    self.moves[state][c] = [len(self.moves), 0]
                    self.moves.append({})
                    self.seen.append(0)
                    self.ends.append(0)
                move = self.moves[state][c]
                move[1] += 1
                state = move[0]
                self.seen[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Go through the tree from its root; each state joins the first settled one that it is compatible with, or settles."""
        settled, settled_set = [0], {0}
        waiting = [0]
        while waiting:
            state = waiting.pop(0)
            for c in sorted(self.moves[state]):
                below = self.moves[state][c][0]
                if below in settled_set:
                    continue
                same = next((s for s in settled if self._compatible(s, below)), None)
                if same is None:
                    settled.append(below)
                    settled_set.add(below)
                    waiting.append(below)
                else:
                    self.moves[state][c][0] = same
                    self._fold(same, below)
                    # what was folded in can bring new moves to states that were done
                    waiting.extend(s for s in settled if s not in waiting and any(m[0] not in settled_set for m in self.moves[s].values()))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether ends and moves of two states, and of all that follow, differ by chance only (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            bound = (0.5 * log(2 / ALPHA)) ** 0.5 * (n ** -0.5 + m ** -0.5)
            if bound >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(c), self.moves[b].get(c)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a`` and what follows it."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, (below, times) in self.moves[b].items():
                if c in self.moves[a]:
                    self.moves[a][c][1] += times
                    pairs.append((self.moves[a][c][0], below))
                else:
                    self.moves[a][c] = [below, times]

    def bits(self, text: str, strict: bool = False) -> float:
        """Bits that the format needs for the classes of ``text`` and its end.

        Classes that a state never saw have a small chance and lead to no
        state, where all classes are alike; if ``strict``, they rule the text out.
        """
        state, out = 0, 0.0
        for c in [*text.translate(_CLASS), None]:
            if state is None:
                out += log2(_SYMBOLS + 1)
                continue
            move = self.moves[state].get(c, (None, 0))
            times = self.ends[state] if c is None else move[1]
            if strict and not times:
                return float("inf")
            out -= log2((times + 0.1) / (self.seen[state] + 0.1 * (_SYMBOLS + 1)))
            state = move[0]
        return out


def infer_formats(found: DataFrame) -> dict[str, Automaton]:
    """One automaton per kind, from a bounded sample of the distinct strings in ``found`` (kind, value)."""
    short = found.where(F.length("value") <= SAMPLE_CHARS).distinct()
    formats = {}
    for kind in [*PATTERNS, ORDINARY]:
        own = short.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()
        if len(own) >= FEWEST:
            formats[kind] = Automaton([r.value for r in own])
    return formats


def likely_kind(formats: dict[str, Automaton], text: str) -> str | None:
    """The credential format that explains ``text`` best, if by ``MARGIN`` better than the ordinary one."""
    bits = {kind: f.bits(text, strict=True) for kind, f in formats.items() if kind != ORDINARY}
    if ORDINARY not in formats or not bits:
        return None
    best = min(bits, key=bits.get)
    return best if formats[ORDINARY].bits(text) - bits[best] >= MARGIN else None


def scanned(docs: DataFrame) -> DataFrame:
    """Base spans and open candidates of every row (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, others = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                own = base_spans(text)
                spans.append([{"kind": kind, "start": start, "stop": end, "value": value} for start, _, kind, end, value in own])
                others.append([{"kind": ORDINARY, "start": start, "stop": end, "value": value} for start, end, value in candidates(text, own)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("value", pa.string())]))
            yield pa.record_batch([batch.column("id"), pa.array(spans, kind), pa.array(others, kind)], ["id", "spans", "others"])

    span = "array<struct<kind:string,start:bigint,stop:bigint,value:string>>"
    return docs.mapInArrow(run, f"id bigint, spans {span}, others {span}")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Credentials in every whole text of ``docs``.

    Returns, per row, ``id_col``, spans (found by ``PATTERNS``) and added
    (found by format), both as arrays of (kind, start, stop, value) by start
    and kind; places count code points, stop excluded. A null or empty text
    has none; repeated rows give repeated results.

    What the patterns find is labelled with its kind. From a sample of it,
    and of all other long runs, a probabilistic automaton is inferred per
    kind: the states of a prefix tree are merged where their statistics
    agree. Every run that no pattern covers is then scored by all automata.
    With under ``FEWEST`` strings of a kind, that kind adds nothing.
    """
    held = saved(scanned(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))), "scanned-texts")
    labelled = held.select(F.explode(F.concat("spans", "others")).alias("s")).select("s.kind", "s.value")
    formats = docs.sparkSession.sparkContext.broadcast(infer_formats(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = lru_cache(100_000)(lambda value: likely_kind(formats.value, value))
        for batch in batches:
            added = [[s | {"kind": kind} for s in row.as_py() if (kind := kind_of(s["value"]))] for row in batch.column("others")]
            yield pa.record_batch([batch.column("id"), batch.column("spans"), pa.array(added, batch.column("others").type)], ["id", "spans", "added"])

    return held.mapInArrow(run, held.schema).withColumnRenamed("others", "added").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers, places and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    place = lambda s: F.array_position(F.array(*map(F.lit, PATTERNS)), s["kind"])
    both = F.array_sort(F.transform(F.concat("spans", "added"), lambda s: F.struct(
        s["start"].alias("start"), place(s).alias("place"), s["kind"].alias("kind"), s["stop"].alias("stop"))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
                        written(both).alias("spans"), F.size("added").cast("long").alias("n_added"))
