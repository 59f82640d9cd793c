"""Entity-level sentiment analysis of texts by any analyzer, and a built-in one that works from dictionaries.

An analyzer is a function from a text to (name, score, magnitude) triples,
the fields that the pipeline reads from a service's response. ``analyze_with``
calls it on the executors with retries; ``analyze_with_journal`` also keeps
what was analysed, so that a later run calls only for what is missing.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.functions.text import entity_from_name, mention_sentiment
from genrelens.operators.mentions import changed_lemmas, lemmatize
from genrelens.session import path_exists

Analyzer = Callable[[str], Iterable[tuple[str, float, float]]]
ENTITY_SCHEMA = "array<struct<name:string,score:double,magnitude:double>>"
ANALYSIS_SCHEMA = f"attempts int, status string, error string, entities {ENTITY_SCHEMA}"
# each dictionary of the built-in analyzer is held by every task, up to this many rows
DICTIONARY_ROWS = 2_000_000


class Lexicon:
    """The built-in analyzer: nouns are entities, and feel as the opinion words of their sentence do.

    A sentence ends at ``.``, ``!`` or ``?``. Its score is the mean of its
    opinion words' scores, its magnitude their absolute sum; both are 0
    without opinion words. A word is a noun if the noun index holds it or
    what an exception or a suffix rule makes of it. Case does not matter.
    """

    WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

    def __init__(self, nouns: set[str], irregular: set[str], endings: list[tuple[str, str]], opinions: dict[str, float]):
        self.nouns, self.irregular, self.endings, self.opinions = nouns, irregular, endings, opinions

    @classmethod
    def from_tables(cls, nouns: DataFrame, exceptions: DataFrame, rules: DataFrame, opinions: DataFrame) -> "Lexicon":
        def rows(df: DataFrame) -> list:
            found = df.limit(DICTIONARY_ROWS + 1).collect()
            if len(found) > DICTIONARY_ROWS:
                raise ValueError(f"a dictionary of the analyzer has more than {DICTIONARY_ROWS} rows")
            return found

        return cls({r.lemma for r in rows(nouns)}, {r.form for r in rows(exceptions.select("form").distinct())},
                   [(r.suffix, r.replacement) for r in rows(rules)], {r.word: r.score for r in rows(opinions)})

    def is_noun(self, word: str) -> bool:
        return word in self.nouns or word in self.irregular or any(
            word.endswith(suffix) and word[:len(word) - len(suffix)] + new in self.nouns for suffix, new in self.endings)

    def __call__(self, text: str) -> list[tuple[str, float, float]]:
        out = []
        for sentence in re.split(r"[.!?]+", re.sub(r"<br\s*/?>", " ", text.lower())):
            words = self.WORD.findall(sentence)
            felt = [self.opinions[w] for w in words if w in self.opinions]
            score = sum(felt) / len(felt) if felt else 0.0
            out += [(w, score, sum(map(abs, felt))) for w in words if self.is_noun(w)]
        return out


def analyze_with(
    texts: DataFrame,
    make_client: Callable[[], Analyzer],
    key: str | list[str] = "path",
    attempts: int = 4,
    delay: float = 1.0,
) -> DataFrame:
    """Call an analyzer per text with retries: one row (key, attempts, status, error, entities) for each row.

    ``make_client`` runs once per partition. Blank and null texts are rejected
    without a call; failures become rows. Calls are side effects, so save the
    result once.
    """
    keys = [key] if isinstance(key, str) else key

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        client = make_client()
        for pdf in batches:
            out = []
            for text in pdf["text"]:
                if text is None or not str(text).strip():
                    out.append((0, "INVALID_ARGUMENT", "empty text", None))
                    continue
                err = None
                for n in range(1, attempts + 1):
                    try:
                        ents = [{"name": a, "score": float(b), "magnitude": float(c)} for a, b, c in client(text)]
                        out.append((n, "OK", None, ents))
                        break
                    except Exception as e:  # failures become rows
                        err = f"{type(e).__name__}: {e}"
                        if n < attempts:
                            time.sleep(delay)
                else:
                    out.append((attempts, "FAILED", err, None))
            found = pd.DataFrame(out, columns=["attempts", "status", "error", "entities"])
            yield pd.concat([pdf[keys].reset_index(drop=True), found], axis=1)

    rows = texts.select(*keys, "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in keys)
    return rows.mapInPandas(run, f"{kinds}, {ANALYSIS_SCHEMA}")


def analyze_with_journal(
    texts: DataFrame,
    make_client: Callable[[], Analyzer],
    journal: str,
    version: str,
    key: str = "path",
    calls_per_round: int = 1_000_000,
    **retries,
) -> DataFrame:
    """As ``analyze_with``, but each text is sent once, however often the job is stopped and run again.

    The folder ``journal`` keeps every finished call with a digest of its text
    and the analyzer's ``version``. Texts go out in rounds of about
    ``calls_per_round``; a round enters the journal as a whole, so a job that
    ends early repeats at most the calls of its last round. Changed texts,
    failed calls and other versions are called for again. Returns one row per
    row of ``texts``.
    """
    spark = texts.sparkSession
    rows = texts.select(key, "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    mark = ["digest", "version"]
    kind = texts.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, {ANALYSIS_SCHEMA}, digest string, version string, run string"

    def known() -> DataFrame:
        if not path_exists(spark, journal):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(journal).where(F.col("version") == version)

    open_texts = rows.join(known().where("status <> 'FAILED'").select(key, "digest"), [key, "digest"], "left_anti")
    rounds = -(-open_texts.count() // calls_per_round)
    run = uuid.uuid4().hex
    for k in range(rounds):
        now = open_texts.where(F.pmod(F.xxhash64("digest", key), F.lit(rounds)) == k)
        called = analyze_with(now.withColumn("version", F.lit(version)), make_client, [key, *mark], **retries)
        called.withColumn("run", F.lit(run)).select(*[c.split()[0] for c in (key, "attempts", "status", "error", "entities", *mark, "run")]) \
            .write.mode("append").parquet(journal)
    # a text that failed before has an older row as well; good analyses come first, then those of this run
    best = F.max_by(F.struct("attempts", "status", "error", "entities"), F.struct(F.col("status") != "FAILED", F.col("run") == run))
    answers = known().groupBy(key, "digest").agg(best.alias("a"))
    return rows.join(answers, [key, "digest"]).select(key, "a.*")


def analysed_mentions(analyses: DataFrame, keys: list[str], nouns: DataFrame, exceptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Mention rows (keys, entity_pos, name, entity, sentiment) of analysed texts, by the rules for logged responses."""
    rows = analyses.select(*keys, F.posexplode("entities").alias("entity_pos", "e")).select(
        *keys, "entity_pos", F.col("e.name").alias("name"), entity_from_name("e.name").alias("entity"),
        mention_sentiment(F.col("e.score"), F.col("e.magnitude")).alias("sentiment"))
    return lemmatize(rows, changed_lemmas(nouns, exceptions, rules))
