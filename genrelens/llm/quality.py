"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.llm.common import BLANKS, read_table, saved

#: characters that prose seldom needs
SYMBOLS = "#*$%&|<>"
#: frequent short words of the languages that the rules accept, as they stand within a sentence
STOP_WORDS = {
    "en": ["the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "was", "a", "it", "on", "as"],
    "de": ["der", "die", "das", "und", "in", "zu", "den", "von", "ist", "nicht", "ein", "für", "mit", "des", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour", "dans", "du", "à", "au"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "una", "para", "lo"],
}


class Rule(NamedTuple):
    """Keep a text if ``measure`` lies within [low, high]; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: what a text must meet to stay; measures are defined in ``measured``
RULES = [
    Rule("n_words", 10, None),
    Rule("repeat_word_share", None, 0.2),
    Rule("doubled_word_share", None, 0.2),
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("words_without_stop_word", None, 60),
    Rule("dup_line_share", None, 0.5),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.5),
]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts and ratios of every whole text, added to ``docs`` as the columns of the struct ``m``.

    Words are runs of other characters than space and U+0009 to U+000D. A
    null text counts as empty, and ratios of nothing are 0. Repeats compare
    five-word windows by a 64-bit hash. Everything is a built-in expression;
    each step is a column of its own, so that Spark evaluates it once.
    """
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    without = lambda c, chars, put="": reduce(lambda x, ch: F.replace(x, F.lit(ch), F.lit(put)), chars, c)
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(without(body, BLANKS[1:], " "), " "), ""))
    df = df.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    df = df.withColumn("_n", F.size("_words").cast("long"))

    w, windows = F.col("_words"), F.greatest(F.size("_words") - 4, F.lit(0))
    five = F.arrays_zip(*[F.slice(w, k + 1, windows) for k in range(5)])
    df = df.withColumn("_grams", F.transform(five, lambda x: F.xxhash64(x)))
    # places are sorted by hash only where some window occurs twice
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.array_sort(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, k: F.coalesce(e["h"] == F.get(F.col("_sorted"), k - 1)["h"], F.lit(False)) | F.coalesce(
        e["h"] == F.get(F.col("_sorted"), k + 1)["h"], F.lit(False))
    df = df.withColumn("_places", F.array_sort(F.transform(F.filter("_sorted", same), lambda e: e["i"])))
    covered = F.aggregate(
        "_places", F.struct(F.lit(-5).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(5), i - s["last"])).alias("n")), lambda s: s["n"])
    df = df.withColumn("_repeat", F.coalesce(covered, F.lit(0).cast("long")))

    stop = F.array(*[F.lit(x) for x in sorted({x for words in STOP_WORDS.values() for x in words})])
    starts = lambda pattern: F.size(F.filter("_lines", lambda x: x.rlike(pattern)))
    n_lines = F.size("_lines")
    word_chars = F.length(F.array_join("_words", ""))
    symbols = F.length(body) - F.length(without(body, SYMBOLS))
    duplicates = n_lines - F.size(F.array_distinct("_lines"))
    doubled = F.size(F.filter("_words", lambda x, i: x == F.get(w, i - 1)))
    m = F.struct(
        F.col("_n").alias("n_words"), word_chars.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"), F.col("_repeat").alias("n_repeat_words"),
        ratio(F.col("_repeat"), F.col("_n")).alias("repeat_word_share"),
        ratio(word_chars, F.col("_n")).alias("mean_word_chars"), ratio(symbols, F.col("_n")).alias("symbols_per_word"),
        ratio(doubled, F.col("_n")).alias("doubled_word_share"),
        F.when(F.arrays_overlap("_words", stop), 0).otherwise(F.col("_n")).alias("words_without_stop_word"),
        ratio(duplicates, n_lines).alias("dup_line_share"),
        ratio(starts("^\\s*[-*•‣]"), n_lines).alias("bullet_line_share"),
        ratio(starts("(\\.\\.\\.|…)\\s*$"), n_lines).alias("ellipsis_line_share"),
    )
    return df.withColumn("m", m).select(*docs.columns, "m")


def verdict(rules: list[Rule] = RULES, m: str = "m") -> Column:
    """One expression that is true where a text meets every rule of the table."""
    tests = [F.lit(True)]
    for rule in rules:
        value = F.col(f"{m}.{rule.measure}")
        tests += [value >= rule.low] if rule.low is not None else []
        tests += [value <= rule.high] if rule.high is not None else []
    return reduce(Column.__and__, tests)


def failed_base(m: str = "m") -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (F.col(f"{m}.n_words") < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * F.col(f"{m}.n_words"))


def keep_good(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that meet the rules, with all their columns; null texts go."""
    rows = measured(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")))
    # a filter on the measures would make Spark write all their steps out in full, and plan for minutes;
    # so the verdict is written beside its row, and the filter reads it
    return saved(rows.select("row", (~failed_base() & verdict(rules)).alias("kept")), "rated-texts").where("kept").select("row.*")


def rate_documents(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict per row of ``docs``; repeated rows give repeated results, null texts fail.

    ``base_failed`` tells ``failed_base``, which no table of rules lifts. The
    result is written first: Spark would push a filter on it through every
    step of the measures, and plan for minutes.
    """
    rows = measured(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")))
    failed = failed_base()
    return saved(rows.select(F.col("id").alias(id_col), "m.*", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept")), "ratings")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, ratios and the verdict for every document."""
    out = rate_documents(read_table(spark, source_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *[c for c in out.columns if c not in first])
