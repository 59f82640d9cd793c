"""From the analyzer's log to mention rows: current analysis, sentiment, entity and lemma."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.functions.text import entity_from_name, mention_sentiment, review_key, sentiment_defaulted
from genrelens.operators.joins import in_tasks
from genrelens.session import bounded_broadcast

REVIEW_KEY = ["collection", "orientation", "review_id"]
QUERY_TEXT_KEY = ["query_id", "text_no"]
# dictionary tables (nouns, exceptions, suffix rules) are broadcast up to this many rows
DICTIONARY_ROWS = 5_000_000


def review_key_rows(paths: DataFrame, path: str = "path") -> DataFrame:
    """(collection, orientation, review_id) of the review paths that yield an id."""
    k = review_key(path)
    return paths.select(k["collection"].alias("collection"), k["orientation"].alias("orientation"),
                        k["review_id"].alias("review_id")).where(
        F.col("review_id").isNotNull() & F.col("collection").isNotNull()).distinct()


def current_calls(calls: DataFrame, text_key: list[str]) -> DataFrame:
    """Latest OK call of each text (by called_at, ties by larger call_id): ``text_key + [call_id]``.

    One aggregate with ``max_by``; it combines partially before the shuffle.
    """
    ok = calls.where(F.col("status") == "OK")
    for k in text_key:
        ok = ok.where(F.col(k).isNotNull())
    return ok.groupBy(*text_key).agg(
        F.max_by("call_id", F.struct("called_at", "call_id")).alias("call_id")
    )


def entity_rows(entities: DataFrame, calls: DataFrame) -> DataFrame:
    """Entity rows of the given calls, logged copies once, with sentiment and entity.

    The join shuffles entities by ``call_id``; the de-duplication on
    ``(call_id, entity_pos)`` reuses that partitioning, so it adds no shuffle.
    """
    joined = entities.select("call_id", "entity_pos", "name", "score", "magnitude").join(calls, "call_id")
    return (
        joined.dropDuplicates(["call_id", "entity_pos"])
        .withColumn("sentiment", mention_sentiment("score", "magnitude"))
        .withColumn("entity", entity_from_name("name"))
        .drop("score", "magnitude")
    )


def mention_sentiments(entities: DataFrame) -> DataFrame:
    """One sentiment per distinct ``(call_id, entity_pos)``: score x magnitude, bad factors as 0."""
    return entities.dropDuplicates(["call_id", "entity_pos"]).select(
        "call_id",
        "entity_pos",
        mention_sentiment("score", "magnitude").alias("sentiment"),
        sentiment_defaulted("score", "magnitude").alias("defaulted"),
    )


def entity_lemmas(
    forms: DataFrame, nouns: DataFrame, exceptions: DataFrame, rules: DataFrame, form: str = "form"
) -> DataFrame:
    """Lemma of every distinct form: ``form, lemma, source, rule_no``.

    An exception of lowest rank wins; else the first suffix rule (by
    ``rule_no``) whose result is a known noun; else the form itself. The
    whole form is looked up, never its words, and an empty result is never
    taken. Rules are matched by an equi-join on the form's suffixes, so the
    dictionaries are never crossed with the forms.
    """
    forms = forms.select(F.col(form).alias("form")).where(F.col("form").isNotNull()).distinct()
    exc = (
        exceptions.dropDuplicates(["form", "lemma_rank"])
        .groupBy("form")
        .agg(F.min_by("lemma", "lemma_rank").alias("exc_lemma"))
    )
    rules_b = bounded_broadcast(rules.select("rule_no", "suffix", "replacement"), DICTIONARY_ROWS)
    nouns_b = bounded_broadcast(nouns.select(F.col("lemma").alias("result")).distinct(), DICTIONARY_ROWS)
    n = F.length("form")
    suffixes = forms.select("form", F.explode(F.sequence(F.lit(0), n)).alias("k")).select(
        "form",
        F.col("form").substr(n - F.col("k") + 1, F.col("k")).alias("suffix"),
        F.col("form").substr(F.lit(1), n - F.col("k")).alias("stem"),
    )
    candidates = (
        suffixes.join(rules_b, "suffix")
        .select("form", "rule_no", F.concat("stem", "replacement").alias("result"))
        .where(F.col("result") != "")
        .join(nouns_b, "result")
        .groupBy("form")
        .agg(F.min_by(F.struct("result", "rule_no"), "rule_no").alias("best"))
    )
    return (
        forms.join(bounded_broadcast(exc, DICTIONARY_ROWS), "form", "left")
        .join(candidates, "form", "left")
        .select(
            "form",
            F.coalesce("exc_lemma", F.col("best.result"), "form").alias("lemma"),
            F.when(F.col("exc_lemma").isNotNull(), F.lit("exception"))
            .when(F.col("best").isNotNull(), F.lit("rule"))
            .otherwise(F.lit("none"))
            .alias("source"),
            F.when(F.col("exc_lemma").isNull(), F.col("best.rule_no")).alias("rule_no"),
        )
    )


def changed_lemmas(nouns: DataFrame, exceptions: DataFrame, rules: DataFrame) -> DataFrame:
    """``form, lemma`` of every form whose lemma is another word, derived from the dictionaries alone.

    Such a form is an exception, or a noun with a rule's replacement at its
    end put back to the suffix. So the map grows with the dictionaries and
    not with the names that texts bring along.
    """
    n = F.length("lemma")
    ends = nouns.select("lemma").distinct().select("lemma", F.explode(F.sequence(F.lit(0), n)).alias("k")).select(
        F.col("lemma").substr(F.lit(1), n - F.col("k")).alias("stem"),
        F.col("lemma").substr(n - F.col("k") + 1, F.col("k")).alias("replacement"),
    )
    by_rule = ends.join(rules.select("suffix", "replacement"), "replacement").select(F.concat("stem", "suffix").alias("form"))
    forms = exceptions.select("form").unionByName(by_rule)
    return entity_lemmas(forms, nouns, exceptions, rules).where(F.col("lemma") != F.col("form")).select("form", "lemma")


def lemmatize(df: DataFrame, lemmas: DataFrame, column: str = "entity") -> DataFrame:
    """Replace ``column`` by its lemma; forms that ``lemmas`` does not hold are their own.

    A few forms (``movies``, ``films``) carry a large share of all mentions, so
    a shuffle join on the form would load one task with them; the map is as
    small as the dictionaries and is broadcast when a count proves it.
    """
    lm = bounded_broadcast(
        lemmas.select(F.col("form").alias(column), F.col("lemma").alias("__lemma")), DICTIONARY_ROWS
    )
    return df.join(lm, column, "left").withColumn(column, F.coalesce("__lemma", column)).drop("__lemma")


def review_mentions(
    review_files: DataFrame,
    calls: DataFrame,
    entities: DataFrame,
    nouns: DataFrame,
    exceptions: DataFrame,
    rules: DataFrame,
    collection: str | None = None,
    orientation: str | None = None,
    lemmas: bool = True,
    with_call_id: bool = False,
) -> DataFrame:
    """Mention rows of each review's current analysis.

    Columns: collection, orientation, review_id, entity_pos, name, entity,
    sentiment (plus call_id on request). Reviews are files whose path yields
    a review id; a review without an OK call gives no rows.
    """
    files = review_files.select("path").withColumn("k", review_key("path")).select(
        "path", "k.collection", "k.orientation", "k.review_id"
    ).where(F.col("review_id").isNotNull() & F.col("collection").isNotNull())
    if collection is not None:
        files = files.where(F.col("collection") == collection)
    if orientation is not None:
        files = files.where(F.col("orientation") == orientation)
    cur = current_calls(calls, ["review_path"]).withColumnRenamed("review_path", "path")
    reviews = files.join(cur, "path").drop("path")
    rows = entity_rows(in_tasks(entities, entities.count(), "call_id"), reviews)
    if lemmas:
        rows = lemmatize(rows, changed_lemmas(nouns, exceptions, rules))
    cols = REVIEW_KEY + ["entity_pos", "name", "entity", "sentiment"]
    return rows.select(*cols, *(["call_id"] if with_call_id else []))


def query_mentions(
    query_texts: DataFrame,
    calls: DataFrame,
    entities: DataFrame,
    nouns: DataFrame,
    exceptions: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Mention rows of each listed query text's current analysis, with the review rules."""
    texts = query_texts.select(*QUERY_TEXT_KEY).distinct()
    # few calls are about query texts: the entity rows of all others need no shuffle
    cur = bounded_broadcast(current_calls(calls, QUERY_TEXT_KEY).join(texts, QUERY_TEXT_KEY))
    rows = entity_rows(entities, cur)
    rows = lemmatize(rows, changed_lemmas(nouns, exceptions, rules))
    return rows.select(*QUERY_TEXT_KEY, "entity_pos", "name", "entity", "sentiment")
