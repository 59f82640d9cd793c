"""Jobs that analyse texts themselves instead of reading the service's log."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrelens.functions.text import review_key
from genrelens.operators import analyzer as A
from genrelens.operators import classify as C
from genrelens.operators import mentions as M
from genrelens.operators import queries as Q
from genrelens.operators.joins import in_tasks
from genrelens.plans import stages as S
from genrelens.plans.jobs import saved_classifier
from genrelens.session import checkpointed
from genrelens.sources.tables import Tables

# reviews whose mentions a task compares, about
REVIEWS_PER_TASK = 20_000


def _lexicon(t: Tables) -> A.Lexicon:
    return A.Lexicon.from_tables(t.noun_index, t.lemma_exceptions, t.suffix_rules, t.opinion_words)


def _lexicon_version(lexicon: A.Lexicon) -> str:
    """A name that changes with the dictionaries."""
    parts = [sorted(lexicon.nouns), sorted(lexicon.irregular), sorted(lexicon.endings), sorted(lexicon.opinions.items())]
    return "lexicon-" + hashlib.sha1(repr(parts).encode()).hexdigest()[:12]


def analyze_entity_sentiment(spark: SparkSession, source_dir: str, make_client: Callable[[], A.Analyzer] | None = None,
                             version: str | None = None, journal: str | None = None) -> DataFrame:
    """Send every review text to an entity-sentiment analyzer: path, attempts, status, error and entities per file.

    ``make_client`` makes the client of a service in each task, and
    ``version`` names the service's model; the default is the built-in
    lexicon. Finished calls are kept in the folder ``journal``, so a run
    after a stop sends only what is missing.
    """
    t = Tables(spark, source_dir)
    if make_client is None:
        lexicon = _lexicon(t)
        version, make_client = _lexicon_version(lexicon), lambda: lexicon
    elif version is None:
        raise ValueError("name the version of the analyzer's model, so that its analyses can be told from others")
    return A.analyze_with_journal(t.review_files, make_client, journal or S.workspace(spark, source_dir).path("analyses"), version)


def classify_literal_texts(spark: SparkSession, source_dir: str,
                           texts: DataFrame | Iterable[tuple[int, str | None]] | None = None) -> DataFrame:
    """The nine best genres for texts given in the call, by the saved classifier.

    ``texts`` holds (query_id, text), as a table or as plain tuples; all texts
    of a query count together. The default is every row of query_texts. The
    built-in lexicon analyses them on the spot. Queries with blank texts only
    give no rows.
    """
    t = Tables(spark, source_dir)
    if texts is None:
        texts = t.query_texts
    elif not isinstance(texts, DataFrame):
        texts = spark.createDataFrame(list(texts), "query_id bigint, text string")
    lexicon = _lexicon(t)
    analyses = checkpointed(A.analyze_with(texts, lambda: lexicon, "query_id"))
    mentions = A.analysed_mentions(analyses, ["query_id"], t.noun_index, t.lemma_exceptions, t.suffix_rules)
    analysed = analyses.where("status = 'OK'").select("query_id").distinct()
    return C.classify(Q.query_entity_stats(mentions), analysed, saved_classifier(spark, source_dir))


def compare_analyses(reviews: DataFrame, logged: DataFrame, other: DataFrame) -> DataFrame:
    """How far two analyses of the same reviews agree, per collection and orientation.

    ``reviews`` holds one row per review; ``logged`` and ``other`` their
    mentions. A pair is a review and an entity; its value is the mean
    sentiment. One aggregate over both sides finds the pairs they share.
    """
    group = ["collection", "orientation"]
    sides = logged.select(*M.REVIEW_KEY, "entity", F.col("sentiment").alias("a"), F.lit(None).cast("double").alias("b")).unionByName(
        other.select(*M.REVIEW_KEY, "entity", F.lit(None).cast("double").alias("a"), F.col("sentiment").alias("b")))
    pairs = in_tasks(sides, reviews.count(), *M.REVIEW_KEY, rows_per_task=REVIEWS_PER_TASK).groupBy(*M.REVIEW_KEY, "entity").agg(F.avg("a").alias("a"), F.avg("b").alias("b"))
    shared = F.col("a").isNotNull() & F.col("b").isNotNull()
    sign = lambda c: F.when(F.abs(c) <= 1e-6, 0.0).otherwise(F.signum(c))
    both = lambda c: F.when(shared, F.col(c))
    found = pairs.groupBy(*group).agg(
        F.count("a").alias("log_pairs"), F.count("b").alias("lexicon_pairs"), F.count_if(shared).alias("shared_pairs"),
        F.count_if(shared & (sign("a") == sign("b"))).alias("same_sign"),
        F.covar_pop(both("a"), both("b")).alias("ab"), F.var_pop(both("a")).alias("aa"), F.var_pop(both("b")).alias("bb"))
    counts = reviews.groupBy(*group).agg(F.count(F.lit(1)).alias("reviews"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    spread = F.sqrt(F.col("aa") * F.col("bb"))
    return counts.join(found, group, "left").select(
        *group, "reviews", zero("log_pairs"), zero("lexicon_pairs"), zero("shared_pairs"), zero("same_sign"),
        F.when((F.col("shared_pairs") > 1) & (spread > 0), F.col("ab") / spread).alias("correlation"))


def compare_analyzers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The built-in lexicon against the service's log, on all reviews that the service analysed."""
    t = Tables(spark, source_dir)
    called = M.current_calls(t.analyzer_calls, ["review_path"]).select(F.col("review_path").alias("path"))
    k = review_key("path")
    files = t.review_files.select("path", "text", *(k[c].alias(c) for c in M.REVIEW_KEY)).where(
        F.col("review_id").isNotNull() & F.col("collection").isNotNull()).join(called, "path")
    lexicon = _lexicon(t)
    analyses = checkpointed(A.analyze_with(files, lambda: lexicon, M.REVIEW_KEY))
    other = A.analysed_mentions(analyses, M.REVIEW_KEY, t.noun_index, t.lemma_exceptions, t.suffix_rules)
    return compare_analyses(analyses.select(*M.REVIEW_KEY), S.mentions_stage(spark, source_dir), other)
