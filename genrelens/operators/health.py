"""Health of the analyzer log: outcomes per text and the work left to do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_KEY = ["review_path", "query_id", "text_no"]


def call_outcomes(calls: DataFrame, entities: DataFrame) -> DataFrame:
    """Per text: calls, failures, outcome, last error, current OK call, its entities and runs."""
    c = calls.where(F.col("review_path").isNotNull() | F.col("query_id").isNotNull())
    ok = F.col("status") == "OK"
    per_text = c.groupBy(*TEXT_KEY).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~ok).alias("failures"),
        F.max_by(F.when(~ok, F.col("status")), F.when(~ok, F.struct("called_at", "call_id"))).alias("last_error"),
        F.max_by(F.when(ok, F.col("call_id")), F.when(ok, F.struct("called_at", "call_id"))).alias("current_call_id"),
        F.countDistinct(F.when(ok, F.col("model_version"))).alias("runs"),
    )
    n_ent = entities.groupBy("call_id").agg(F.countDistinct("entity_pos").alias("entities"))
    out = per_text.join(n_ent, per_text["current_call_id"] == n_ent["call_id"], "left")
    return out.select(
        *TEXT_KEY, "calls", "failures",
        F.when(F.col("current_call_id").isNotNull(), "ok").otherwise("failed").alias("outcome"),
        "last_error", "current_call_id",
        F.when(F.col("current_call_id").isNotNull(), F.coalesce("entities", F.lit(0))).cast("bigint")
        .alias("entities"),
        "runs",
    )


def pending_analysis(review_files: DataFrame, query_texts: DataFrame, calls: DataFrame) -> DataFrame:
    """Texts that still need a call: blank, never called, changed since analysed, or failed."""
    reviews = review_files.select(
        F.col("path").alias("review_path"), F.lit(None).cast("bigint").alias("query_id"),
        F.lit(None).cast("int").alias("text_no"), "text", "mtime",
    )
    queries = query_texts.select(
        F.lit(None).cast("string").alias("review_path"), "query_id", "text_no", "text",
        F.lit(None).cast("timestamp").alias("mtime"),
    ).dropDuplicates(["query_id", "text_no"])
    texts = reviews.unionByName(queries)
    ok = F.col("status") == "OK"
    per_text = calls.groupBy(*TEXT_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(ok, F.col("called_at"))).alias("last_ok"),
        F.max_by("status", F.struct("called_at", "call_id")).alias("last_status"),
    )
    cond = [texts[k].eqNullSafe(per_text[k]) for k in TEXT_KEY]
    j = texts.join(per_text, cond, "left").select(
        *[texts[k] for k in TEXT_KEY], "text", "mtime", "attempts", "last_ok", "last_status"
    )
    blank = ~F.coalesce("text", F.lit("")).rlike(r"(?U)\S")
    never = F.col("attempts").isNull()
    reason = (
        F.when(never & blank, "blank")
        .when(never, "never_called")
        .when(F.col("last_ok").isNotNull() & F.col("mtime").isNotNull() & (F.col("mtime") > F.col("last_ok")), "changed")
        .when(F.col("last_ok").isNull() & (F.col("last_status") != "INVALID_ARGUMENT"), "failed")
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *TEXT_KEY, "reason", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )
