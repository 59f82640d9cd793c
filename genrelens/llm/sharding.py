"""Shards by jump consistent hashing: no ring table, and few rows move when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrelens.llm.common import read_table, saved

#: jumps tried for every row; a key jumps about ln(shards) times, and the rare rest goes on behind a test
USUAL_JUMPS = 24
#: bytes that a stored row takes beside its text
ROW_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; a null key counts as a key of its own.

    From shard b a key jumps to floor((b + 1) / r), r being its next random
    number in (0, 1], until it leaves the range; the last shard it stood on
    is its own. The numbers depend on the key and the jump's place only, so
    with one more shard a key either stays or moves into the new one.
    """
    def leap(state: Column, i: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, i), 11).cast("double") + 1) / F.lit(float(1 << 53))
        # beyond the range the exact place no longer matters
        to = F.least(F.floor((state["next"] + 1) / r), F.lit(shards).cast("long"))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), to.alias("next")))

    def walk(start: Column, first: int, last: int) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, leap)

    zero = F.lit(0).cast("long")
    state = walk(F.struct(zero.alias("at"), zero.alias("next")), 1, USUAL_JUMPS)
    # at most one jump per shard can follow, as each leads upwards
    rest = F.transform(F.array(state), lambda s: F.when(s["next"] >= shards, s["at"]).otherwise(
        walk(s, USUAL_JUMPS + 1, USUAL_JUMPS + shards)["at"]))
    return rest[0].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place within the shard of every row of ``docs``, from the key and the shard count alone.

    Returns ``key``, size (UTF-8 bytes of the text and ``ROW_BYTES``; a null
    text has none), text_crc32, shard, slot (0, 1, ... without gaps in each
    shard, in reading order) and grown_shard (with one more shard). Rows that
    repeat a key share its shard and get slots of their own; an empty table
    gives an empty result. Other columns of ``docs`` are ignored.

    Slots need no window over a whole shard: rows are numbered within the
    part of a shard that one task read, and the counts of these parts, a
    small table, say where each part begins.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    rows = saved(rows, "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return rows.withColumn("within", within).join(begins, ["shard", "part"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard",
        (F.col("begin") + F.col("within")).cast("long").alias("slot"), "grown_shard")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards, with the shard each would have among 41."""
    out = assign_shards(read_table(spark, source_dir, "documents"), 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
