"""Tasks of bounded size: joins whose keys are uneven, and tables with many rows to the megabyte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrelens.session import bounded_broadcast, checkpointed

# joined rows of one key that a task makes, about
ROWS_PER_PART = 100_000
# rows that a task handles, about
ROWS_PER_TASK = 500_000


def in_tasks(df: DataFrame, rows: int, *by: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df`` by the columns ``by`` to as many tasks as ``rows`` rows need.

    Spark sizes tasks by compressed bytes, and short repetitive rows take few:
    a task would sort or count more and more of them as the table grows. Where
    one task per core is enough, ``df`` stays as it is.
    """
    spark = df.sparkSession
    n = -(-rows // rows_per_task)
    if n <= spark.sparkContext.defaultParallelism:
        return df
    # a join would deal fewer than this again
    return df.repartition(max(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), *by)


def join_split(large: DataFrame, small: DataFrame, key: str, spread_by: list[str], rows_per_part: int = ROWS_PER_PART,
               rows_per_task: int = ROWS_PER_TASK, then_by: list[str] | None = None) -> DataFrame:
    """Inner join on ``key`` that deals the joined rows evenly to as many tasks as they need.

    Adaptive execution sizes tasks by their input, but here each row of a
    frequent key meets many rows of ``small``, so the output is what grows. It
    is counted first. Keys that give more than ``rows_per_part`` rows are split
    by a hash of the columns ``spread_by``, and only their rows of ``small`` are
    repeated, once per part. A caller that groups the joined rows next names
    the columns in ``then_by``, and they are dealt by these to as many tasks.
    """
    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    joined = count(large, "__large").join(count(small, "__small"), key).select(key, (F.col("__large") * F.col("__small")).alias("__rows"))
    joined = checkpointed(joined)
    rows = joined.agg(F.sum("__rows")).first()[0] or 0
    parts = bounded_broadcast(joined.where(F.col("__rows") > rows_per_part).select(
        key, F.ceil(F.col("__rows") / rows_per_part).cast("int").alias("__parts")))
    n = F.coalesce("__parts", F.lit(1))
    dealt = large.join(parts, key, "left").withColumn("__part", F.pmod(F.xxhash64(*spread_by), n).cast("int")).drop("__parts")
    repeated = small.join(parts, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), n - 1))).drop("__parts")
    dealt, repeated = (in_tasks(df, rows, key, "__part", rows_per_task=rows_per_task) for df in (dealt, repeated))
    joined = dealt.join(repeated, [key, "__part"]).drop("__part")
    return in_tasks(joined, rows, *then_by, rows_per_task=rows_per_task) if then_by else joined
