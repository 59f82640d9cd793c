"""Dense positions within groups that scale past one task per group.

``row_number()`` over a window partitioned by a coarse key (a label file, a
collection) puts the whole group into one task. Here rows are sorted by a
range-partitioned ``orderBy`` (Spark samples the keys, so a hot group is
spread over many tasks), each row's place inside its task is taken from
``monotonically_increasing_id``, and a small table of per-task, per-group
counts supplies the offsets. The sorted, tagged table is checkpointed so the
ids are fixed before the offsets are computed from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrelens.session import bounded_broadcast, checkpointed


def rank_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add ``out``: the row's position within its group in ``order``, from ``start``.

    ``order`` must make the order total within a group (add a unique key as
    the last tie-break), otherwise equal rows get positions in any order.
    """
    sorted_df = df.orderBy(*[F.col(c).asc_nulls_first() for c in group_cols], *order)
    tagged = sorted_df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    tagged = checkpointed(tagged)
    per_task = tagged.groupBy("__pid", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    offsets = offsets.select(
        F.col("__pid").alias("__opid"),
        *[F.col(c).alias(f"__og{i}") for i, c in enumerate(group_cols)],
        "__before",
        "__first",
    )
    offsets = bounded_broadcast(offsets)
    cond = [F.col("__pid") == F.col("__opid")] + [
        F.col(c).eqNullSafe(F.col(f"__og{i}")) for i, c in enumerate(group_cols)
    ]
    joined = tagged.join(offsets, cond, "inner")
    return joined.withColumn(
        out, (F.col("__before") + F.col("__mid") - F.col("__first") + F.lit(start)).cast("bigint")
    ).drop("__pid", "__mid", "__before", "__first", "__opid", *[f"__og{i}" for i in range(len(group_cols))])
