"""The pairwise running average ``acc = (acc + x) / 2`` as a distributed aggregate.

Applied to a run of values after some ``acc``, the fold gives
``acc / 2^n + s``, where n counts the run and s is its own fold from 0. So a
run's state (n, s and its first value) is all that later steps need: runs are
folded on their own, in parallel, and their states are combined in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# values of the leading order column that share a run
SPAN = 4096


def fold_average(df: DataFrame, keys: list[str], order: list[str], value: str = "sentiment",
                 out: str = "fold", span: int = SPAN) -> DataFrame:
    """Per group of ``keys``: the pairwise running average of ``value`` in ``order``.

    ``order`` must be total within a group, and its first column a whole
    number: ``span`` consecutive numbers form a run, so a frequent group is
    folded by many tasks. Returns ``keys + [out, n, total, runs]``, with the
    number and the sum of the values and the number of runs.
    """
    run = F.floor(F.col(order[0]) / span).alias("__run")
    values = df.groupBy(*keys, run).agg(F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("__x")))).alias("__v"))
    states = values.select(*keys, F.struct(
        "__run", F.size("__v").cast("bigint").alias("n"), F.col("__v")[0]["__x"].alias("first"),
        F.aggregate("__v", F.lit(0.0), lambda acc, v: (acc + v["__x"]) / 2).alias("s"),
        F.aggregate("__v", F.lit(0.0), lambda acc, v: acc + v["__x"]).alias("total")).alias("__state"))
    runs = states.groupBy(*keys).agg(F.array_sort(F.collect_list("__state")).alias("__runs"))
    fold = F.aggregate("__runs", F.col("__runs")[0]["first"], lambda acc, r: acc * F.pow(F.lit(2.0), -r["n"]) + r["s"])
    add = lambda field, zero: F.aggregate("__runs", zero, lambda acc, r: acc + r[field])
    return runs.select(*keys, fold.alias(out), add("n", F.lit(0).cast("bigint")).alias("n"), add("total", F.lit(0.0)).alias("total"),
                       F.size("__runs").cast("bigint").alias("runs"))
