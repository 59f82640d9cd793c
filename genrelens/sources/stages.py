"""Stage tables between jobs: Parquet written once, read by later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# each partition folder is written by up to this many tasks (rows spread by a hash)
FILES_PER_PARTITION = 4


def _digest(df: DataFrame) -> list:
    """Aggregates that tell tables with different rows apart, in whatever order the rows and columns come."""
    row = F.xxhash64(*sorted(df.columns))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_xor(row), F.lit(0)).alias("mark"),
            F.coalesce(F.sum(row.bitwiseAND(F.lit(0x7FFFFFFF))), F.lit(0)).alias("total")]


def _types(df: DataFrame) -> list:
    return sorted([f.name, f.dataType.simpleString()] for f in df.schema)


def digest(df: DataFrame) -> dict:
    """What ``write_stage`` returns for the same rows."""
    return df.agg(*_digest(df)).first().asDict() | {"types": _types(df)}


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None, replace_all: bool = False,
                cluster: bool = False) -> dict:
    """Write a stage as Parquet; returns a digest of the rows as they were written.

    Without partition columns, or with ``replace_all``, the whole stage is
    replaced. Otherwise only the partitions present in ``df`` are replaced
    (dynamic overwrite), so a run for one collection or genre leaves the
    others untouched. ``cluster`` shuffles rows by folder first; it suits
    aggregated tables with many folders (profiles per genre), not large
    stages with few folders, whose writers should stay as many as the tasks.
    """
    if partition_by and cluster:
        # cluster rows by folder first, spread over a few tasks per folder by a hash of
        # the remaining columns, so folders get a few files and a large folder many writers
        rest = [c for c in df.columns if c not in partition_by][:2]
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in rest]), F.lit(FILES_PER_PARTITION)) if rest else F.lit(0)
        df = df.repartition(*[F.col(c) for c in partition_by], salt)
    seen = Observation()
    w = df.observe(seen, *_digest(df)).write.mode("overwrite")
    if partition_by:
        mode = "static" if replace_all else "dynamic"
        w = w.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    w.parquet(path)
    return dict(seen.get) | {"types": _types(df)}


def replace_part(rows: DataFrame, path: str, old: DataFrame, partition_by: list[str], staging: str) -> None:
    """Replace the rows ``old`` of a stage by ``rows``, also in partitions that end up empty.

    The rows are computed once, into the folder ``staging``.
    """
    rows.write.parquet(staging)
    held = rows.sparkSession.read.schema(rows.schema).parquet(staging)
    write_stage(with_emptied(held, old, partition_by), path, partition_by, cluster=True)


def with_emptied(rows: DataFrame, touched: DataFrame, partition_by: list[str]) -> DataFrame:
    """``rows`` and, for each partition of ``touched`` that has none, one row that is null but for its partition.

    A dynamic overwrite replaces only partitions that it gets rows for; such
    a row makes it replace the old rows of an emptied one. ``read_stage``
    leaves these rows out.
    """
    empty = touched.select(*partition_by).distinct().join(rows.select(*partition_by).distinct(), partition_by, "left_anti")
    return rows.unionByName(empty, allowMissingColumns=True)


def read_stage(spark: SparkSession, path: str, columns: list[str] | None = None, schema: str | StructType | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
    """A stage as written, with the types of ``schema`` if given.

    With ``partition_by``, empty names of partitions (which folders hold as
    null) come back, and rows that mark emptied partitions stay out: the
    first column outside ``partition_by`` is null in no other row.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if partition_by:
        df = df.where(F.col(next(c for c in df.columns if c not in partition_by)).isNotNull())
        texts = [c for c, kind in df.dtypes if c in partition_by and kind == "string"]
        df = df.withColumns({c: F.coalesce(c, F.lit("")) for c in texts})
    return df.select(*columns) if columns else df


def append_documents(df: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append rows as documents to a store; earlier documents stay.

    ``fmt`` names any Spark data source (a document-store connector on a
    cluster; ``json`` files by default).
    """
    w = df.write.mode("append").format(fmt)
    if options:
        w = w.options(**options)
    w.save(path)
