"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stage tables, models and checkpoints live below it, so that every
    executor can read them after a task or executor is lost.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for stages and checkpoints"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


class Workspace:
    """Folder layout of the stages and models derived from one source folder.

    ``root`` names the folder. Without it, ``spark.genrelens.workspace`` names
    one for all sources, whose stages later applications find again. Without
    that either, the folder lies under the shared checkpoint folder and
    belongs to the running application.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        if root is None:
            named = spark.conf.get("spark.genrelens.workspace", None)
            app = "" if named else spark.sparkContext.applicationId
            key = hashlib.sha1(f"{os.path.abspath(source_dir)}|{app}".encode()).hexdigest()[:12]
            root = f"{named or shared_dir(spark)}/genrelens-{key}"
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def scratch(self, name: str) -> str:
        """A fresh folder for one run of a job, never reused."""
        return self.path("runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to any store that Spark reaches, replacing an earlier one."""
    fs, jpath = _fs_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None where there is none."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_state(spark: SparkSession, path: str) -> list[int] | None:
    """1, the size and the time of last change of a file; None for a folder."""
    fs, jpath = _fs_path(spark, path)
    status = fs.getFileStatus(jpath)
    return None if status.isDirectory() else [1, status.getLen(), status.getModificationTime()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave it to a shuffle join.

    Used for dictionaries and per-group summaries (one row per genre, per
    label file, ...) that are joined onto large tables: their key has few or
    very frequent values, so a shuffle join would load one task. The table
    is counted, not cached: a cached plan over a folder would be reused by
    later plans over the same folder even after new files arrive.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
