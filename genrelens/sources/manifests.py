"""Manifests of saved stages: which part of a stage is complete, and from which state of its inputs it was built."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from genrelens.session import Workspace, file_state, read_text, write_text

#: raised when stages change their meaning, so that older ones are rebuilt
FORMAT = 1


def table_states(spark: SparkSession, source_dir: str, tables: list[str]) -> dict[str, list]:
    """Files, bytes and a fingerprint of the names, sizes and times of each input table's files.

    Spark lists the files of folders and reads none of them, so a table can
    have very many. A file that is replaced, added or removed changes the
    fingerprint.
    """
    paths = {t: f"{source_dir.rstrip('/')}/{t}.parquet" for t in tables}
    states = {t: file_state(spark, path) for t, path in paths.items()}
    folders = [t for t in tables if states[t] is None]
    if folders:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([paths[t] for t in folders])
        part = lambda k: F.regexp_extract("path", rf"/({'|'.join(folders)})\.parquet(/.*)$", k)
        found = files.groupBy(part(1).alias("name")).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes"),
            F.bit_xor(F.xxhash64(part(2), "modificationTime", "length")).alias("mark"))
        states |= {r["name"]: [r["files"], r["bytes"], r["mark"]] for r in found.collect()}
    return states


class Manifests:
    """What the stages of a workspace hold.

    A stage has one entry per part that was built on its own: a collection and
    an orientation, each null for all. An entry stands only after its rows are
    written, and counts only while the inputs are as they were before.
    """

    def __init__(self, ws: Workspace):
        self.ws = ws

    def _path(self, stage: str) -> str:
        return self.ws.path("manifests", f"{stage}.json")

    def entries(self, stage: str) -> list[dict]:
        text = read_text(self.ws.spark, self._path(stage))
        return [e for e in json.loads(text) if e["format"] == FORMAT] if text else []

    def is_current(self, stage: str, tables: list[str], collection: str | None = None, orientation: str | None = None) -> bool:
        """Whether one entry covers the asked part and was built from the inputs as they are now."""
        covering = [e for e in self.entries(stage) if e["collection"] in (None, collection) and e["orientation"] in (None, orientation)]
        if not covering:
            return False
        states = table_states(self.ws.spark, self.ws.source_dir, tables)
        return any(e["inputs"] == states for e in covering)

    @contextmanager
    def building(self, stage: str, tables: list[str], collection: str | None = None, orientation: str | None = None) -> Iterator[dict]:
        """Record a build of the stage or of a part of it, once the block has written it.

        The inputs' state is taken before they are read. Entries that overlap
        the part are withdrawn first, unless they stay true: an interrupted
        build then counts as missing. The block may add facts to the entry.
        """
        states = table_states(self.ws.spark, self.ws.source_dir, tables)
        apart = lambda a, b: a is not None and b is not None and a != b
        within = lambda e: collection in (None, e["collection"]) and orientation in (None, e["orientation"])
        kept = [e for e in self.entries(stage) if apart(e["collection"], collection) or apart(e["orientation"], orientation)]
        wider = [e for e in self.entries(stage) if e not in kept and not within(e) and e["inputs"] == states]
        self._write(stage, kept)
        entry = {"format": FORMAT, "source": self.ws.source_dir, "collection": collection, "orientation": orientation, "inputs": states}
        yield entry
        # a rebuilt part of an unchanged whole leaves it whole, but not as it was written
        self._write(stage, kept + [e | {"written": None} for e in wider] + [entry])

    def _write(self, stage: str, entries: list[dict]) -> None:
        write_text(self.ws.spark, self._path(stage), json.dumps(entries, indent=1))
