"""Stages and models in a named folder: found again, rebuilt when inputs change, never taken for more than they cover."""

import os
import shutil
import subprocess
import sys

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from genrelens.plans import saved
from genrelens.plans import stages as S
from genrelens.session import Workspace
from genrelens.sources.manifests import Manifests, table_states


@pytest.fixture
def source(data_dir, scratch):
    """A copy of the sample tables that the test may change."""
    return shutil.copytree(f"{data_dir}/sf0.001", f"{scratch}/tables", copy_function=shutil.copyfile)


NEW_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from genrelens.plans import saved, stages
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
def refuse(*args, **kwargs):
    raise AssertionError("rebuilt")
saved.PARTS = {name: (refuse, read) for name, (_, read) in saved.PARTS.items()}
for name in saved.PARTS:
    print(name, saved.restore(spark, sys.argv[1], name).count())
"""


def test_a_new_application_loads_everything_from_the_folder(spark, source, scratch):
    folder = f"{scratch}/saved"
    report = saved.restore_saved_stages(spark, source, folder).collect()
    assert all(r.same for r in report)
    assert {r.name for r in report} == set(saved.PARTS)
    want = {}
    for r in report:
        want[r.name] = want.get(r.name, 0) + r.rows
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", NEW_APPLICATION, folder], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": root}).stdout
    assert dict(line.split() for line in out.splitlines()) == {name: str(n) for name, n in want.items()}


def test_changed_inputs_cause_a_rebuild(spark, source, scratch):
    ws = Workspace(spark, source, f"{scratch}/ws")
    before = S.facts_stage(spark, source, ws).count()
    assert Manifests(ws).is_current("facts", S.LABELLED_INPUTS)
    labels = spark.read.parquet(f"{source}/label_rows.parquet").limit(20).toPandas()
    labels.to_parquet(f"{source}/label_rows.parquet")
    assert not Manifests(ws).is_current("facts", S.LABELLED_INPUTS)
    assert Manifests(ws).is_current("mentions", S.MENTION_INPUTS)
    assert 0 < S.facts_stage(spark, source, ws).count() < before


def test_a_part_counts_for_itself_alone(spark, source, scratch):
    ws = Workspace(spark, source, f"{scratch}/ws")
    held = Manifests(ws)
    S.build_mentions(spark, source, "reviews", "pos", ws)
    current = lambda *part: held.is_current("mentions", S.MENTION_INPUTS, *part)
    assert current("reviews", "pos") and not current("reviews", "neg") and not current("reviews") and not current()
    assert S.mentions_stage(spark, source, ws, "test_reviews", "neg").count() > 0
    assert current("reviews", "pos") and current("test_reviews", "neg") and not current("test_reviews")
    S.mentions_stage(spark, source, ws)
    assert current() and current("reviews", "neg")


def test_an_interrupted_build_counts_as_missing(spark, source, scratch):
    held = Manifests(Workspace(spark, source, f"{scratch}/ws"))
    with held.building("mentions", ["noun_index"]):
        pass
    assert held.is_current("mentions", ["noun_index"])
    with pytest.raises(KeyError), held.building("mentions", ["noun_index"]):
        raise KeyError("made up for the test")
    assert not held.is_current("mentions", ["noun_index"])


def test_a_part_that_became_empty_loses_its_rows(spark, source, scratch):
    ws = Workspace(spark, source, f"{scratch}/ws")
    S.build_mentions(spark, source, ws=ws)
    calls = pq.read_table(f"{source}/analyzer_calls.parquet")
    others = pc.invert(pc.fill_null(pc.match_substring(calls["review_path"], "/reviews/neg/"), False))
    pq.write_table(calls.filter(others), f"{source}/analyzer_calls.parquet")
    assert S.build_mentions(spark, source, "reviews", ws=ws).select("orientation").distinct().collect() == [("pos",)]


def test_states_tell_folders_and_files(spark, scratch):
    for name in ("a", "b"):
        spark.range(4).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    first = table_states(spark, scratch, ["a", "b"])
    assert {k: v[0] for k, v in first.items()} == {"a": 2, "b": 2}
    spark.range(1).write.mode("append").parquet(f"{scratch}/b.parquet")
    second = table_states(spark, scratch, ["a", "b"])
    assert second["a"] == first["a"] and second["b"] != first["b"]
