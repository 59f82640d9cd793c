"""The mentions stream survives a stop: input arrives in two phases with a restart between."""

import os

from pyspark.sql import functions as F

from genrelens.plans import stages as S
from genrelens.plans.incremental import read_mentions_store
from genrelens.sources.tables import Tables
from genrelens.streaming import maintain

KEYS = {"analyzer_calls": ["call_id"], "analyzer_entities": ["call_id", "entity_pos"], "review_files": ["path"]}


def _arrive(t, root, chunks, parts=4):
    for kind, key in KEYS.items():
        df = getattr(t, kind)
        c = F.pmod(F.xxhash64(*key), F.lit(parts))
        for i in chunks:
            df.where(c == i).coalesce(1).write.mode("append").parquet(f"{root}/{kind}")


def test_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, src)
    folders = {k: f"{scratch}/in/{k}" for k in KEYS}
    store, state = f"{scratch}/mentions", f"{scratch}/state"
    _arrive(t, f"{scratch}/in", [0, 1])
    maintain.run_review_mentions(spark, folders, t, store, state)
    first = read_mentions_store(spark, store).count()
    _arrive(t, f"{scratch}/in", [2, 3])
    maintain.run_review_mentions(spark, folders, t, store, state)
    got = read_mentions_store(spark, store).select(*S.MENTION_COLS)
    exp = S.build_mentions(spark, src)
    assert first <= exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    maintain.run_review_mentions(spark, folders, t, store, state)
    again = read_mentions_store(spark, store).select(*S.MENTION_COLS)
    assert again.exceptAll(exp).count() == 0 and exp.exceptAll(again).count() == 0
