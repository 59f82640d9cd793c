import zlib

from genrelens.llm.sharding import assign_shards

SCHEMA = "doc_id bigint, text string, key string, shard int"


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    rows = [(i, "é" * (i % 7), "x", -1) for i in range(3000)] + [(5, "again", "x", 1)] * 900 + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = assign_shards(docs, 7).collect()
    assert len(got) == len(rows)
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 300
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {7}
    assert 0.05 < sum(r.grown_shard == 7 for r in got if r.doc_id != 5) / 3000 < 0.2
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    by_id = {r.doc_id: r for r in got}
    assert by_id[9].size == 16 + 4 and by_id[9].text_crc32 == zlib.crc32("éé".encode())
    assert by_id[None].size == 16 and by_id[None].text_crc32 == 0
    assert {r.doc_id: r.grown_shard for r in got} == {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}


def test_one_shard_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0)], SCHEMA)
    assert sorted((r.shard, r.slot) for r in assign_shards(docs, 1).collect()) == [(0, 0), (0, 1)]
    assert assign_shards(docs.limit(0), 3).collect() == []
