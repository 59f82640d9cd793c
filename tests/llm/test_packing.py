import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from genrelens.llm import packing

SCHEMA = "doc_id bigint, text string, source string, ids string, part int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_each_id_lies_in_one_piece_and_sequences_mix_the_sources(spark, path):
    odd = [None, "", " ", "  a \n\n b  ", "it's <|endoftext|> now", "é😀́ß x y", "1234567 $$$", "long" * 3000, " " * 5000 + "x\t\t"]
    rows = [(i, t, None if i % 2 else "", "x", 1) for i, t in enumerate(odd)]
    rows += [(100 + i, f"word{i} and more " * (i % 90), f"s{i % 3}" if i % 2 else "large", "x", 1) for i in range(1500)] + [(7, "again", None, "", 0)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), path, with_ids=True).collect()
    library = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for i, text, *_ in rows:
        expected[i].append(library.encode(text or "", add_special_tokens=False).ids + [1])
    docs, sequences, source = defaultdict(list), defaultdict(list), {r[0]: r[2] or "" for r in rows}
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length > 0
        docs[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, source[r.doc_id]))
    assert set(docs) == set(expected)
    for i, (ids, *more) in expected.items():
        if not more:
            assert sum((x[1] for x in sorted(docs[i])), []) == ids and {x[2] for x in docs[i]} == {len(ids)}
    share, total = defaultdict(int), 0
    for k in range(len(sequences)):
        at = 0
        for offset, length, _ in sorted(sequences[k]):
            assert offset == at
            at += length
        assert at == 2048 or k == len(sequences) - 1
        for _, length, s in sequences[k]:
            share[s] += length
            total += length
    for k in range(len(sequences) - 3):
        for s in share:
            assert abs(sum(n for _, n, x in sequences[k] if x == s) - 2048 * share[s] / total) <= 3


def test_given_shares_hold_until_a_queue_ends():
    totals = [700_000, 5, 90_000]
    phases = packing.schedule(totals, [0.5, 0.0, 0.5], 1000)
    given = defaultdict(lambda: [0, 0, 0])
    for queue, n in enumerate(totals):
        for _, size, sequence, _ in packing.cut(phases, queue, 0, n):
            given[sequence][queue] += size
    assert [sum(x) for x in zip(*given.values())] == totals
    assert all(given[k] == [500, 0, 500] for k in range(179)) and given[300][0] >= 995
    assert all(sum(given[k]) == 1000 for k in range(len(given) - 1))


def test_no_rows(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).collect() == []
