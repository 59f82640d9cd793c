import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from genrelens.llm import token_alignment
from genrelens.llm.common import noted_tables, remove_tables, saved


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(11)
    pieces = ["the ", "ing", "tion ", "é", "a", "Über", "qu", "  ", "\n", "日本", "ни", "😀", "1234", "don't", "▁", "<0x0A>"]
    out = [None, "", " ", "a", "a▁b", "<|endoftext|> </s><unk>", "x\x00y\r\n\tz", "ﬁ Å é", "The cat sat on the mat."]
    out += ["".join(rng.choices(pieces[:-2], k=rng.randrange(1, 300))) for _ in range(40)]
    return out + ["".join(rng.choices(pieces, k=30)) for _ in range(20)] + ["The cat sat on the mat."] * 3


def by_hand(rows, paths):
    """Every link of every text, from byte ranges compared one by one."""
    a_side, b_side = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    found = {}
    for i, text in rows:
        if not text:
            found[i] = None
            continue
        whole = (" " + text).encode()
        enc = a_side.encode(" " + text, add_special_tokens=False)
        a = [(t, bytes(letters[c] for c in name)) for t, name in zip(enc.ids, enc.tokens)]
        b = [(t, bytes([int(p[3:5], 16)]) if b_side.is_byte(t) else p.replace("▁", " ").encode())
             for t, p in ((t, b_side.id_to_piece(t)) for t in b_side.encode(text))]
        if b"".join(x[1] for x in a) != whole or b"".join(x[1] for x in b) != whole:
            found[i] = None
            continue
        groups, left, right, at, bt = [], [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if at <= bt and a:
                t, raw = a.pop()
                left.append(t)
                at += len(raw)
            else:
                t, raw = b.pop()
                right.append(t)
                bt += len(raw)
            if at == bt:
                groups.append((left, right))
                left, right = [], []
        found[i] = groups
    count = Counter()
    for groups in found.values():
        count.update({(x, y) for left, right in groups or [] for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = {}
    for i, groups in found.items():
        if groups is None:
            out[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out[i] = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                  sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), hashlib.sha256(written.encode()).hexdigest())
    return out


def check(spark, paths, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, id string, block int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, *paths).collect()}
    assert got == by_hand(rows, paths)


def test_links_equal_those_of_ranges_compared_one_by_one(spark, paths):
    check(spark, paths, list(enumerate(texts())))


def test_short_blocks_and_no_rows(spark, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 400)
    monkeypatch.setattr(token_alignment, "STEP_BYTES", 100)
    check(spark, paths, list(enumerate(texts())))
    check(spark, paths, [(1, None), (2, "")])
    check(spark, paths, [])


def test_tables_of_large_rows_are_read_a_few_rows_at_a_time(spark):
    folders: list[str] = []
    with noted_tables(folders):
        rows = saved(spark.range(6, numPartitions=1), "large-rows", rows_at_once=2)
    files = [pq.ParquetFile(x.removeprefix("file://").removeprefix("file:")).metadata for x in rows.inputFiles()]
    assert [[m.row_group(i).num_rows for i in range(m.num_row_groups)] for m in files] == [[2, 2, 2]]
    assert sorted(r.id for r in rows.collect()) == list(range(6))
    remove_tables(spark, folders)
