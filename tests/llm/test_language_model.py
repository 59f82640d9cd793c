import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from genrelens.llm.language_model import (
    DEPTH, canonical, document_scores, in_parts, key_values, score_texts, strings, total_counts, unpack,
)

SCHEMA = "doc_id bigint, text string, block int, keys string"


def string_chances(spark, counts):
    """Log10 probability per byte string, from rows (string, count) that two blocks share."""
    counts = sorted(counts)
    packed = [x for half in (counts[::2], counts[1::2]) for x in in_parts(*np.array(half, dtype=np.int64).T.copy())]
    values = key_values(total_counts(spark.createDataFrame(packed, "part int, keys binary, counts binary"))).collect()
    return {k: v for r in values for k, v in zip(unpack(r["keys"]).tolist(), unpack(r["value"], np.float64).tolist())}


def test_chances_of_the_next_byte_sum_to_one(spark):
    seen = Counter(strings(b"the cat sat on the mat and that hat\n" * 20).tolist())
    contexts = {k >> 8 for k in list(seen)[:6]} | {int.from_bytes(b"zzzz", "big")}
    rows = [(c << 8 | x, seen.pop(c << 8 | x, 0)) for c in contexts for x in range(256)] + list(seen.items())
    got = {k: 10 ** v for k, v in string_chances(spark, rows).items()}
    for c in contexts:
        assert abs(sum(got[c << 8 | x] for x in range(256)) - 1) < 1e-9


def test_chances_match_a_tree_walked_node_by_node(spark):
    seen = Counter(strings(b"a rat sat on a mat at a tea\n" * 3 + b"the end\n").tolist())
    held = [k for k in strings(b"a tame rat ate\n").tolist() if k not in seen]
    rows = [*seen.items(), *((k, 0) for k in set(held))]
    got = string_chances(spark, rows)
    bits = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for k, n in rows:
        symbol, before = f"{k & 255:08b}", (k >> 8).to_bytes(DEPTH, "big")
        for level in range(8):
            for d in range(DEPTH + 1):
                node = symbol[:level], before[DEPTH - d:]
                bits[node][int(symbol[level])] += n
                if d:
                    children[symbol[:level], before[DEPTH - d + 1:]].add(node)

    def logs(node):
        a, b = bits[node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)
        if node not in children:
            return own, own, 1.0
        below = sum(logs(c)[0] for c in children[node])
        top = max(own, below)
        both = top + math.log((math.exp(own - top) + math.exp(below - top)) / 2)
        return both, own, math.exp(own - both) / 2

    for k, _ in rows:
        symbol, before, want = f"{k & 255:08b}", (k >> 8).to_bytes(DEPTH, "big"), 0.0
        for level in range(8):
            for d in range(DEPTH, -1, -1):
                node = symbol[:level], before[DEPTH - d:]
                here, weight = (bits[node][int(symbol[level])] + 0.5) / (sum(bits[node]) + 1), logs(node)[2]
                chance = here if d == DEPTH else weight * here + (1 - weight) * chance
            want += math.log10(chance)
        assert abs(got[k] - want) < 1e-6


def test_word_scores_match_a_direct_count_and_byte_scores_come_near_the_source(spark):
    rng = random.Random(9)
    parts = "ba ne tor Li su mek ri do van et"
    word = lambda: "".join(rng.choice(parts.split()) for _ in range(rng.randrange(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(300)] + [None, "", " \n", "é 😀"] + ["same text"] * 9
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: canonical(t)[:-1].split() + [b"\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(got[i].base_score - base) < 1e-6
    # what the source itself gives its texts, which no model can beat on average; smoothed word counts can seem
    # to, since they charge each of the endless new words as much as one
    source = -sum(math.log10(119) + sum(math.log10(5) + len(re.findall(parts.replace(" ", "|"), w)) for w in texts[i].split())
                  for i in range(0, 300, 5))
    assert 1.04 * source < sum(got[i].score for i in range(0, 300, 5)) < source


def test_bytes_predict_unseen_documents_better_than_word_counts(spark):
    held = document_scores(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").where("held_out")
    sums = held.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert sums["score"] > 0.98 * sums["base"]


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
