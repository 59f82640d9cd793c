import random

import corpus_pipeline
from genrelens.llm import near_text


def by_hand(rows):
    """Components over all pairs, from plain sets of shingles."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def documents(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \t\n", "One Two", "one two", "one two three", "x " * 400]
    for copies in (1, 2, 5, 40):
        for _ in range(4):
            base = [word() for _ in range(rng.choice((7, 60, 300)))]
            for _ in range(copies):
                edited = list(base)
                for _ in range(rng.randrange(4)):
                    edited[rng.randrange(len(edited))] = word()
                texts.append(rng.choice((" ", "\n")).join(edited))
    texts += [texts[-1].upper().replace("É", "é")] * 30
    rng.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, id int, component string")
    got = near_text.near_documents(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_match_all_pairs(spark):
    check(spark, documents())


def test_components_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BUCKET_PART", 7)
    monkeypatch.setattr(near_text, "GROUP_PART", 9)
    check(spark, documents(4))


def test_no_rows_and_repeated_ids(spark):
    schema = "doc_id bigint, text string"
    assert near_text.near_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c"), (2, "a b c"), (2, "d e f"), (3, "d e f"), (4, "g")]
    got = near_text.near_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_the_corpus_stage_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]
    # one changed word in the middle changes 5 of 100 shingles: two leave 90 of 110 shared, four 80 of 120
    change = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    rows = [(1, " ".join(words)), (2, change(20, 60)), (3, change(10, 30, 50, 70))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}
    assert {r.doc_id for r in near_text.keep_one_each(docs).collect()} == {1, 2, 3}


def test_bands_follow_the_limit():
    for percent in (50, 80, 85, 95):
        rows = near_text.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_text.MINIMA // rows) <= 1e-6
    assert near_text.band_rows(85) == 6
