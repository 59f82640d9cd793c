import random

from genrelens.llm.language import code_lengths, identify, train, _body

SCHEMA = "doc_id bigint, text string, lang string, score int"
# made-up languages
PARTS = {"aa": ["tra", "lo", "mi", "ne"], "bb": ["ach", "ung", "ver", "st"], "cc": ["ов", "ни", "ка"]}


def rows(seed, n, longest=60):
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choices(PARTS[lang], k=3)) for _ in range(rng.randrange(2, longest))), lang, 0)
            for i, lang in enumerate(rng.choices(sorted(PARTS), k=n))]


def test_held_out_texts_get_their_language(spark):
    model = train(spark.createDataFrame(rows(1, 300) + [(1, None, "aa", 0), (1, "x", None, 0)], SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    test = rows(2, 200) + [(900, None, "", 0), (901, "12 #\n", "", 0), (902, "", "", 0), (903, "VERUNGACH " * 9000, "bb", 0)] * 2
    got = identify(spark.createDataFrame(test, SCHEMA), model).collect()
    assert len(got) == len(test)
    truth = {i: lang or "und" for i, _, lang, _ in test}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in got)


def test_code_lengths_are_those_of_a_walk_down_the_contexts(spark):
    texts = rows(3, 40, 8)
    model = train(spark.createDataFrame(texts, SCHEMA))
    seen = {}
    for text, lang in {(t, g) for _, t, g, _ in texts}:
        raw = b"\0\0\0" + text.lower().encode()
        for i in range(3, len(raw)):
            for k in range(4):
                follow = seen.setdefault((lang, raw[i - k:i]), {})
                follow[raw[i]] = follow.get(raw[i], 0) + 1
    import math
    for text in ("traverni", "ungung 7 lo", "катра", ""):
        raw = b"\0\0\0" + text.encode()
        for lang, got in zip(model.languages, code_lengths(_body(text), model)):
            want = 0.0
            for i in range(3, len(raw)):
                for k in (3, 2, 1, 0, None):
                    if k is None:
                        want += 8
                        break
                    follow = seen.get((lang, raw[i - k:i]))
                    if follow is None:
                        continue
                    total = sum(follow.values()) + len(follow)
                    if raw[i] in follow:
                        want -= math.log2(follow[raw[i]] / total)
                        break
                    want -= math.log2(len(follow) / total)
            assert abs(got - want) < 1e-6 * (1 + want)


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert identify(empty, train(empty)).collect() == []
    assert [r.lang_pred for r in identify(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), train(empty)).collect()] == ["und"]
