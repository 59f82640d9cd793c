import random
import tracemalloc

from genrelens.llm import toxicity
from genrelens.llm.toxicity import score_texts, train

SCHEMA = "doc_id bigint, text string, toxic int, saving int"


def test_held_out_texts_are_told_apart(spark):
    # made-up insults and prose
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 8))) for _ in range(800)]
    bad = ["grobnik", "Snarfel!", "zwug"]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0), 0) for i in range(1600)]
    model = train(spark.createDataFrame(rows[:1200] + [(1, None, 1, 0), (2, "x", None, 0)], SCHEMA))
    test = rows[1200:] + [(-1, None, 0, 0), (-2, "", 0, 0), (-3, "calm " * 20_000 + "zwug", 1, 0), (-4, "a", 0, 0), (-4, "a", 0, 0)]
    got = score_texts(spark.createDataFrame(test, SCHEMA), model).collect()
    truth = {i: y for i, _, y, _ in test}
    assert len(got) == len(test) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert sum(r.predicted != truth[r.doc_id] for r in got) <= 4


def test_one_class_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", 0, 0), (2, "c", 0, 0)], SCHEMA)
    assert {r.predicted for r in score_texts(rows, train(rows)).collect()} == {0}
    assert [r.predicted for r in score_texts(rows, train(rows.limit(0))).collect()] == [0, 0]


def test_spelling_many_words_keeps_little_memory():
    toxicity.spell.cache_clear()
    tracemalloc.start()
    for i in range(200_000):
        toxicity.spell(b"word%d" % i)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 20_000_000
