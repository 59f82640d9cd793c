import os

from genrelens.operators.analyzer import Lexicon, analyze_with, analyze_with_journal


def _flaky_client():
    # a made-up analyzer for the test: fails twice on texts containing "flaky", always on "broken"
    seen = {}

    def call(text):
        seen[text] = seen.get(text, 0) + 1
        if "broken" in text or ("flaky" in text and seen[text] < 3):
            raise TimeoutError("deadline exceeded")
        return [(w, 0.5, 1.0) for w in text.split() if w.istitle()]

    return call


def test_retries_and_failure_rows(spark):
    texts = spark.createDataFrame(
        [("a", "The Movie was great"), ("b", "flaky Film"), ("c", "broken"), ("d", "   ")], "path string, text string")
    out = {r.path: r for r in analyze_with(texts, _flaky_client, delay=0.0).collect()}
    assert out["a"].status == "OK" and out["a"].attempts == 1 and [e.name for e in out["a"].entities] == ["The", "Movie"]
    assert out["b"].status == "OK" and out["b"].attempts == 3
    assert out["c"].status == "FAILED" and out["c"].attempts == 4 and "deadline" in out["c"].error
    assert out["d"].status == "INVALID_ARGUMENT"


def _lexicon():
    return Lexicon({"movie", "actor", "plot", "story"}, {"oxen"}, [("ies", "y"), ("s", "")], {"boring": -0.7, "brilliant": 0.9, "dull": -0.3})


def test_lexicon_entities(spark):
    texts = spark.createDataFrame([("a", "The movie was boring. The actor was brilliant!<br />No plot")],
                                  "path string, text string")
    lexicon = _lexicon()
    rows = analyze_with(texts, lambda: lexicon).first().entities
    assert [(r.name, r.score) for r in rows] == [("movie", -0.7), ("actor", 0.9), ("plot", 0.0)]


def test_lexicon_knows_plurals_and_ignores_case():
    assert _lexicon()("BORING Stories, dull oxen's movie-plots") == [("stories", -0.5, 1.0), ("oxen", -0.5, 1.0)]
    assert _lexicon()("...") == []


def test_journal_sends_each_text_once(spark, scratch):
    # a made-up service that notes every call, and refuses texts with "later" until a file allows them
    def service():
        def call(text):
            with open(f"{scratch}/calls", "a") as f:
                f.write(text + "\n")
            if "later" in text and not os.path.exists(f"{scratch}/open"):
                raise TimeoutError("deadline exceeded")
            return [(text, 1.0, 1.0)]
        return call

    def run(rows, version="1"):
        texts = spark.createDataFrame(rows, "path string, text string")
        found = analyze_with_journal(texts, service, f"{scratch}/journal", version, calls_per_round=2, attempts=2, delay=0.0)
        return {r.path: (r.status, r.attempts, r.entities and r.entities[0].name) for r in found.collect()}

    calls = lambda: sorted(open(f"{scratch}/calls").read().split("\n")[:-1])
    first = [("a", "one"), ("b", "two"), ("c", "later"), ("d", None), ("e", " ")]
    want = {"a": ("OK", 1, "one"), "b": ("OK", 1, "two"), "c": ("FAILED", 2, None), "d": ("INVALID_ARGUMENT", 0, None), "e": ("INVALID_ARGUMENT", 0, None)}
    assert run(first) == want and calls() == ["later", "later", "one", "two"]
    open(f"{scratch}/open", "w").close()
    # only the failed text and the changed one go out again
    changed = [("a", "one"), ("b", "new"), *first[2:]]
    assert run(changed) == want | {"b": ("OK", 1, "new"), "c": ("OK", 1, "later")}
    assert calls() == ["later", "later", "later", "new", "one", "two"]
    assert run(changed[:1], "2") == {"a": ("OK", 1, "one")} and len(calls()) == 7
