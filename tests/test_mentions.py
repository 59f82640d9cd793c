"""Lemmas of entities, and mentions of query texts."""

from genrelens.operators import mentions as M

NOUNS = ["movie", "hero", "box", "man", "ss", "s"]
EXCEPTIONS = [("men", "man", 0), ("men", "men", 1), ("heros", "heros", 0), ("feet", "foot", 0)]
RULES = [(1, "s", ""), (2, "xes", "x"), (3, "es", ""), (4, "men", "man"), (5, "", "s")]


def dictionaries(spark):
    return (spark.createDataFrame([(n,) for n in NOUNS], "lemma string"),
            spark.createDataFrame(EXCEPTIONS, "form string, lemma string, lemma_rank int"),
            spark.createDataFrame(RULES, "rule_no int, suffix string, replacement string"))


def test_dictionaries_name_every_form_that_changes(spark):
    words = dictionaries(spark)
    ends = ["", "s", "es", "xes", "men"]
    # forms made up from the dictionaries' words and endings, and names that no dictionary knows
    forms = {w[:k] + e for w in [*NOUNS, "men", "heros", "feet", "zanor"] for k in range(len(w) + 1) for e in ends}
    each = M.entity_lemmas(spark.createDataFrame([(f,) for f in sorted(forms)], "form string"), *words)
    expected = {(r.form, r.lemma) for r in each.collect() if r.lemma != r.form}
    assert {("men", "man"), ("movies", "movie"), ("boxes", "box"), ("feet", "foot"), ("", "s")} <= expected
    got = [(r.form, r.lemma) for r in M.changed_lemmas(*words).collect()]
    assert len(got) == len(set(got))
    assert {x for x in got if x[0] in forms} == expected


def test_unknown_names_add_nothing_to_the_map_of_lemmas(spark, monkeypatch):
    # made-up names, each met once
    entities = spark.range(3_000).selectExpr(
        "1L AS call_id", "CAST(id AS int) AS entity_pos", "concat('zan', translate(CAST(id AS string), '0123456789', 'abcdefghij')) AS name",
        "0.5D AS score", "1.0D AS magnitude")
    calls = spark.sql("SELECT 1L AS call_id, 'x/reviews/pos/0_9.txt' AS review_path, 'OK' AS status, TIMESTAMP '2026-01-01' AS called_at")
    files = calls.selectExpr("review_path AS path")
    sizes, broadcast = [], M.bounded_broadcast
    monkeypatch.setattr(M, "bounded_broadcast", lambda df, *most: sizes.append(df.count()) or broadcast(df, *most))
    rows = M.review_mentions(files, calls, entities, *dictionaries(spark))
    assert rows.where("entity = name").count() == 3_000
    assert max(sizes) < 100
