import random

import corpus_pipeline


def test_all_stages_in_a_row(spark, scratch):
    """Texts and labels are made up for the test."""
    rng = random.Random(4)
    words = "the a of and to in is was on it for with cat dog house garden river mountain bread water stone light".split()
    text = lambda n: " ".join(rng.choices(words, k=n)) + "."
    passage = text(60)
    rows = [(i, text(80)) for i in range(30)]
    rows += [(30, rows[0][1]), (31, f"{text(40)} {passage} {text(40)}"), (32, f"{text(40)} {passage} {text(40)}"), (33, "x"), (34, None)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(30), 31, 32}
    tokens = {i: sum(r.length for r in packed if r.doc_id == i) for i in (31, 32)}
    assert tokens[32] < tokens[31] - 50
    assert corpus_pipeline._LAST_TABLES == []
