import re
from collections import Counter

from genrelens.llm.quality import Rule, keep_good, rate_documents

PROSE = "the cat sat on a mat and the dog ran to it in the rain with joy"


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_direct_count(spark):
    texts = [None, "", " \n\t", PROSE, f"{PROSE}\n{PROSE}", f"  {PROSE}\x0b{PROSE} ", "a a a a a a a", "é ü ü 😀 #$|<", "x\n x\nx\r\nx",
             "one two three four five six one two three four five", "w " * 3000, "long" * 5000, PROSE, " ".join(map(str, range(2000)))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, m string, _words int")
    got = {r.doc_id: r for r in rate_documents(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(t), t
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert got[3].kept and not got[0].kept and not got[10].kept


def test_table_decides(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, PROSE.replace(" ", "# "))], "doc_id bigint, text string")
    kept = lambda rules: {r.doc_id for r in rate_documents(docs, rules).collect() if r.kept}
    assert kept([]) == {1, 2}
    assert kept([Rule("symbols_per_word", None, 0.1)]) == {1}
    assert kept([Rule("n_words", 100, None)]) == set()


def test_filter_keeps_the_rows_that_the_verdict_keeps(spark):
    rows = [(1, PROSE, "x"), (1, PROSE, "x"), (2, None, "y"), (3, "", "y"), (4, "a a a a a a a a a a a a", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    want = sorted(r.doc_id for r in rate_documents(docs).collect() if r.kept)
    got = keep_good(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == want == [1, 1]


def test_verdicts_can_be_filtered(spark):
    docs = spark.createDataFrame([(1, "The cat sat on the mat, and it was a good mat for a cat."), (2, "x")], "doc_id bigint, text string")
    assert [r.doc_id for r in rate_documents(docs).where("kept").collect()] == [1]
    assert [r.doc_id for r in rate_documents(docs).where("base_failed or n_words < 5").collect()] == [2]
