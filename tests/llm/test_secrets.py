"""All credentials in these tests are made up for them."""
import hashlib
import random

from genrelens.llm import secrets

TEXTS = [
    (None, ""),
    ("", ""),
    ("password: hunter2hunter2", "assign:0:24"),
    ("é Password' = \"abcdefghijkl\" x", "assign:2:27"),
    ("token=short token=secret=abcdefghijkl", "assign:12:37"),
    # a match that is too short still uses up its characters
    ("password: token = abcdefghijklmn", ""),
    ("api_key=0123456789abcdef", "assign:0:24,hex:8:24"),
    ("AKIA1234567890ABCD AKIA12 xAKIAAKIA1234567890", "access:0:18,access:27:45"),
    ("DEADBEEFDEADBEEF deadbeefdeadbee deadbeefdeadbeef0", "hex:33:50"),
    # letters outside ASCII are no other case of s or k
    ("ſecret=abcdefghijkl toKen=abcdefghijkl", ""),
    ("secret\t=abcdefghijkl secret =\nabcdefghijkl", ""),
]


def written(spans):
    return ",".join(f"{s['kind']}:{s['start']}:{s['stop']}" for s in spans)


def test_patterns_find_literal_spans(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, (t, _) in enumerate(TEXTS * 2)], "doc_id bigint, text string, kind string, id int")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [written(got[i].spans) for i in range(len(got))] == [want for _, want in TEXTS * 2]
    assert all(r.added == [] for r in got.values())
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def random_key(rng):
    return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=rng.randrange(28, 44)))


def test_formats_find_credentials_without_a_name_beside_them(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices(["ent", "ing", "lich", "tion", "ver", "ous", "ment"], k=5))
    rows = [(i, f"{word()} secret = {random_key(rng)} and {word()}, {word()}.") for i in range(300)]
    rows += [(i, f"see {random_key(rng)} or {word()} mail{i}.example.com {word()}-{word()}") for i in range(300, 400)]
    rows += [(i, f"{word()} {word().capitalize()} {word()}.{word()} 192.168.100.{i % 256}") for i in range(400, 600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = dict(rows)
    hits = 0
    for r in secrets.find_secrets(docs).collect():
        for s in r.added:
            assert 300 <= r.doc_id < 400 and s.start == 4 and texts[r.doc_id][s.start:s.stop] == s.value
            hits += 1
    assert hits >= 95


def test_merged_states_keep_the_strings_apart():
    automaton = secrets.Automaton(["ab" * k for k in range(1, 30)] * 20)
    assert len({m[0] for moves in automaton.moves[:2] for m in moves.values()}) <= 2
    digits = secrets.Automaton([f"{k:016d}" for k in range(500)])
    assert digits.bits("1234567812345678") + 20 < digits.bits("zz34567812345xyz")


def test_columns_of_the_job(spark, scratch):
    text = "api_key=0123456789abcdef"
    spark.createDataFrame([(7, text), (8, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in secrets.document_secrets(spark, scratch).collect()}
    spans = "assign:0:24,hex:8:24"
    assert got == {7: (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0), 8: (0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)}
