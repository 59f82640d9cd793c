import os
import random

import pytest
from tokenizers import Tokenizer

from genrelens.llm import word_codec


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(8)
    pieces = ["the", "ing", "tion", "é", "a", "zz", "qu", "ß", "İ", "ı", "日本", "ни"]
    out = [None, "", " \n\t ", "It's  We'll 42nd <|endoftext|>x <|startoftext|>", "é é ́x Å", "a\tb c\x1cd e", "😀😀‍👩 #$%"]
    out += ["".join(rng.choices(pieces, k=rng.randrange(1, 1500))) for _ in range(60)]
    out += ["a" * 5000, "ab" * 3001, "!" * 3000 + "x" * 700 + "1" * 600, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))]
    return out + ["the cat sat\non the mat " * 50] * 2


def test_ids_and_decoded_text_equal_the_library(spark, path, monkeypatch):
    library = Tokenizer.from_file(path)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in word_codec.encode_documents(docs, path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == " ".join(map(str, ids)) and got[i].n_tokens == len(ids), (text or "")[:50]
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert word_codec.encode_documents(docs.limit(0), path).collect() == []


def test_joins_are_exact_for_short_leaves(path, monkeypatch):
    monkeypatch.setattr(word_codec, "LEAF", 7)
    monkeypatch.setattr(word_codec, "JOIN", 1)
    held, library = word_codec.Codec(path), Tokenizer.from_file(path)
    for text in filter(None, texts()):
        for word in text.split()[:50]:
            assert held.word(word[:3000]) == library.encode(word[:3000], add_special_tokens=False).ids, word[:50]
