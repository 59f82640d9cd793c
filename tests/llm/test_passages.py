import random

import numpy as np

from genrelens.llm.passages import chunk_ends, without_passages

SCHEMA = "doc_id bigint, text string, id string, spans int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_survive_insertions():
    rng = random.Random(1)
    for text in (prose(rng, 3000), "é" * 5000, "x", "😀a" * 900, "\n" * 3000):
        raw = text.encode()
        ends = chunk_ends(np.frombuffer(raw, dtype=np.uint8))
        parts = [raw[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(parts) == raw and max(map(len, parts)) <= 1024
        assert "".join(p.decode() for p in parts) == text
    body = prose(rng, 3000).encode()

    def cut(b):
        ends = chunk_ends(np.frombuffer(b, dtype=np.uint8))
        return {b[x:y] for x, y in zip([0, *ends], ends)}

    assert len(cut(body) - cut(body[:900] + b"inserted" + body[900:])) <= 3


def test_later_copies_of_a_passage_go_and_all_else_stays(spark):
    rng = random.Random(2)
    passage, line = prose(rng, 60), prose(rng, 8)
    own = {i: (prose(rng, 80), prose(rng, 80)) for i in range(1, 40)}
    rows = [(i, f"{a} {passage} {line}\n{b}", "x", i) for i, (a, b) in own.items()]
    clean = [(100, prose(rng, 300), "", 0), (101, None, "", 0), (102, "", None, None), (103, f"{line} {prose(rng, 30)} {line}", "", 0),
             (104, (repeated := prose(rng, 40)) + "\n" + repeated, "", 0), (None, passage, "", 0), (105, "short", "", 0), (106, "short", "", 0)]
    got = without_passages(spark.createDataFrame(rows + clean + [rows[0]], SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) + len(clean) + 1
    texts = {r.doc_id: r for r in got}
    assert texts[1].text == rows[0][1] and texts[1].removed_passages == []
    middle = " ".join(passage.split()[20:35])
    for i in range(2, 40):
        a, b = own[i]
        assert middle not in texts[i].text and texts[i].text.startswith(a) and texts[i].text.endswith(b)
        assert [p.first_id for p in texts[i].removed_passages] == [1] and texts[i].spans == i
    for i, text, *_ in clean[:-1]:
        assert texts[i].text == text and texts[i].removed_passages == []
    assert texts[106].text == ""


def test_no_rows(spark):
    assert without_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def repeated_by_hand(rows, least):
    """Words left in each text when all runs of ``least`` words known from smaller ids go."""
    known, left = set(), {}
    for i, text in sorted(rows):
        words = text.split()
        runs = [tuple(words[k:k + least]) for k in range(len(words) - least + 1)]
        gone = {k + j for k, run in enumerate(runs) if run in known for j in range(least)}
        left[i] = [w for k, w in enumerate(words) if k not in gone]
        known.update(runs)
    return left


def test_passages_go_from_their_first_to_their_last_word(spark):
    rng = random.Random(5)
    passages = [prose(rng, rng.choice((49, 50, 51, 70))) for _ in range(40)] + [" ".join(rng.choices("abcdefgh", k=50)) for _ in range(20)]
    rows = []
    for i in range(200):
        parts = [prose(rng, 60)]
        for passage in rng.sample(passages, 3):
            # a part of a passage, and the same words on other lines, are repeats as well
            words = passage.split()[rng.choice((0, 0, 5)):]
            parts += [rng.choice((" ", "\n", "  ")).join(words), prose(rng, rng.randrange(1, 60))]
        rows.append((i, "\n".join(parts)))
    got = without_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.doc_id: r.text.split() for r in got} == repeated_by_hand(rows, 50)


def test_a_text_keeps_the_first_of_its_own_repeats(spark):
    rng = random.Random(6)
    section, a, b, c = prose(rng, 60), prose(rng, 30), prose(rng, 30), prose(rng, 30)
    rows = [(1, f"{section} {a} {section}\n{b} {section}"), (2, "x " * 400), (3, f"{c} {section}"), (None, f"{section} {section}")]
    got = {r.doc_id: r for r in without_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].text.split() == f"{section} {a} {b}".split()
    assert [(p.words, p.first_id) for p in got[1].removed_passages] == [(60, 1), (60, 1)]
    assert got[2].text.split() == ["x"] * 50
    assert got[3].text.split() == c.split() and got[None].text == rows[3][1]
