import base64
import os
import pickle

from genrelens.operators.labels import decoded_labels
from genrelens.sources.files import read_label_files, read_review_folder, read_reviews_joined


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_review_folder_round_trip(spark, scratch):
    # review texts made up for the test
    files = {
        "reviews/pos/0_9.txt": "Great film.<br /><br />Second line\r\nthird\n",
        "reviews/pos/10_7.txt": "Café ☕ line one\nline two",
        "reviews/pos/2_8.txt": "short",
        "reviews/pos/draft_3.txt": "no id here",
        "reviews/neg/0_2.txt": "bad\n",
    }
    for rel, text in files.items():
        _write(os.path.join(scratch, rel), text.encode("utf-8"))
    df = read_review_folder(spark, scratch)
    got = {r.path.split(scratch.rstrip("/") + "/")[-1]: r.text for r in df.collect()}
    assert got == files
    joined = read_reviews_joined(spark, scratch, "reviews", "pos", n=2).orderBy("doc_id").collect()
    assert [r.doc_id for r in joined] == [1, 3]
    assert joined[0].text == "Great film.<br /><br />Second line third"


def test_label_file_round_trip(spark, scratch):
    payload = "b'" + base64.b64encode(pickle.dumps(["Animation", "Comedy"], protocol=3)).decode() + "'"
    printed = repr(pickle.dumps(["Fantasy", "Sci-Fi"], protocol=2))
    lines = ["\tindex\tID\tGENRE", f"0\t1\t0453418\t{payload}", f"1\t2\t0064354\t{printed}", "2\t3\t0249106\t"]
    path = os.path.join(scratch, "genres_train_urls_pos.csv")
    _write(path, ("\n".join(lines) + "\n").encode())
    rows = read_label_files(spark, path).orderBy("line_no").collect()
    assert [r.film_id for r in rows] == ["0453418", "0064354", "0249106"]
    assert rows[1].genre == printed and rows[0].label_file == "genres_train_urls_pos.csv"
    dec = {r.review_index: r.genres for r in decoded_labels(read_label_files(spark, path)).collect()}
    assert dec == {1: ["Animation", "Comedy"], 2: ["Fantasy", "Sci-Fi"], 3: ["NA"]}
