"""Rows that the sample tables lack: odd names, damaged payloads, emptied partitions. All are made up for the test."""

import base64
import datetime as dt
import pickle

from pyspark.sql import functions as F

from genrelens.functions.genres import with_decoded_genres
from genrelens.functions.text import joined_lines, review_key
from genrelens.operators.classify import softmax_rank
from genrelens.operators.folds import fold_average
from genrelens.operators.health import pending_analysis
from genrelens.plans import stages as S
from genrelens.session import Workspace
from genrelens.sources.stages import read_stage, with_emptied, write_stage


def test_damaged_payloads_decode_to_null(spark):
    wrap = lambda raw: "b'" + base64.b64encode(raw).decode() + "'"
    good = pickle.dumps(["Drama"], protocol=2)
    bad_text = good.replace(b"Drama", b"Dr\xffma")
    no_memo = b"\x80\x02](X\x05\x00\x00\x00Dramae."
    long = [good.replace(b"X\x05\x00\x00\x00", b"X" + n.to_bytes(4, "little")) for n in (6, 2**31 - 1, 2**31, 2**32 - 1)]
    rows = [(wrap(good),), (wrap(bad_text),), (wrap(no_memo),), (repr(good).replace("Drama", "Dramą"),), (repr(good),)]
    rows += [(wrap(x),) for x in long] + [(repr(x),) for x in long] + [(wrap(good) + "\n",)]
    got = [r.d for r in with_decoded_genres(spark.createDataFrame(rows, "p string").coalesce(1), "p", "d").collect()]
    assert got == [["Drama"], None, None, None, ["Drama"]] + [None] * 9


def test_names_and_lines_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("reviews/pos/3_8.txt", "abc\n\n"), ("reviews/pos/3_8.txt\n", "a\r\nb\r\n"),
                                ("reviews/pos/9223372036854775807_1.txt", "")], "path string, text string")
    got = df.coalesce(1).select(review_key("path")["review_id"].alias("id"), joined_lines("text").alias("t")).collect()
    assert [tuple(r) for r in got] == [(4, "abc "), (None, "a b"), (None, "")]


def test_equal_probabilities_rank_by_genre(spark):
    df = spark.createDataFrame([(1, "b", -2000.0), (1, "a", -3000.0), (1, "c", 0.0)], "q int, genre string, log_score double")
    assert [r.genre for r in softmax_rank(df, ["q"]).orderBy("rank").collect()] == ["c", "a", "b"]


def test_fold_uses_every_value(spark):
    df = spark.range(1060).select(F.lit(1).alias("k"), "id", F.when(F.col("id") == 0, 5.0).otherwise(0.0).alias("sentiment"))
    want = 5.0
    for _ in range(1059):
        want /= 2
    assert fold_average(df, ["k"], ["id"]).first()["fold"] == want > 0


def test_unicode_spaces_are_blank(spark):
    files = spark.createDataFrame([("a", " 　", dt.datetime(2026, 1, 1)), ("b", "x", dt.datetime(2026, 1, 1))],
                                  "path string, text string, mtime timestamp")
    texts = spark.createDataFrame([], "query_id bigint, text_no int, text string")
    calls = spark.createDataFrame([], "review_path string, query_id bigint, text_no int, status string, called_at timestamp, call_id bigint")
    assert {r.review_path: r.reason for r in pending_analysis(files, texts, calls).collect()} == {"a": "blank", "b": "never_called"}


def test_emptied_partitions_lose_their_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (2, ""), (3, "2026")], "n int, part string")
    write_stage(rows, f"{scratch}/s", ["part"])
    read = lambda: {(r.n, r.part) for r in read_stage(spark, f"{scratch}/s", schema="n int, part string", partition_by=["part"]).collect()}
    assert read() == {(1, "x"), (2, ""), (3, "2026")}
    touched = rows.where("part <> ''").select("part")
    write_stage(with_emptied(spark.createDataFrame([(9, "2026")], "n int, part string"), touched, ["part"]), f"{scratch}/s", ["part"])
    assert read() == {(2, ""), (9, "2026")}


def test_a_part_of_a_stage_does_not_stand_for_the_whole(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    ws = Workspace(spark, source, scratch)
    part = S.build_mentions(spark, source, collection="reviews", ws=ws)
    assert {r.collection for r in part.select("collection").distinct().collect()} == {"reviews"}
    whole = S.mentions_stage(spark, source, ws)
    assert {r.collection for r in whole.select("collection").distinct().collect()} == {"reviews", "test_reviews"}
