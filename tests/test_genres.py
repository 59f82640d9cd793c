import base64
import pickle

from genrelens.functions.genres import genres_or_na, with_decoded_genres


def _b64(lst):
    return "b'" + base64.b64encode(pickle.dumps(lst, protocol=3)).decode() + "'"


def _printed(lst):
    return repr(pickle.dumps(lst, protocol=2))


def test_decode_both_forms(spark):
    lists = [["Animation", "Comedy"], ["Comedy"], ["Fantasy", "Horror", "Sci-Fi"],
             ["Action", "Adventure", "Biography", "Crime", "History", "Romance", "Western"],
             ["Adventure", "Drama"], ["Café-Noir"]]
    rows = [(_b64(x),) for x in lists] + [(_printed(x),) for x in lists]
    df = spark.createDataFrame(rows, "p string")
    got = [r.g for r in with_decoded_genres(df, "p").select(genres_or_na("decoded").alias("g")).collect()]
    assert got == lists + lists


def test_unreadable_payloads_become_na(spark):
    # corrupted and truncated payloads, made up for the test
    good = _b64(["Drama", "Crime"])
    rows = [(None,), ("",), ("b''",), ("b'!!!notbase64'",), (good[:-8] + "'",), (_b64([]),), (_printed([]),),
            (_printed(["Drama"])[:-6] + "'",), ("Drama",), ("b'\\x80\\x02]q\\x00X\\x09\\x00\\x00\\x00Dramaq\\x01a.'",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.g for r in with_decoded_genres(df, "p").select(genres_or_na("decoded").alias("g")).collect()]
    assert got == [["NA"]] * len(rows)
