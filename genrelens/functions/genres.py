"""Decoding of genre label payloads without executing them.

A payload is ``b'...'`` around either base64 text or the printed bytes of a
pickled list of strings (protocol 2 or 3). The bytes are read as a string in
ISO-8859-1, one character per byte, and walked by position: a header
(0x80, protocol, ``]``, optional memo), then ``(`` ... ``e`` or one item and
``a``, then ``.``. Each item is ``X``, a four-byte little-endian length, the
UTF-8 text and a memo marker (``q`` + 1 byte or ``r`` + 4 bytes). Anything
else, invalid UTF-8, a truncated payload, or an empty list decodes to null, which the label
operators turn into the single genre ``NA``.

All of it is Spark SQL (regular expressions and higher-order functions), so
decoding runs on the executors without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NA_GENRE = "NA"

_WRAPPED = r"(?s)^b(['\"])(.*)\1\z"
_BASE64 = r"^[A-Za-z0-9+/]+={0,2}\z"
# a character that stands for no byte
_NO_BYTE = r"[^\x00-\xFF]"
# one token of printed bytes: \xNN, a one-letter escape, any other character, or a stray backslash
_TOKEN = r"\\x[0-9a-fA-F]{2}|\\[tnr\\'\"]|[^\\]|\\"
_ESCAPES = {"\\t": 9, "\\n": 10, "\\r": 13, "\\\\": 92, "\\'": 39, '\\"': 34}


def _unescape_token(t: Column) -> Column:
    out = F.when(
        (F.length(t) == 4) & (t.substr(1, 2) == F.lit("\\x")),
        F.chr(F.conv(t.substr(3, 2), 16, 10).cast("int")),
    )
    for esc, code in _ESCAPES.items():
        out = out.when(t == F.lit(esc), F.chr(F.lit(code)))
    return out.when(t == F.lit("\\"), F.lit(None).cast("string")).otherwise(t)


def escaped_bytes(inner: Column) -> Column:
    """Byte string printed in ``inner`` (``\\xNN`` and one-letter escapes), or null if malformed."""
    toks = F.transform(F.regexp_extract_all(inner, F.lit(_TOKEN), 0), _unescape_token)
    return F.when(F.size(F.filter(toks, lambda t: t.isNull())) == 0, F.array_join(toks, ""))


def _byte(s: Column, pos: Column) -> Column:
    return F.ascii(s.substr(pos, F.lit(1)))


def _walk_items(s: Column, start: Column) -> Column:
    """Aggregate over positions: struct(pos, names, ok, done) after reading ``X``-items from ``start``."""
    init = F.struct(
        start.cast("int").alias("pos"),
        F.array().cast("array<string>").alias("names"),
        F.lit(True).alias("ok"),
        F.lit(False).alias("done"),
    )

    def step(acc: Column, _i: Column) -> Column:
        pos = acc["pos"]
        # a length beyond the payload's own leads behind its end, where no marker stands
        n = F.least(F.length(s), (
            _byte(s, pos + 1)
            + _byte(s, pos + 2) * 256
            + _byte(s, pos + 3) * 65536
            + _byte(s, pos + 4).cast("bigint") * 16777216
        ))
        nxt = pos + 5 + n
        marker = s.substr(nxt.cast("int"), F.lit(1))
        memo = F.when(marker == "q", 2).otherwise(5)
        item = s.substr((pos + 5).cast("int"), n.cast("int"))
        can_read = (
            (s.substr(pos, F.lit(1)) == "X")
            & (pos + 4 <= F.length(s))
            & marker.isin("q", "r")
        )
        read = F.struct(
            (nxt + memo).cast("int").alias("pos"),
            F.concat(acc["names"], F.array(item)).alias("names"),
            F.lit(True).alias("ok"),
            F.lit(False).alias("done"),
        )
        stop = F.struct(
            pos.alias("pos"), acc["names"].alias("names"), acc["ok"].alias("ok"), F.lit(True).alias("done")
        )
        return F.when(acc["done"] | ~acc["ok"], acc).when(can_read, read).otherwise(stop)

    steps = F.sequence(F.lit(1), (F.length(s) / 7).cast("int") + 2)
    return F.aggregate(steps, init, step)


def with_decoded_genres(df: DataFrame, payload: str, out: str = "decoded") -> DataFrame:
    """Add ``out``: the list of genre names in ``payload``, or null when unreadable or empty."""
    t = "__pl_"
    p = F.col(payload)
    inner = F.regexp_extract(p, _WRAPPED, 2)
    df = df.withColumn(
        f"{t}inner", F.when(p.rlike(_WRAPPED), inner)
    )
    i = F.col(f"{t}inner")
    b64 = F.decode(F.try_to_binary(i, F.lit("base64")), "ISO-8859-1")
    df = df.withColumn(
        f"{t}s",
        F.when(i.isNotNull() & (i != "") & ~i.rlike(_NO_BYTE), F.when(i.rlike(_BASE64), b64).otherwise(escaped_bytes(i))),
    )
    s = F.col(f"{t}s")
    header_ok = (
        (s.substr(1, 1) == F.chr(F.lit(128)))
        & s.substr(2, 1).isin("\u0002", "\u0003")
        & (s.substr(3, 1) == "]")
    )
    after_list = F.when(s.substr(4, 1) == "q", 6).when(s.substr(4, 1) == "r", 9).otherwise(4)
    df = df.withColumn(f"{t}ok", s.isNotNull() & header_ok).withColumn(f"{t}p0", after_list)
    p0 = F.col(f"{t}p0")
    multi = s.substr(p0, F.lit(1)) == "("
    start = F.when(multi, p0 + 1).otherwise(p0)
    df = df.withColumn(f"{t}multi", multi).withColumn(
        f"{t}w", F.when(F.col(f"{t}ok"), _walk_items(s, start))
    )
    w = F.col(f"{t}w")
    rest = s.substr(w["pos"], F.length(s))
    tail_ok = F.when(F.col(f"{t}multi"), rest == "e.").otherwise((F.size(w["names"]) == 1) & (rest == "a."))
    names = F.transform(w["names"], lambda n: F.try_validate_utf8(F.encode(n, "ISO-8859-1").cast("string")))
    df = df.withColumn(
        out,
        F.when(F.col(f"{t}ok") & w["ok"] & (F.size(w["names"]) > 0) & tail_ok & ~F.exists(names, lambda n: n.isNull()), names),
    )
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def genres_or_na(decoded: Column | str) -> Column:
    """The decoded list, or ``["NA"]`` when the payload was unreadable."""
    d = F.col(decoded) if isinstance(decoded, str) else decoded
    return F.coalesce(d, F.array(F.lit(NA_GENRE)))
