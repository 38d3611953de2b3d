"""Page and score messages: strict decoding, rejects, encodings, compaction."""

import json

from conftest import pages_df
from pyspark.sql import functions as F

from lexiscope.operators import messages

# Message values below are made up for the tests.
VALUES = [
    b'{"link":"a","query":"q","body":"<b>x</b>"}',
    b'{"query":"q"}',
    b'{"link":"a","query":null,"body":"b","extra":1}',
    b"{link:\"a\"}",
    b'{"link":"a","body":"trunc',
    b"",
    None,
    b"{'link':'a'}",
    b'{"link":"a"} trailing',
    b"[1,2]",
    b'{"link":"\\u003cp\\u003e"}',
    b'{"link":"\xc3\x28"}',
    b'{"link":"a"}{"x":1}',
    b'{"link":"a"},{"x":1}',
    b'{"link":"a"}]',
    b"null",
    b'"str"',
    b"{}",
    b'{"link":"a"}]  junk }',
    b'{"link":"a"}] [{}',
    b'{"link":"a"},{"link":"b"}',
]


def message_df(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [(i, "pages", 0, None, k, v) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(
        rows, "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary"
    )


def test_strict_json_objects_decode_and_the_rest_are_rejected(spark):
    msgs = message_df(spark, VALUES)
    decoded = {r.offset: (r.link, r.query, r.body) for r in messages.decoded_page_messages(msgs).collect()}
    assert decoded == {
        0: ("a", "q", "<b>x</b>"),
        1: (None, "q", None),
        2: ("a", None, "b"),
        10: ("<p>", None, None),
        17: (None, None, None),
    }
    rejects = {r.offset for r in messages.page_message_rejects(msgs).collect()}
    assert rejects == set(range(len(VALUES))) - set(decoded)


def test_encoded_pages_decode_back_exactly(spark):
    rows = [("http://x.example/a,b", "travel in Côte", 'say "hi"\t<p>\n'), (None, None, None), ("l", "q", "")]
    encoded = messages.encode_page_messages(pages_df(spark, rows))
    assert all(r.key is None for r in encoded.collect())
    for r, original in zip(encoded.collect(), rows):
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"link", "query", "body"}
        assert (obj["link"], obj["query"], obj["body"]) == original
    landed = encoded.withColumn("offset", F.monotonically_increasing_id())
    back = {(r.link, r.query, r.body) for r in messages.decoded_page_messages(landed).collect()}
    assert back == set(rows)


def test_score_messages_decode_strict_decimal_text(spark):
    values = [b"258", b"-7", b" 12", b"1e3", b"", None, b"n/a", b"\x00\x00\x01\x02", b"99999999999999999999", b"12\n"]
    msgs = message_df(spark, values, keys=[b"Chad"] * len(values))
    got = [r.score for r in messages.decoded_score_messages(msgs).orderBy("offset").collect()]
    assert got == [258, -7, None, None, None, None, None, None, None, None]
    bad_key = message_df(spark, [b"1"], keys=[b"a\xc3(b"])
    assert messages.decoded_score_messages(bad_key).collect()[0].country == "a�(b"


def test_int_and_text_encodings(spark):
    totals = spark.createDataFrame([("Chad", 258), ("Peru", 0), ("Mali", -1), ("Big", 2**32 + 5)], "k string, score bigint")
    ints = {r.key: bytes(r.value) for r in messages.score_messages_int(totals, "k").collect()}
    assert ints == {b"Chad": b"\x00\x00\x01\x02", b"Peru": b"\x00\x00\x00\x00", b"Mali": b"\xff\xff\xff\xff", b"Big": b"\x00\x00\x00\x05"}
    texts = {r.key: bytes(r.value) for r in messages.score_messages_text(totals, "k").collect()}
    assert texts[b"Chad"] == b"258" and texts[b"Peru"] == b"0"


def test_latest_scores_follow_offsets_and_tombstones(spark):
    rows = [(0, b"A", b"1"), (1, b"B", b"5"), (2, b"A", b"3"), (3, b"B", None), (4, None, b"9"), (5, b"C", b"2")]
    msgs = spark.createDataFrame(rows, "offset bigint, key binary, value binary")
    got = {bytes(r.key): (bytes(r.value), r.offset) for r in messages.latest_scores(msgs).collect()}
    assert got == {b"A": (b"3", 2), b"C": (b"2", 5)}


def test_random_pages_survive_encoding(spark):
    import random

    rng = random.Random(11)
    alphabet = ['"', "\\", "\t", "\n", "\r", "\x00", "\x1f", "<", ">", "&", "'", "é", "日", "😀", " ", " ", "a", "/", "{", "}"]

    def text():
        return None if rng.random() < 0.15 else "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))

    rows = [(text(), text(), text()) for _ in range(400)]
    encoded = messages.encode_page_messages(pages_df(spark, rows)).withColumn("offset", F.monotonically_increasing_id())
    decoded = [(r.link, r.query, r.body) for r in messages.decoded_page_messages(encoded).collect()]
    assert sorted(map(repr, decoded)) == sorted(map(repr, rows))
    assert messages.page_message_rejects(encoded).count() == 0


def test_four_byte_values_decode_back(spark):
    from lexiscope.functions.codec import int32_be_bytes, int32_be_value

    df = spark.createDataFrame([(258,), (0,), (-1,), (2**31 - 1,), (-(2**31),), (2**32 + 7,)], "n bigint")
    got = [r.v for r in df.select(int32_be_value(int32_be_bytes(F.col("n"))).alias("v")).collect()]
    assert got == [258, 0, -1, 2**31 - 1, -(2**31), 7]
    odd = spark.createDataFrame([(b"\x01\x02",), (None,)], "b binary")
    assert [r.v for r in odd.select(int32_be_value(F.col("b")).alias("v")).collect()] == [None, None]
