"""Page and score messages: encode, decode, quarantine and compact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.codec import (
    decimal_bytes,
    decode_page_json,
    int32_be_bytes,
    page_json,
    parse_decimal,
    utf8_bytes,
    utf8_text,
)


def classify_page_messages(messages: DataFrame) -> DataFrame:
    """Messages with a ``page`` struct: decoded flag, link, query, body.

    A filter on the page stays above the generator, so each value is parsed once.
    """
    return messages.select("*", F.explode_outer(F.array(decode_page_json(F.col("value")))).alias("page"))


def decoded_page_messages(messages: DataFrame) -> DataFrame:
    """offset, link, query, body of every message that decodes (copies kept)."""
    pages = classify_page_messages(messages).where(F.col("page.decoded"))
    return pages.select("offset", "page.link", "page.query", "page.body")


def page_message_rejects(messages: DataFrame) -> DataFrame:
    """offset, value of every message that does not decode, null and empty too."""
    return classify_page_messages(messages).where(~F.col("page.decoded")).select("offset", "value")


def encode_page_messages(pages: DataFrame) -> DataFrame:
    """key, value: one keyless JSON message per page row, repeats kept."""
    return pages.select(
        F.lit(None).cast("binary").alias("key"),
        page_json(F.col("link"), F.col("query"), F.col("body")).alias("value"),
    )


def decoded_score_messages(messages: DataFrame) -> DataFrame:
    """offset, country, score of every score message.

    The key is read as UTF-8 (invalid bytes become U+FFFD); the score is the
    value's strict decimal text, else null (tombstones, junk, 4-byte values).
    """
    return messages.select(
        "offset",
        utf8_text(F.col("key")).alias("country"),
        parse_decimal(F.col("value").cast("string")).alias("score"),
    )


def latest_scores(messages: DataFrame) -> DataFrame:
    """key, value, offset: what compaction keeps of a changelog topic.

    The highest offset wins per key (timestamps play no part); a tombstone
    (null value) removes its key. A hot key costs one partial row per task.
    """
    keyed = messages.where(F.col("key").isNotNull())
    last = keyed.groupBy("key").agg(F.max_by(F.struct("value", "offset"), F.col("offset")).alias("m"))
    return last.where(F.col("m.value").isNotNull()).select("key", "m.value", "m.offset")


def score_messages_text(totals: DataFrame, key: str) -> DataFrame:
    """key, value: UTF-8 key and ASCII decimal text of the total."""
    return totals.select(utf8_bytes(F.col(key)).alias("key"), decimal_bytes(F.col("score")).alias("value"))


def score_messages_int(totals: DataFrame, key: str) -> DataFrame:
    """key, value: UTF-8 key and the total as a 4-byte big-endian integer."""
    return totals.select(utf8_bytes(F.col(key)).alias("key"), int32_be_bytes(F.col("score")).alias("value"))
