"""Batch jobs over landed topic tables and message encodings of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators import messages, scoring
from lexiscope.plans.scoring import COUNTRY_HIT_TOTALS_SQL as _COUNTRY_TOTALS_SQL
from lexiscope.plans.scoring import PHRASE_HIT_TOTALS_SQL as _PHRASE_TOTALS_SQL
from lexiscope.session import new_work_dir, spread
from lexiscope.sinks import topic
from lexiscope.sources import tables


def decoded_page_messages(spark: SparkSession, root: str) -> DataFrame:
    """offset, link, query, body of every page message that decodes."""
    return messages.decoded_page_messages(tables.page_messages(spark, root))


def page_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """offset, value of every page message that does not decode."""
    return messages.page_message_rejects(tables.page_messages(spark, root))


def message_page_scores(spark: SparkSession, root: str) -> DataFrame:
    """offset, query, score of every page carried by the page topic."""
    decoded = messages.decoded_page_messages(tables.page_messages(spark, root))
    scored = scoring.with_matched(scoring.with_words(spread(decoded)), tables.lexicon(spark, root))
    return scored.select("offset", "query", F.size("matched").cast("bigint").alias("score"))


def encode_page_messages(spark: SparkSession, root: str, topic_dir: str | None = None) -> DataFrame:
    """Stored pages appended as keyless JSON messages to the page topic's folder."""
    folder = topic_dir or new_work_dir(spark, "page_topic")
    topic.publish(messages.encode_page_messages(tables.crawled_pages(spark, root)), folder)
    return spark.read.schema("key BINARY, value BINARY").parquet(folder)


def decoded_score_messages(spark: SparkSession, root: str) -> DataFrame:
    """offset, country, score of every score message, score parsed strictly."""
    return messages.decoded_score_messages(tables.score_messages(spark, root))


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """key, value, offset: the score changelog compacted to the current value per key."""
    return messages.latest_scores(tables.score_messages(spark, root))


def encode_score_messages_text(spark: SparkSession, root: str) -> DataFrame:
    """Country totals of stored pages as keyed decimal-text messages."""
    totals = scoring.country_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))
    return _published(spark, messages.score_messages_text(totals, "country"))


def encode_score_messages_int(spark: SparkSession, root: str) -> DataFrame:
    """Phrase totals of stored pages as keyed 4-byte integer messages."""
    totals = scoring.query_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))
    return _published(spark, messages.score_messages_int(totals.where(F.col("query").isNotNull()), "query"))


def _published(spark: SparkSession, msgs: DataFrame) -> DataFrame:
    """Publish one batch of score messages to a fresh topic folder; read it back."""
    folder = new_work_dir(spark, "score_topic")
    topic.write_batch(msgs, folder, 0)
    return spark.read.schema("key BINARY, value BINARY").parquet(f"{folder}/batch=0")


# DuckDB statements of the compaction and score-encoding queries.
COMPACTED_CHANGELOG_SQL = """select key, value, "offset" from score_messages where key is not null
qualify row_number() over (partition by key order by "offset" desc) = 1 and value is not null"""
COUNTRY_TEXT_MESSAGES_SQL = f"select encode(country) as key, encode(score::VARCHAR) as value from ({_COUNTRY_TOTALS_SQL})"
PHRASE_INT_MESSAGES_SQL = f"""select encode(query) as key, unhex(lpad(to_hex(score & 4294967295), 8, '0')) as value
from ({_PHRASE_TOTALS_SQL}) where query is not null"""
