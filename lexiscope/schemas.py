"""Schemas of the tables and messages the jobs read and write."""

from pyspark.sql import types as T

# A stored page: the collector writes (link, query, body); nothing is a key.
PAGE = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# A message as landed from a broker topic.
MESSAGE = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One stored version of one cell of the keyed score table.
CELL = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.TimestampType()),
    ]
)

CELL_KEY = ["row_key", "family", "qualifier"]

COORDINATES_DDL = "country STRING, longitude DOUBLE, latitude DOUBLE"

PHRASE_LINE = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

RESULT_PAGE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

FETCH = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("body_lines", T.ArrayType(T.StringType())),
    ]
)

LEXICON = T.StructType([T.StructField("word", T.StringType())])
