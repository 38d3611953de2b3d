"""Batch readers of stored tables, binding columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope import schemas


def table_path(root: str, name: str) -> str:
    """A table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_pages_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages (link, query, body) from Parquet, columns bound by name."""
    return spark.read.schema(schemas.PAGE).parquet(path)


def read_pages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages from headerless, unquoted comma-separated lines.

    Fields are bound by position; an empty field reads as null. The format is
    lossy: the writer deletes commas and line breaks from bodies.
    """
    return (
        spark.read.schema(schemas.PAGE)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_pages_parquet(spark, table_path(root, "crawled_pages"))


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon", schemas.LEXICON)


def page_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_messages", schemas.MESSAGE)


def score_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_messages", schemas.MESSAGE)


def score_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_cells", schemas.CELL)


def coordinate_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coordinate_lines", schemas.PHRASE_LINE)


def search_phrases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_phrases", schemas.PHRASE_LINE)


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages", schemas.RESULT_PAGE)


def web_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_fetches", schemas.FETCH)
