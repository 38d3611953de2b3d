"""Stored pages as Parquet or as unquoted comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that would shift or split the columns of an unquoted line.
LINE_BREAKERS = ",\r\n"


def _has_breaker(c: Column) -> Column:
    return F.coalesce(c.rlike("[,\r\n]"), F.lit(False))


def csv_rejects(pages: DataFrame) -> DataFrame:
    """Pages whose link or query holds a comma, CR or LF."""
    return pages.where(_has_breaker(F.col("link")) | _has_breaker(F.col("query")))


def csv_lines(pages: DataFrame) -> DataFrame:
    """line: ``link,query,body`` per page; null fields empty, body commas deleted.

    No quoting, escaping or header; rows that ``csv_rejects`` lists give no line.
    """
    ok = pages.where(~(_has_breaker(F.col("link")) | _has_breaker(F.col("query"))))
    body = F.translate(F.coalesce(F.col("body"), F.lit("")), LINE_BREAKERS, "")
    line = F.concat_ws(",", F.coalesce(F.col("link"), F.lit("")), F.coalesce(F.col("query"), F.lit("")), body)
    return ok.select(line.alias("line"))


def write_pages_csv(pages: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write pages as text lines to ``path``; returns the rejected pages."""
    csv_lines(pages).write.mode(mode).text(path)
    return csv_rejects(pages)


def write_pages_parquet(pages: DataFrame, path: str, mode: str = "append", compression: str = "snappy") -> None:
    """Write pages as compressed Parquet; ``append`` adds, ``overwrite`` replaces."""
    pages.select("link", "query", "body").write.mode(mode).option("compression", compression).parquet(path)
