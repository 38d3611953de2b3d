"""Page storage round trips: CSV lines and Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.session import new_work_dir
from lexiscope.sinks import files
from lexiscope.sources import tables


def pages_csv_lines(spark: SparkSession, root: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write stored pages as unquoted comma-separated lines; rejects beside them.

    Returns the lines as written (read back from the text folder).
    """
    out = out or new_work_dir(spark, "pages_csv_lines")
    rejects = files.write_pages_csv(tables.crawled_pages(spark, root), f"{out}/lines", mode=mode)
    rejects.write.mode(mode).parquet(f"{out}/rejects")
    return spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")


def pages_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write stored pages as CSV lines, then read them back by position."""
    out = new_work_dir(spark, "pages_csv")
    files.write_pages_csv(tables.crawled_pages(spark, root), out, mode="overwrite")
    return tables.read_pages_csv(spark, out)


def store_pages(spark: SparkSession, root: str, out: str | None = None, mode: str = "append") -> DataFrame:
    """Store the pages as Snappy Parquet in ``out`` (append or overwrite); read the folder back."""
    out = out or new_work_dir(spark, "stored_pages")
    files.write_pages_parquet(tables.crawled_pages(spark, root), out, mode=mode)
    return tables.read_pages_parquet(spark, out)


# DuckDB statements of the comma-separated line format.
PAGE_LINES_SQL = r"""select concat_ws(',', coalesce(link, ''), coalesce(query, ''), regexp_replace(coalesce(body, ''), '[,\r\n]', '', 'g')) as line
from crawled_pages
where not coalesce(regexp_matches(link, '[,\r\n]'), false) and not coalesce(regexp_matches(query, '[,\r\n]'), false)"""
PAGE_LINES_READ_BACK_SQL = f"""select nullif(split_part(line, ',', 1), '') as link, nullif(split_part(line, ',', 2), '') as query,
nullif(split_part(line, ',', 3), '') as body from ({PAGE_LINES_SQL})"""
