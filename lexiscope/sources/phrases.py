"""Phrase lines from plain text files, or a single phrase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope import schemas

MARK = "\ufeff"


def read_phrase_files(spark: SparkSession, path: str) -> DataFrame:
    """line_no, line for every line of uncompressed text files, in the order of their names.

    A line ends at LF, CR or CR LF; otherwise it is kept as it stands, blank lines
    and a leading U+FEFF included. Numbers run from 1 over all files without gaps. Only
    the line counts of the files' splits meet in one task, so files may have any size.
    """
    split = ["name", "file_path", "file_block_start"]
    # Spark gives names as in URLs, which sort otherwise.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("name")
    records = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(name, *[f"_metadata.{c}" for c in ("file_path", "file_block_start", "file_size")], "value", F.monotonically_increasing_id().alias("record"))
    )
    # A CR before the LF belongs to the line end; any other ends a line of its own.
    lines = F.split(F.regexp_replace("value", r"\r\z", ""), "\r")
    per_split = records.groupBy(*split, "file_size").agg(
        F.sum(F.size(lines)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    # Spark's reader drops the mark U+FEFF at the start of a file; its three bytes are then missing.
    missing = F.col("file_size") - F.sum("bytes").over(Window.partitionBy("file_path"))
    starts = per_split.select(
        *split,
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        ((missing >= len(MARK.encode()) - 1) & (F.col("file_block_start") == 0)).alias("marked"),
    )
    within = Window.partitionBy(*split).orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    numbered = records.withColumn("within", F.coalesce(F.sum(F.size(lines)).over(within), F.lit(0))).join(starts, split)
    placed = numbered.select("before", "within", "marked", F.posexplode(lines).alias("at", "line"))
    first = F.col("marked") & (F.col("within") == 0) & (F.col("at") == 0)
    return placed.select(
        (F.col("before") + F.col("within") + F.col("at") + 1).alias("line_no"),
        F.when(first, F.concat(F.lit(MARK), "line")).otherwise(F.col("line")).alias("line"),
    )


def phrase_argument(spark: SparkSession, phrase: str) -> DataFrame:
    """A single phrase given on the command line, as a one-line table."""
    return spark.createDataFrame([(1, phrase)], schemas.PHRASE_LINE)
