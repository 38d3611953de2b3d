"""The keyed score table as plain Parquet: every write appends the cells that it changes.

The table is a folder with one subfolder per write, each holding versioned cells
``(row_key, family, qualifier, value, version)``; nothing that was written is changed.
A write's version is later than every version the table holds, so the latest version
of a cell is the last one written, whoever wrote it. Writers must take turns.
A version without a value deletes its cell: that and all earlier versions are hidden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscope.operators.cells import changed_cells, current_cells
from lexiscope.schemas import CELL, CELL_KEY
from lexiscope.session import is_stored

FIRST_WRITE = "import"
VERSIONS = T.StructType([*CELL.fields, T.StructField("write", T.StringType())])


def _written(spark: SparkSession, table: str) -> DataFrame:
    """Every version as written, deletions included, and the write that made it."""
    return spark.read.schema(VERSIONS).parquet(table)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every cell since its last deletion, and the write that made it."""
    written = _written(spark, table)
    deleted = written.where(F.col("value").isNull()).groupBy(*CELL_KEY).agg(F.max("version").alias("deleted"))
    kept = F.col("deleted").isNull() | (F.col("version") > F.col("deleted"))
    return written.join(deleted, CELL_KEY, "left").where(kept).select(*VERSIONS.names)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """row_key, family, qualifier, value: the table as it stands."""
    return current_cells(_written(spark, table)).where(F.col("value").isNotNull()).select(*CELL_KEY, "value")


def create(cells: DataFrame, table: str) -> None:
    """Start a table with the versions in ``cells``, unless it exists."""
    if not is_stored(cells.sparkSession, table):
        cells.select(*CELL.names).write.parquet(f"{table}/write={FIRST_WRITE}")


def upsert(updates: DataFrame, table: str, write: str | None = None) -> None:
    """Append the cells in ``updates`` (one row per cell) that differ from the table's; null values delete.

    ``write`` names a write that may be repeated, such as a stream's micro-batch: the
    repetition replaces its own cells and keeps their version, so it never hides what
    others wrote since.
    """
    spark = updates.sparkSession
    write = write or uuid.uuid4().hex
    versions = _written(spark, table)
    micros = F.unix_micros("version")
    own, newest = versions.agg(F.max(F.when(F.col("write") == write, micros)), F.max(micros)).first()
    now = spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    version = own if own is not None else max(now, (newest or 0) + 1)
    before = current_cells(versions.where((F.col("write") != write) & (F.coalesce(micros, F.lit(0)) < version)))
    changed = changed_cells(before, updates).withColumn("version", F.timestamp_micros(F.lit(version)))
    changed.write.mode("overwrite").parquet(f"{table}/write={write}")
