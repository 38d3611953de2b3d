"""Country coordinates: a CSV file with a header, longitude before latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.schemas import COORDINATES_DDL

# CSV dialect of the coordinates file: comma separated, double quotes enclose
# a field (a doubled quote escapes one), no trimming.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read the coordinates file itself; malformed lines pass through as parsed."""
    return spark.read.options(**CSV_OPTIONS).option("header", "true").schema(COORDINATES_DDL).csv(path)


def parse_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Coordinates from the lines of the file, as ``(line_no, line)`` rows.

    The first line is the header, empty lines are skipped and every other
    line gives (country, longitude, latitude); a missing or non-numeric field
    is null, so a line with a space where a comma belongs keeps going.
    """
    header_no = lines.select(F.min("line_no")).scalar()
    data = lines.where((F.col("line_no") > header_no) & (F.col("line") != ""))
    parsed = data.select(F.from_csv("line", COORDINATES_DDL, CSV_OPTIONS).alias("c"))
    return parsed.select("c.country", "c.longitude", "c.latitude")
