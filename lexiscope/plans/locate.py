"""Coordinates and map jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators import locate, messages, scoring
from lexiscope.sources import tables
from lexiscope.sources.coordinates import parse_coordinate_lines


def parsed_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """country, longitude, latitude from the coordinates file lines."""
    return parse_coordinate_lines(tables.coordinate_lines(spark, root))


def country_score_map(spark: SparkSession, root: str) -> DataFrame:
    """Country hit totals of stored pages with their coordinates, in batch."""
    totals = scoring.country_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))
    return locate.locate(totals, parsed_coordinates(spark, root))


def _current_country_scores(spark: SparkSession, root: str) -> DataFrame:
    latest = messages.latest_scores(tables.score_messages(spark, root))
    decoded = messages.decoded_score_messages(latest)
    return decoded.select("country", "score")


def located_latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The current score of each country from the changelog, on the map."""
    return locate.locate(_current_country_scores(spark, root), parsed_coordinates(spark, root))


def country_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Countries grouped by location and current score with k-means."""
    located = locate.locate(_current_country_scores(spark, root), parsed_coordinates(spark, root))
    return locate.country_clusters(located, k=k)
