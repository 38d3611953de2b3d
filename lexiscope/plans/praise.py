"""Jobs on the words that go with praise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators import praise
from lexiscope.plans.locate import parsed_coordinates
from lexiscope.sources import tables


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """word, occurrences, near, lift: words near praise that the lexicon lacks, to extend it by hand."""
    return praise.lexicon_candidates(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def similar_countries(spark: SparkSession, root: str) -> DataFrame:
    """country_a, country_b, similarity: countries on the map that are praised in the same words."""
    return praise.similar_countries(tables.crawled_pages(spark, root), tables.lexicon(spark, root), parsed_coordinates(spark, root))
