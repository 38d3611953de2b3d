"""Where countries are lost between the search phrases and the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.operators.scoring import country_scores, with_country

COUNTS = ("lines", "failed", "links", "pages", "score", "located")


def lost_countries(
    lines: DataFrame, failures: DataFrame, links: DataFrame, pages: DataFrame, lexicon: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """country, lines, pages, score, lost_at of every country searched for or listed with coordinates.

    ``lines`` are phrase lines; the failed searches, result links and pages are those of one
    collection of them. ``lost_at`` names the first stage that has nothing for the country:
    phrase, search (all failed), links, download, score or coordinates; null if it reaches
    the map. Countries without a name are left out. Every stage is counted by country
    before anything is joined, so a country with most of the pages costs one row a task.
    """

    def counts(df: DataFrame, name: str, count: Column | None = None) -> DataFrame:
        count = F.count(F.lit(1)) if count is None else count
        per_country = df.groupBy("country").agg(count.cast("bigint").alias("n"))
        return per_country.select("country", *[(F.col("n") if c == name else F.lit(0).cast("bigint")).alias(c) for c in COUNTS])

    stages = (
        counts(with_country(lines.withColumnRenamed("line", "query")), "lines")
        .union(counts(with_country(failures), "failed"))
        .union(counts(with_country(links), "links"))
        .union(counts(with_country(pages), "pages"))
        .union(counts(country_scores(pages, lexicon), "score", F.sum("score")))
        .union(counts(coordinates, "located"))
    )
    totals = stages.where(F.col("country") != "").groupBy("country").agg(*[F.sum(c).alias(c) for c in COUNTS])
    lost_at = (
        F.when(F.col("lines") == 0, "phrase")
        .when(F.col("failed") == F.col("lines"), "search")
        .when(F.col("links") == 0, "links")
        .when(F.col("pages") == 0, "download")
        .when(F.col("score") == 0, "score")
        .when(F.col("located") == 0, "coordinates")
    )
    return totals.select("country", "lines", "pages", "score", lost_at.alias("lost_at"))
