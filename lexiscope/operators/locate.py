"""Attach map coordinates to country totals; cluster countries on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coordinates tables above this many rows are joined on a shuffle instead of
# being broadcast to every task.
MAX_BROADCAST_COORDINATES = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def locate(scores: DataFrame, coordinates: DataFrame, max_broadcast: int = MAX_BROADCAST_COORDINATES) -> DataFrame:
    """country, score, longitude, latitude: an inner join on exact country text.

    Unknown countries vanish and a country listed twice matches twice.
    """
    coords = bounded_broadcast(coordinates.where(F.col("country").isNotNull()), max_broadcast)
    return scores.join(coords, "country", "inner").select("country", "score", "longitude", "latitude")


def located_scores(decoded: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Decoded (country, score) messages with their coordinates, repeats kept."""
    return locate(decoded.where(F.col("country").isNotNull()).select("country", "score"), coordinates)


def country_clusters(located: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """country, cluster, score, longitude, latitude: k-means on map and score.

    Longitude, latitude and score are standardised (one global aggregate of
    six numbers reaches the Spark driver) so that none dominates; rows missing any
    of them are left out. Spark ML's k-means runs distributed; only the k
    centres live on the Spark driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = ["longitude", "latitude", "score_d"]
    points = located.where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("score").isNotNull()
    ).withColumn("score_d", F.col("score").cast("double"))
    stats = points.agg(
        *[F.mean(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).collect()[0]
    columns = ["country", F.col("cluster").cast("int").alias("cluster"), "score", "longitude", "latitude"]
    if stats[f"m_{features[0]}"] is None:
        return points.withColumn("cluster", F.lit(None).cast("int")).select(*columns)
    for c in features:
        spread_ = stats[f"s_{c}"] or 1.0
        points = points.withColumn(f"z_{c}", (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(spread_))
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(*columns)
