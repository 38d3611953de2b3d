"""Topic streams: a Kafka topic, or a folder of landed message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.schemas import MESSAGE


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A message stream with columns offset, topic, partition, timestamp, key, value.

    ``fmt="kafka"`` subscribes with ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``...); any other format reads message
    files landed in the folder ``path`` (only ``file_name`` when given), in
    file order, at most ``max_files_per_trigger`` files per micro-batch.

    A topic often has fewer partitions than the cluster has cores, while
    turning pages into words is CPU-bound; ``partitions`` spreads each
    micro-batch round-robin over that many tasks before any decoding.
    """
    options = dict(options or {})
    if fmt == "kafka":
        stream = spark.readStream.format("kafka").options(**options).load()
        stream = stream.select("offset", "topic", "partition", "timestamp", "key", "value")
    else:
        reader = spark.readStream.schema(MESSAGE).format(fmt).options(**options)
        if file_name is not None:
            reader = reader.option("pathGlobFilter", file_name)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.load(path)
    return stream.repartition(partitions) if partitions else stream
