"""Publishing keyed messages to a broker topic or to a folder per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None, mode: str = "append") -> None:
    """Append ``key, value`` messages to a Kafka topic or a Parquet folder.

    With ``fmt="kafka"``, ``target`` is the topic and ``options`` carry the
    broker settings; otherwise ``target`` is a folder, which ``mode="overwrite"`` replaces.
    """
    options = dict(options or {})
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**options).option("topic", target).save()
    else:
        messages.select("key", "value").write.mode(mode).options(**options).format(fmt).save(target)


def write_batch(messages: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's messages to ``<folder>/batch=<id>``, replacing it.

    A replayed batch overwrites its own partition, so the folder never holds
    a batch twice. Readers take the latest message per key (the highest
    batch), never the sum.
    """
    messages.write.mode("overwrite").option("compression", "snappy").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def read_batches(spark, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch BIGINT").parquet(folder)


def latest_per_key(batches: DataFrame, key: str | list[str]) -> DataFrame:
    """The last message of each key across batch folders (compaction)."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in batches.columns if c not in keys and c != "batch"]
    last = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("m"))
    return last.select(*keys, *[F.col(f"m.{c}").alias(c) for c in cols])


def folder_publisher(folder: str):
    """A ``publish(messages, batch_id)`` callable that lands messages in a topic folder.

    Offsets rise from batch to batch. As on a broker, a replayed batch lands again.
    """

    def send(messages: DataFrame, batch_id: int) -> None:
        landed = messages.select(F.lit(batch_id).cast("bigint").alias("offset"), "key", "value")
        landed.write.mode("append").parquet(folder)

    return send


def kafka_publisher(topic_name: str, options: dict):
    """A ``publish(messages, batch_id)`` callable that appends to a Kafka topic.

    Kafka delivery is at-least-once: a replayed micro-batch sends its
    messages again, which is harmless because every value is a running total
    and readers (or topic compaction) keep the latest per key.
    """

    def send(messages: DataFrame, batch_id: int) -> None:
        publish(messages, topic_name, fmt="kafka", options=options)

    return send
