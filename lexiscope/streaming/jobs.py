"""Streaming scoring jobs.

Each job is a streaming aggregation with Spark's state store holding one
number per key (phrase or country), checkpointed so that a restart resumes
from the last committed offsets and totals. Results leave through
``foreachBatch`` into one folder per micro-batch (``batch=<id>``), replaced
when a batch is replayed, so output is exactly-once even though the sinks
are plain files. Readers take the latest row per key, never the sum.

A lexicon of ordinary size is inlined, so scoring a page is one projection on
the executor that holds it and only the per-key partial sums shuffle into the
state store. A longer one is joined to the words of each micro-batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.text import TRAVEL_PHRASE, country_of
from lexiscope.operators import cells, messages, scoring
from lexiscope.operators.locate import bounded_broadcast, MAX_BROADCAST_COORDINATES
from lexiscope.session import is_stored
from lexiscope.sinks import score_table, topic

# Processing-time intervals: scoring jobs every 5 s, the location job every 3 s.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
LOCATE_TRIGGER = {"processingTime": "3 seconds"}


@dataclass
class Outputs:
    """Folders one run of a streaming job writes to, and its state layout.

    ``state_partitions`` is the number of state-store partitions a new
    checkpoint gets (the session's ``spark.sql.shuffle.partitions`` when
    None); a checkpoint keeps the number it started with.
    """

    checkpoint: str
    output: str
    rejects: str
    state_partitions: int | None = None


def outputs_under(work: str, state_partitions: int | None = None) -> Outputs:
    """The standard folders of a job run under ``work``."""
    return Outputs(f"{work}/checkpoint", f"{work}/output", f"{work}/rejects", state_partitions)


# ---------------------------------------------------------------- transforms


def decoded_pages(stream: DataFrame) -> DataFrame:
    """offset, timestamp, link, query, body of messages that decode; others are dropped."""
    classified = messages.classify_page_messages(stream)
    return classified.where(F.col("page.decoded")).select("offset", "timestamp", "page.link", "page.query", "page.body")


def page_stream_rejects(stream: DataFrame, null_query_needs_body: bool = False, needs_link: bool = False) -> DataFrame:
    """offset, value, reason of messages a scoring job cannot use.

    Undecodable values are rejected, and so are pages without a phrase
    (only those with a body when ``null_query_needs_body``, since a missing
    body adds nothing to a country total anyway) and, with ``needs_link``,
    pages without a link.
    """
    classified = messages.classify_page_messages(stream)
    no_query = F.col("page.query").isNull()
    if null_query_needs_body:
        no_query = no_query & F.col("page.body").isNotNull()
    undecodable = ~F.col("page.decoded")
    no_link = F.col("page.link").isNull() & F.lit(needs_link)
    rejected = classified.where(undecodable | no_query | no_link)
    reason = F.when(undecodable, F.lit("undecodable")).when(no_query, F.lit("no query")).otherwise(F.lit("no link"))
    return rejected.select("offset", "value", reason.alias("reason"))


def phrase_totals(stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    """query, score: running total per phrase, zero-score pages included."""
    pages = decoded_pages(stream).where(F.col("query").isNotNull())
    scored = scoring.partial_scores(scoring.with_words(pages), lexicon, "query")
    return scored.groupBy("query").agg(F.sum("score").cast("bigint").alias("score"))


def utc_day(time: Column) -> Column:
    """The calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def country_totals(stream: DataFrame, lexicon: DataFrame, phrase: str = TRAVEL_PHRASE, daily: bool = False) -> DataFrame:
    """country, score: running hit count per country; only hits enter. With ``daily``, one for each day and country.

    Each hit is one row, so a country reaches the state store in a batch only
    when its count changed; pages without hits add no row at all. Partial
    aggregation folds a task's hits per country before the shuffle.
    """
    pages = decoded_pages(stream).where(F.col("query").isNotNull())
    with_country = scoring.with_words(pages).withColumn("country", country_of(F.col("query"), phrase))
    keys = ["day", "country"] if daily else ["country"]
    hits = scoring.hit_words(with_country.withColumn("day", utc_day(F.col("timestamp"))), lexicon, *keys)
    return hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("score"))


def _newest_page_score(page: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Replace a page's score if a newer message came; yields by how much its phrase's total changes."""
    *newest, before = state.get if state.exists else (None, None, None, 0)
    newest, score = tuple(newest), before
    for frame in frames:
        for *order, hits in zip(*(frame[c].tolist() for c in ("sent", "offset", "partition", "score")), strict=True):
            if newest[0] is None or tuple(order) > newest:
                newest, score = tuple(order), hits
            elif tuple(order) == newest:  # a long word list gives one row for each word of a message
                score += hits
    state.update((*newest, score))
    if score != before:
        yield pd.DataFrame({"query": [page[1]], "change": [score - before]})


def page_score_changes(stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    """query, change: what newer copies of pages add to their phrase's hits, or take from them.

    A page is a pair of link and phrase. The state holds its newest message's place in
    time and its hits, never its text.
    """
    pages = messages.classify_page_messages(stream).where(F.col("page.decoded"))
    usable = pages.where(F.col("page.link").isNotNull() & F.col("page.query").isNotNull())
    placed = usable.select("page.link", "page.query", "page.body", F.unix_micros("timestamp").alias("sent"), "offset", F.col("partition").cast("bigint"))
    scored = scoring.partial_scores(scoring.with_words(placed), lexicon, "link", "query", "sent", "offset", "partition")
    return scored.groupBy("link", "query").applyInPandasWithState(
        _newest_page_score,
        "query string, change bigint",
        "sent bigint, offset bigint, partition bigint, score bigint",
        "update",
        "NoTimeout",
    )


# ---------------------------------------------------------------- running


def _start(
    df: DataFrame,
    mode: str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    state_partitions: int | None = None,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if state_partitions is None:
        return writer.start()
    # the query clones the session when it starts, so the setting is only
    # needed around start() and the caller's session is left as it was
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _start_rejects(rejects: DataFrame, folder: str, checkpoint: str, trigger: dict | None):
    """Append rejects to a Parquet folder; the file sink's log makes it exactly-once."""
    return (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _batches_to(folder: str, encode: Callable[[DataFrame], DataFrame] | None = None):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        out = encode(batch) if encode else batch
        topic.write_batch(out, folder, batch_id)

    return on_batch


def run_until_drained(queries) -> None:
    """Wait for every query of a job (used with an ``availableNow`` trigger)."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- jobs


def running_query_scores(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None):
    """All-time total per phrase; every batch writes every known phrase."""
    totals = phrase_totals(stream, lexicon)
    return [
        _start(totals, "complete", _batches_to(out.output), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(page_stream_rejects(stream), out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def query_score_changelog(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None):
    """Running total per phrase; each batch writes the phrases it touched."""
    totals = phrase_totals(stream, lexicon)
    return [
        _start(totals, "update", _batches_to(out.output), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(page_stream_rejects(stream), out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def running_country_scores(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None):
    """Running hit count per country; each batch writes changed countries."""
    totals = country_totals(stream, lexicon)
    rejects = page_stream_rejects(stream, null_query_needs_body=True)
    return [
        _start(totals, "update", _batches_to(out.output), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def country_trend_job(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None):
    """Running hit count per day and country; each batch writes those it changed.

    A page counts on the day of its message, however late that arrives, so all days
    stay open: the state holds one number for each day and country.
    """
    totals = country_totals(stream, lexicon, daily=True)
    rejects = page_stream_rejects(stream, null_query_needs_body=True)
    return [
        _start(totals, "update", _batches_to(out.output), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def country_stream_job(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None, publish: Callable[[DataFrame, int], None] | None = None):
    """Changed country totals published as keyed decimal-text messages.

    ``publish(messages, batch_id)`` sends a batch to the score topic; by
    default each batch lands in ``out.output/batch=<id>``.
    """
    totals = country_totals(stream, lexicon)
    rejects = page_stream_rejects(stream, null_query_needs_body=True)
    send = publish or (lambda m, b: topic.write_batch(m, out.output, b))
    return [
        _start(totals, "update", lambda b, i: send(messages.score_messages_text(b, "country"), i), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def recrawl_stream_job(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None, publish: Callable[[DataFrame, int], None] | None = None):
    """Changed country totals published as keyed messages, each page counted by its newest message only.

    A country that loses its last hit gets a null value, which removes it from the
    compacted topic. Each batch stores the totals of all countries, from which the next
    one goes on; a replayed batch starts from the same totals again.
    """
    spark = stream.sparkSession
    totals = f"{out.checkpoint}/country-totals"
    send = publish or (lambda m, b: topic.write_batch(m, out.output, b))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes = scoring.with_country(batch).select("country", F.col("change").alias("score"), F.col("change"))
        if batch_id:
            before = spark.read.schema("country STRING, score BIGINT").parquet(f"{totals}/batch={batch_id - 1}")
            changes = changes.union(before.select("country", "score", F.lit(0).cast("bigint")))
        summed = changes.groupBy("country").agg(F.sum("score").alias("score"), F.sum("change").alias("change"))
        topic.write_batch(summed, totals, batch_id)
        changed = spark.read.schema("country STRING, score BIGINT, change BIGINT").parquet(f"{totals}/batch={batch_id}").where("change != 0")
        send(messages.score_messages_text(changed.withColumn("score", F.expr("nullif(score, 0)")), "country"), batch_id)

    rejects = page_stream_rejects(stream, null_query_needs_body=True, needs_link=True)
    return [
        _start(page_score_changes(stream, lexicon), "update", on_batch, f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def backfill_stream_job(
    stream: DataFrame, pages: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None, publish: Callable[[DataFrame, int], None] | None = None
):
    """Country totals that start from stored ``pages`` and go on with the page topic.

    The stored pages are counted and published (as batch -1) before the stream starts,
    and again only if it stopped before its first batch was done; from then on their
    totals stay as they are. Each batch publishes the sums of both for changed countries.
    """
    start = f"{out.checkpoint}/stored-pages"
    send = publish or (lambda m, b: topic.write_batch(m, out.output, b))
    fresh = not is_stored(stream.sparkSession, f"{out.checkpoint}/totals/commits/0")
    if fresh:
        scoring.country_scores(pages, lexicon).write.mode("overwrite").parquet(start)
    stored = stream.sparkSession.read.schema("country STRING, score BIGINT").parquet(start)
    if fresh:
        send(messages.score_messages_text(stored, "country"), -1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        both = batch.join(stored.withColumnRenamed("score", "stored"), "country", "left")
        summed = both.select("country", (F.col("score") + F.coalesce("stored", F.lit(0))).alias("score"))
        send(messages.score_messages_text(summed, "country"), batch_id)

    rejects = page_stream_rejects(stream, null_query_needs_body=True)
    return [
        _start(country_totals(stream, lexicon), "update", on_batch, f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def changelog_stream_job(stream: DataFrame, lexicon: DataFrame, out: Outputs, trigger: dict | None = None, publish: Callable[[DataFrame, int], None] | None = None):
    """Touched phrase totals published as keyed 4-byte integer messages."""
    totals = phrase_totals(stream, lexicon)
    send = publish or (lambda m, b: topic.write_batch(m, out.output, b))
    return [
        _start(totals, "update", lambda b, i: send(messages.score_messages_int(b, "query"), i), f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(page_stream_rejects(stream), out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def snapshot_stream_job(stream: DataFrame, lexicon: DataFrame, table: str, out: Outputs, trigger: dict | None = None):
    """Every phrase's total upserted into the score table in the folder ``table`` at each batch.

    A batch appends the cells that differ from the table's, whoever wrote those; a
    replayed batch replaces its own.
    """
    writer = hashlib.sha256(out.checkpoint.encode()).hexdigest()[:16]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        score_table.upsert(cells.cells_from_totals(batch), table, f"{writer}-{batch_id}")

    totals = phrase_totals(stream, lexicon)
    return [
        _start(totals, "complete", on_batch, f"{out.checkpoint}/totals", trigger, out.state_partitions),
        _start_rejects(page_stream_rejects(stream), out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def locate_stream_job(
    stream: DataFrame, coordinates: DataFrame, out: Outputs, trigger: dict | None = None, sink: str = "parquet"
):
    """Decoded score messages joined to coordinates, one output per micro-batch.

    Each row keeps its message's offset, by which readers find a country's latest score.
    ``sink="console"`` prints each batch; otherwise rows append to Parquet
    in ``out.output`` through the exactly-once file sink.
    """
    decoded = messages.decoded_score_messages(stream.where(F.col("key").isNotNull()))
    coords = bounded_broadcast(coordinates.where(F.col("country").isNotNull()), MAX_BROADCAST_COORDINATES)
    located = decoded.join(coords, "country", "inner").select("offset", "country", "score", "longitude", "latitude")
    writer = located.writeStream.outputMode("append").option("checkpointLocation", f"{out.checkpoint}/located")
    if sink == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format("parquet").option("path", out.output)
    return [writer.trigger(**(trigger or LOCATE_TRIGGER)).start()]


def land_page_stream(stream: DataFrame, out: Outputs, trigger: dict | None = None):
    """Land decodable messages as stored pages and the rest as rejects.

    Pages append to ``out.output`` and rejects (offset, raw value) to
    ``out.rejects`` through the file sink, whose commit log makes a restart
    neither lose nor repeat a message.
    """
    classified = messages.classify_page_messages(stream)
    pages = classified.where(F.col("page.decoded")).select("page.link", "page.query", "page.body")
    rejects = classified.where(~F.col("page.decoded")).select("offset", "value")
    return [
        _start_rejects(pages, out.output, f"{out.checkpoint}/pages", trigger),
        _start_rejects(rejects, out.rejects, f"{out.checkpoint}/rejects", trigger),
    ]


def country_map_stream(stream: DataFrame, lexicon: DataFrame, coordinates: DataFrame, out: Outputs, trigger: dict | None = None):
    """Changed country totals joined to their coordinates at each batch."""
    totals = country_totals(stream, lexicon)
    coords = bounded_broadcast(coordinates.where(F.col("country").isNotNull()), MAX_BROADCAST_COORDINATES)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        located = batch.join(coords, "country", "inner").select("country", "score", "longitude", "latitude")
        topic.write_batch(located, out.output, batch_id)

    return [_start(totals, "update", on_batch, f"{out.checkpoint}/totals", trigger, out.state_partitions)]


# ---------------------------------------------------------------- readers


def latest_rows(spark: SparkSession, folder: str, schema: str, key: str | list[str]) -> DataFrame:
    """The latest row per key over the batch folders a job wrote."""
    return topic.latest_per_key(topic.read_batches(spark, folder, schema), key)


def rows_of_latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """All rows with their key's highest ``order`` (a key may have several), without that column."""
    last = rows.groupBy(key).agg(F.max(order).alias(order))
    return rows.join(last, [key, order], "inner").drop(order)


def latest_batch_rows(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """All rows of each key's latest batch."""
    return rows_of_latest(topic.read_batches(spark, folder, schema), key, "batch")
