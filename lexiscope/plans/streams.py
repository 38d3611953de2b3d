"""Streaming jobs run over a folder of landed topic tables until drained.

Each job streams ``page_messages.parquet`` (or ``score_messages.parquet``)
from ``root`` with an ``availableNow`` trigger, writes under a fresh folder
in the session's checkpoint directory, and returns its final result read
back from what the sinks committed: the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.plans.cells import batch_score_job
from lexiscope.plans.collect import collect_job
from lexiscope.session import TASKS_PER_CORE, is_stored, new_work_dir
from lexiscope.sinks import score_table
from lexiscope.sinks.topic import folder_publisher
from lexiscope.sources import tables
from lexiscope.sources.coordinates import parse_coordinate_lines
from lexiscope.streaming import jobs
from lexiscope.streaming.sources import read_topic_stream

DRAIN = {"availableNow": True}
LOCATED_DDL = "country STRING, score BIGINT, longitude DOUBLE, latitude DOUBLE"


def _landed(root: str, table: str) -> str:
    """A pattern that matches a landed table, be it one file or a folder of files."""
    return f"{root}/{table}.parque[t]"


def _page_stream(spark: SparkSession, root: str) -> DataFrame:
    cores = spark.sparkContext.defaultParallelism
    return read_topic_stream(spark, _landed(root, "page_messages"), partitions=cores * TASKS_PER_CORE)


def _score_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_stream(spark, _landed(root, "score_messages"))


def _state_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _run(spark: SparkSession, name: str, start) -> jobs.Outputs:
    out = jobs.outputs_under(new_work_dir(spark, name), _state_partitions(spark))
    jobs.run_until_drained(start(out))
    return out


def running_query_scores(spark: SparkSession, root: str) -> DataFrame:
    """Phrase totals of the drained page stream, every known phrase each batch."""
    out = _run(spark, "running_query_scores", lambda o: jobs.running_query_scores(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "query STRING, score BIGINT", "query")


def query_score_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Phrase totals of the drained page stream, touched phrases each batch."""
    out = _run(spark, "query_score_changelog", lambda o: jobs.query_score_changelog(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "query STRING, score BIGINT", "query")


def running_country_scores(spark: SparkSession, root: str) -> DataFrame:
    """Country hit counts of the drained page stream, changed countries each batch."""
    out = _run(spark, "running_country_scores", lambda o: jobs.running_country_scores(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "country STRING, score BIGINT", "country")


def country_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Changed country totals as keyed decimal-text messages; the compacted topic."""
    out = _run(spark, "country_stream_job", lambda o: jobs.country_stream_job(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key")


def recrawl_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """country, score of the drained page stream, each page counted by its newest message only."""
    out = _run(spark, "recrawl_stream_job", lambda o: jobs.recrawl_stream_job(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    latest = jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key").where("value is not null")
    return latest.select(F.col("key").cast("string").alias("country"), F.col("value").cast("string").cast("bigint").alias("score"))


def backfill_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Country totals of the stored pages and the drained page stream together; the compacted topic."""
    out = _run(spark, "backfill_stream_job", lambda o: jobs.backfill_stream_job(
        _page_stream(spark, root), tables.crawled_pages(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key")


def country_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """day, country, score: lexicon hits per country and UTC day of the drained page stream."""
    out = _run(spark, "country_trend_job", lambda o: jobs.country_trend_job(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "day DATE, country STRING, score BIGINT", ["day", "country"])


def phrase_to_map_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """From phrase lines to the map: collect pages, publish them, score countries and locate them.

    Each stage reads what the one before published: pages, then country totals. A run
    that was stopped goes on if it is started again with the same ``work`` folder:
    streams resume from their checkpoints, and pages are collected again only while no
    stream has read them. Rejects of every stage lie in that folder too. Returns
    country, score, longitude, latitude as they stand once all is drained.
    """
    work = work or new_work_dir(spark, "phrase_to_map_job")
    scored = jobs.outputs_under(f"{work}/scored", _state_partitions(spark))
    located = jobs.outputs_under(f"{work}/located")
    if not is_stored(spark, scored.checkpoint):
        collect_job(spark, root, out=f"{work}/collected", fmt="topic")
    pages = read_topic_stream(spark, f"{work}/collected/pages", partitions=_state_partitions(spark) * TASKS_PER_CORE)
    publish = folder_publisher(f"{work}/country-scores")
    jobs.run_until_drained(jobs.country_stream_job(pages, tables.lexicon(spark, root), scored, DRAIN, publish=publish))
    coords = parse_coordinate_lines(tables.coordinate_lines(spark, root))
    jobs.run_until_drained(jobs.locate_stream_job(read_topic_stream(spark, f"{work}/country-scores"), coords, located, DRAIN))
    rows = spark.read.schema(f"offset BIGINT, {LOCATED_DDL}").parquet(located.output)
    return jobs.rows_of_latest(rows, "country", "offset")


def changelog_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Touched phrase totals as keyed 4-byte messages; the compacted topic."""
    out = _run(spark, "changelog_stream_job", lambda o: jobs.changelog_stream_job(
        _page_stream(spark, root), tables.lexicon(spark, root), o, DRAIN))
    return jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key")


def snapshot_stream_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The keyed score table after upserting every phrase total at each batch.

    ``table`` may be a folder that other jobs write to as well; a new one starts as the
    stored cells.
    """
    work = new_work_dir(spark, "snapshot_stream_job")
    table = table or f"{work}/table"
    score_table.create(tables.score_cells(spark, root), table)
    out = jobs.outputs_under(work, _state_partitions(spark))
    jobs.run_until_drained(jobs.snapshot_stream_job(_page_stream(spark, root), tables.lexicon(spark, root), table, out, DRAIN))
    return score_table.read_current(spark, table)


def shared_score_table_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One score table fed by stored pages, then by the page topic, then by the topic again from its start.

    Each phrase has the total that was written last, be it smaller than an earlier one,
    and scoring a topic again adds nothing. Earlier versions stay readable in ``table``.
    """
    table = table or f"{new_work_dir(spark, 'shared_score_table_job')}/table"
    batch_score_job(spark, root, table)
    snapshot_stream_job(spark, root, table)
    return snapshot_stream_job(spark, root, table)


def locate_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded score messages joined to coordinates, one output per micro-batch."""
    coords = parse_coordinate_lines(tables.coordinate_lines(spark, root))
    out = _run(spark, "locate_stream_job", lambda o: jobs.locate_stream_job(_score_stream(spark, root), coords, o, DRAIN))
    return spark.read.schema(LOCATED_DDL).parquet(out.output)


def land_page_stream(spark: SparkSession, root: str) -> DataFrame:
    """Page messages landed as a stored page table; rejects kept apart."""
    out = _run(spark, "land_page_stream", lambda o: jobs.land_page_stream(_page_stream(spark, root), o, DRAIN))
    return tables.read_pages_parquet(spark, out.output)


def country_map_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running country hit counts joined to their coordinates, latest per country."""
    coords = parse_coordinate_lines(tables.coordinate_lines(spark, root))
    out = _run(spark, "country_map_stream", lambda o: jobs.country_map_stream(
        _page_stream(spark, root), tables.lexicon(spark, root), coords, o, DRAIN))
    return jobs.latest_batch_rows(spark, out.output, LOCATED_DDL, "country")
