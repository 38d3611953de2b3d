"""Collection jobs: phrase lines to requests, links, downloads and pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.text import join_lines
from lexiscope.operators import collect, messages
from lexiscope.operators.coverage import lost_countries
from lexiscope.operators.fetch import fetch_pages
from lexiscope.schemas import PAGE
from lexiscope.session import is_stored, new_work_dir
from lexiscope.sinks import files, topic
from lexiscope.sources import tables
from lexiscope.sources.coordinates import parse_coordinate_lines


# What downloads a table of links: fetch_pages, or a stand-in that returns the same columns.
Fetch = Callable[[DataFrame], DataFrame]


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """line_no, query, request_url: the search request URL of every phrase line."""
    return collect.search_requests(tables.search_phrases(spark, root))


def result_page_hrefs(spark: SparkSession, root: str) -> DataFrame:
    """request_id, position, href: every link target of each stored result page."""
    return collect.result_page_hrefs(tables.result_pages(spark, root))


def result_links(spark: SparkSession, root: str) -> DataFrame:
    """request_id, query, position, link: kept redirect targets of each result page."""
    return collect.result_links(tables.result_pages(spark, root))


def result_link_rejects(spark: SparkSession, root: str) -> DataFrame:
    """request_id, position, target: malformed redirect targets, reported instead of aborting."""
    return collect.result_link_rejects(tables.result_pages(spark, root))


def query_links(spark: SparkSession, root: str) -> DataFrame:
    """line_no, position, query, link: every phrase line paired with its result links."""
    return collect.query_links(tables.search_phrases(spark, root), tables.result_pages(spark, root))


def search_failures(spark: SparkSession, root: str) -> DataFrame:
    """line_no, query, request_url, status of phrase lines whose search failed."""
    return collect.search_failures(tables.search_phrases(spark, root), tables.result_pages(spark, root))


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """fetch_id, link, body of successful downloads in the download log."""
    return collect.fetched_pages(tables.web_fetches(spark, root))


def fetch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """fetch_id, link, status, reason of failed downloads in the download log."""
    return collect.fetch_rejects(tables.web_fetches(spark, root))


def download_rejects(spark: SparkSession, root: str) -> DataFrame:
    """line_no, query, link, reason for each result link whose download failed."""
    return collect.download_rejects(
        tables.search_phrases(spark, root), tables.result_pages(spark, root), tables.web_fetches(spark, root)
    )


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """line_no, query, links, pages, failures: how much of each phrase line's search was collected."""
    return collect.crawl_coverage(
        tables.search_phrases(spark, root), tables.result_pages(spark, root), tables.web_fetches(spark, root)
    )


def _download(spark: SparkSession, links: DataFrame, folder: str, fetch: Fetch = fetch_pages) -> DataFrame:
    """Download every row's ``link`` once and return the stored download log."""
    logged = fetch(links).withColumn("fetch_id", F.monotonically_increasing_id()).withColumn("fetched_at", F.current_timestamp())
    logged.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def download_job(spark: SparkSession, links: DataFrame, out: str, transport=None) -> DataFrame:
    """Download ``links`` once, store the outcome, then split pages and rejects.

    ``links`` needs a ``link`` column; the transport sees every column.

    Spark may re-run a task or re-plan a query, so downloads (side effects)
    are written to ``out/downloads`` first; ``out/pages`` and ``out/rejects``
    are both derived from that stored table, never from a second download.
    Returns the stored downloads.
    """
    stored = _download(spark, links, f"{out}/downloads", lambda rows: fetch_pages(rows, transport=transport))
    collect.fetched_pages(stored).write.mode("overwrite").parquet(f"{out}/pages")
    collect.fetch_rejects(stored).write.mode("overwrite").parquet(f"{out}/rejects")
    return stored


def collect_job(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Phrase lines to stored pages, with failed searches and downloads reported.

    Writes ``pages`` (Parquet; CSV lines with ``fmt="csv"``; keyless JSON
    messages to a page-topic folder with ``fmt="topic"``), ``search_rejects``
    and ``download_rejects`` under ``out`` and returns the stored pages read
    back.
    """
    out = out or new_work_dir(spark, "collect_job")
    lines = tables.search_phrases(spark, root)
    results = tables.result_pages(spark, root)
    links = _store_links(spark, lines, results, out)
    return _store_pages(spark, lines, results, tables.web_fetches(spark, root), links, out, fmt)


def live_collect_job(
    spark: SparkSession,
    lines: DataFrame,
    out: str | None = None,
    fmt: str = "parquet",
    fetch: Fetch = fetch_pages,
    base: str = collect.SEARCH_BASE,
) -> DataFrame:
    """Search phrase lines on the web, download the results and store their pages.

    ``lines`` (line_no, line) comes from a table, ``phrases.read_phrase_files`` or
    ``phrases.phrase_argument``. Each request and each link is downloaded once,
    whatever number of lines share it, and the answers are stored under ``out``
    (``searches``, ``links``, ``downloads``) before anything is derived from them.
    The pages and rejects are those that ``collect_job`` writes.
    """
    out = out or new_work_dir(spark, "live_collect_job")
    results = _search(spark, lines, out, fetch, base)
    links = _store_links(spark, lines, results, out, base)
    fetches = _download(spark, links.select("link").distinct(), f"{out}/downloads", fetch)
    return _store_pages(spark, lines, results, fetches, links, out, fmt)


def repeat_collect_job(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    out: str | None = None,
    fetch: Fetch = fetch_pages,
    base: str = collect.SEARCH_BASE,
) -> DataFrame:
    """Search phrase lines again and add the pages that the folder ``store`` lacks.

    A page is a pair of link and phrase, stored once however many lines or results
    repeat it. Stored pages are neither downloaded again nor changed; whatever failed
    before is tried again. Failed searches and downloads of this run are reported under
    ``out``. A run that was cut short is made good by the next one. Returns the store.
    """
    out = out or new_work_dir(spark, "repeat_collect_job")
    links = _store_links(spark, lines, _search(spark, lines, out, fetch, base), out, base)
    wanted = links.select("link", "query").distinct()
    if is_stored(spark, store):
        wanted = wanted.join(tables.read_pages_parquet(spark, store), ["link", "query"], "left_anti")
    wanted.write.mode("overwrite").parquet(f"{out}/wanted")
    wanted = spark.read.parquet(f"{out}/wanted")
    fetches = _download(spark, wanted.select("link").distinct(), f"{out}/downloads", fetch)
    collect.fetch_rejects(fetches).write.mode("overwrite").parquet(f"{out}/download_rejects")
    pages = wanted.join(collect.fetched_pages(fetches), "link").select(*PAGE.names)
    files.write_pages_parquet(pages, store)
    return tables.read_pages_parquet(spark, store)


def lost_countries_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """country, lines, pages, score, lost_at: at which stage from phrase to map each country is lost.

    Collects the phrase lines' pages under ``out`` first and reports on what was stored.
    """
    out = out or new_work_dir(spark, "lost_countries_job")
    pages = collect_job(spark, root, out)
    failures, links = spark.read.parquet(f"{out}/search_rejects"), spark.read.parquet(f"{out}/links")
    coordinates = parse_coordinate_lines(tables.coordinate_lines(spark, root))
    return lost_countries(tables.search_phrases(spark, root), failures, links, pages, tables.lexicon(spark, root), coordinates)


def deep_collect_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """link, query, body, depth: search results, and every page that links lead to from them.

    Writes ``pages``, ``search_rejects`` and ``download_rejects`` under ``out``. Each
    downloaded page's links are read once. A round then follows the links of the pages
    that the last one reached, as pairs of link and phrase without bodies, until none is
    new; ``depth`` is the round in which a phrase first reached the page.
    """
    out = out or new_work_dir(spark, "deep_collect_job")
    lines, results = tables.search_phrases(spark, root), tables.result_pages(spark, root)
    first = _store_links(spark, lines, results, out).select("link", "query").distinct()
    fetches = collect.latest_fetches(tables.web_fetches(spark, root))
    downloads = fetches.select("link", "ok", "status", "error", F.when(F.col("ok"), join_lines(F.col("body_lines"))).alias("body"))
    downloads.withColumn("leads_to", collect.followed_links(F.col("body"))).write.mode("overwrite").parquet(f"{out}/downloads")
    downloads = spark.read.parquet(f"{out}/downloads")
    leads = downloads.where("ok").select("link", F.explode("leads_to").alias("next"))

    wanted, depth = first, 0
    while True:
        # downloads that failed are reached as well, so that they are reported, but lead nowhere
        wanted.write.mode("overwrite").parquet(f"{out}/reached/depth={depth}")
        reached = spark.read.schema("link STRING, query STRING, depth INT").parquet(f"{out}/reached")
        newest = reached.where(F.col("depth") == depth)
        if newest.isEmpty():
            break
        followed = newest.join(leads, "link").select(F.col("next").alias("link"), "query").distinct()
        wanted, depth = followed.join(reached, ["link", "query"], "left_anti"), depth + 1

    met = reached.join(downloads.select("link", "ok", "status", "error"), "link", "left").where(~F.coalesce("ok", F.lit(False)))
    met.select("link", "query", "depth", collect.failure_reason().alias("reason")).write.mode("overwrite").parquet(f"{out}/download_rejects")
    pages = reached.join(downloads.where("ok").select("link", "body"), "link")
    pages.select("link", "query", "body", "depth").write.mode("overwrite").parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages")


def _search(spark: SparkSession, lines: DataFrame, out: str, fetch: Fetch, base: str) -> DataFrame:
    """Send each search request of the lines once; returns the stored answers as result pages."""
    requests = collect.search_requests(lines, base).select(F.col("request_url").alias("link")).distinct()
    return collect.responses_of(_download(spark, requests, f"{out}/searches", fetch))


def _store_links(spark: SparkSession, lines: DataFrame, results: DataFrame, out: str, base: str = collect.SEARCH_BASE) -> DataFrame:
    """Report failed searches and store the phrase-to-link pairs, which feed pages and rejects."""
    collect.search_failures(lines, results, base).write.mode("overwrite").parquet(f"{out}/search_rejects")
    collect.query_links(lines, results, base).write.mode("overwrite").parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def _store_pages(
    spark: SparkSession, lines: DataFrame, results: DataFrame, fetches: DataFrame, links: DataFrame, out: str, fmt: str
) -> DataFrame:
    """Report failed downloads, write the pages in the chosen format and read them back."""
    collect.download_rejects(lines, results, fetches, links=links).write.mode("overwrite").parquet(f"{out}/download_rejects")
    pages = collect.collected_pages(lines, results, fetches, links=links)
    if fmt == "csv":
        files.write_pages_csv(pages, f"{out}/pages", mode="overwrite")
        return tables.read_pages_csv(spark, f"{out}/pages")
    if fmt == "topic":
        topic.publish(messages.encode_page_messages(pages), f"{out}/pages", mode="overwrite")
        landed = spark.read.schema("key BINARY, value BINARY").parquet(f"{out}/pages")
        return messages.decoded_page_messages(landed.withColumn("offset", F.lit(None).cast("bigint"))).drop("offset")
    files.write_pages_parquet(pages, f"{out}/pages", mode="overwrite")
    return tables.read_pages_parquet(spark, f"{out}/pages")


# DuckDB statements of the download-log queries.
DOWNLOADED_PAGES_SQL = """select fetch_id, link, array_to_string(body_lines, '') as body from web_fetches
where error is null and status between 200 and 299"""
FAILED_DOWNLOADS_SQL = """select fetch_id, link, status, coalesce(error, 'HTTP ' || status::VARCHAR) as reason from web_fetches
where not coalesce(error is null and status between 200 and 299, false)"""
