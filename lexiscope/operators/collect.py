"""Page collection as table jobs: phrases to requests, result links and pages.

A search engine answers a request URL with a result page; its redirect links
are downloaded and stored as (link, query, body). Recorded responses and the
download log stand in for the network, so the whole collection is a chain
of joins and per-row expressions; live downloads use ``fetch_pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.text import form_encode_lower, join_lines

SEARCH_BASE = "http://search.example/search?q="

# A result anchor's target: group 1, greedy up to the last '&sa='.
REDIRECT = r"^/url\?q=(.*)&sa="
BLOCKED = "google"
# A usable target starts with a web scheme and holds no white space.
WEB_SCHEME = r"^https?://"
WHITE_SPACE = r"\s"

# Comments and scripts (unclosed ones run to the end); a script tag that never ends stays, as group 1.
HIDDEN_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|script\b[^>]*+>.*?(?:</script\s*+>|\z))|(<script\b(?:(?!<!--)[^>])*+)"
# An attribute with its value, if any; a quoted value may hold any other character.
QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
ATTRIBUTE = rf"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:{QUOTED}|[^\s>"'][^\s>]*+))?+"""
# All patterns are possessive: they neither go back over a tag nor nest with its attributes, however
# many it has. A tag that the page breaks off runs to the end, so no later part is read twice.
START_TAG = rf"(?i)<[a-z][^\s/>]*+(?:{ATTRIBUTE})*+[\s/]*+(?:>|\z)"
TO_BODY = rf"(?is)^.*?<body(?=[\s/>])(?:{ATTRIBUTE})*+[\s/]*+(?:>|\z)"
# A tag's first quoted href, after all attributes that are none.
HREF = r"[\s/]*+href\s*+=\s*+"
HREF_ATTRIBUTE = rf"(?i)^<[a-z][^\s/>]*+(?:(?!{HREF}{QUOTED}){ATTRIBUTE})*+{HREF}({QUOTED})"

# Entities decoded in attribute values; '&amp;' last.
HREF_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def is_success(status: Column, error: Column | None = None) -> Column:
    ok = status.between(200, 299)
    if error is not None:
        ok = ok & error.isNull()
    return F.coalesce(ok, F.lit(False))


def search_requests(lines: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """line_no, query, request_url for every phrase line, blank lines included."""
    return lines.select(
        "line_no",
        F.col("line").alias("query"),
        F.concat(F.lit(base), form_encode_lower(F.col("line"))).alias("request_url"),
    )


def _latest_rows(log: DataFrame, key: str, row_id: str) -> DataFrame:
    """The row of each key with the latest fetched_at, ties to the larger id.

    The ids, which are unique, are chosen from narrow columns, so texts are neither
    sorted nor aggregated. The result is not partitioned by the key, which lets
    adaptive execution split a frequent key when the rows are joined on it.
    """
    ids = log.groupBy(key).agg(F.max(F.struct("fetched_at", row_id)).alias("last")).select(f"last.{row_id}")
    return log.join(ids, row_id, "left_semi")


def latest_responses(result_pages: DataFrame) -> DataFrame:
    """The response of each request URL: latest fetched_at, ties larger id."""
    latest = _latest_rows(result_pages, "request_url", "request_id")
    return latest.select("request_url", "request_id", "query", "status", "html")


def _decode_href(value: Column) -> Column:
    for entity, char in HREF_ENTITIES:
        value = F.replace(value, F.lit(entity), F.lit(char))
    return value


def page_hrefs(html: Column, needs_body: bool = True) -> Column:
    """href values of body elements outside comments and scripts, in order.

    A page without a body tag has none, or is all body unless ``needs_body``.
    """

    def quoted_hrefs(visible: Column) -> Column:
        before = F.length(F.regexp_extract(visible, TO_BODY, 0))
        body = F.when(before > 0, visible.substr(before + 1, F.length(visible))).otherwise(F.lit("") if needs_body else visible)
        tags = F.filter(F.regexp_extract_all(body, F.lit(START_TAG), 0), lambda tag: tag.endswith(">"))
        return F.filter(F.transform(tags, lambda tag: F.regexp_extract(tag, HREF_ATTRIBUTE, 1)), lambda q: q != "")

    # the lambda binds the visible page, so that hidden markup is removed once
    quoted = F.get(F.transform(F.array(F.regexp_replace(html, HIDDEN_MARKUP, "$1")), quoted_hrefs), F.lit(0))
    return F.transform(quoted, lambda q: _decode_href(q.substr(F.lit(2), F.length(q) - 2)))


def _target(href: Column) -> Column:
    return F.regexp_extract(href, REDIRECT, 1)


def _matches(href: Column) -> Column:
    return href.rlike(REDIRECT)


def _blocked(target: Column) -> Column:
    return target.contains(BLOCKED)


def _well_formed(target: Column) -> Column:
    return target.rlike(WEB_SCHEME) & ~target.rlike(WHITE_SPACE)


def kept_links(hrefs: Column) -> Column:
    """Redirect targets that are neither blocked nor malformed, in order."""
    targets = F.transform(F.filter(hrefs, _matches), _target)
    return F.filter(targets, lambda t: ~_blocked(t) & _well_formed(t))


def followed_links(html: Column) -> Column:
    """The distinct web addresses that a page links to: no white space, not blocked."""
    return F.array_distinct(F.filter(page_hrefs(html, needs_body=False), lambda h: ~_blocked(h) & _well_formed(h)))


def failure_reason() -> Column:
    """Why a link has no page, from the error, status and ok columns of its download."""
    return F.coalesce(
        F.col("error"),
        F.concat(F.lit("HTTP "), F.col("status").cast("string")),
        F.when(F.col("ok").isNull(), F.lit("not downloaded")),
    )


def result_page_hrefs(result_pages: DataFrame) -> DataFrame:
    """request_id, position, href for every href of every stored result page."""
    pages = result_pages.where(F.col("html").isNotNull())
    hrefs = pages.select("request_id", F.posexplode_outer(page_hrefs(F.col("html"))).alias("pos", "href"))
    return hrefs.where(F.col("pos").isNotNull()).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "href"
    )


def result_links(result_pages: DataFrame) -> DataFrame:
    """request_id, query, position, link: kept targets ranked within a page."""
    pages = result_pages.where(F.col("html").isNotNull())
    links = pages.select("request_id", "query", F.posexplode_outer(kept_links(page_hrefs(F.col("html")))).alias("pos", "link"))
    return links.where(F.col("pos").isNotNull()).select("request_id", "query", (F.col("pos") + 1).cast("int").alias("position"), "link")


def result_link_rejects(result_pages: DataFrame) -> DataFrame:
    """request_id, position, target: malformed, non-blocked redirect targets.

    The position counts among all of the page's hrefs, so the report points
    at the anchor in the page.
    """
    hrefs = result_page_hrefs(result_pages).where(_matches(F.col("href")))
    targets = hrefs.select("request_id", "position", _target(F.col("href")).alias("target"))
    return targets.where(~_blocked(F.col("target")) & ~_well_formed(F.col("target")))


def answered_requests(lines: DataFrame, result_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Each phrase line with its response (nulls when never searched).

    Many lines may share one URL (a popular phrase), but each URL has one
    response row, so the join is many-to-one; adaptive execution splits a
    skewed URL's partition. Only whether there was a page is kept of its HTML.
    """
    requests = search_requests(lines, base)
    responses = latest_responses(result_pages).select("request_url", "status", F.col("html").isNotNull().alias("has_html"))
    return requests.join(responses, "request_url", "left")


def responses_of(downloads: DataFrame) -> DataFrame:
    """A download log of request URLs in the form of stored result pages."""
    return downloads.select(
        F.col("fetch_id").alias("request_id"),
        F.lit(None).cast("string").alias("query"),
        F.col("link").alias("request_url"),
        "status",
        "fetched_at",
        F.array_join("body_lines", "\n").alias("html"),
    )


def search_failures(lines: DataFrame, result_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """line_no, query, request_url, status of lines whose search failed."""
    answered = answered_requests(lines, result_pages, base)
    failed = ~is_success(F.col("status")) | ~F.coalesce("has_html", F.lit(False))
    return answered.where(failed).select("line_no", "query", "request_url", "status")


def _links_per_url(result_pages: DataFrame) -> DataFrame:
    """request_url -> kept links of its successful response, extracted once."""
    responses = latest_responses(result_pages)
    ok = responses.where(is_success(F.col("status")) & F.col("html").isNotNull())
    return ok.select("request_url", kept_links(page_hrefs(F.col("html"))).alias("links"))


def query_links(lines: DataFrame, result_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """line_no, position, query, link: every line paired with its kept links."""
    requests = search_requests(lines, base)
    links = requests.join(_links_per_url(result_pages), "request_url", "inner")
    exploded = links.select("line_no", "query", F.posexplode_outer("links").alias("pos", "link"))
    # posexplode_outer keeps the link extraction from being evaluated twice
    # (see scoring.explode_items); empty lists give a null row, dropped here
    return exploded.where(F.col("pos").isNotNull()).select("line_no", (F.col("pos") + 1).cast("int").alias("position"), "query", "link")


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """The download log with a success flag: null error and status 200-299."""
    return fetches.withColumn("ok", is_success(F.col("status"), F.col("error")))


def fetched_pages(fetches: DataFrame) -> DataFrame:
    """fetch_id, link, body of successful downloads, lines joined as stored."""
    ok = fetch_outcomes(fetches).where(F.col("ok"))
    return ok.select("fetch_id", "link", join_lines(F.col("body_lines")).alias("body"))


def fetch_rejects(fetches: DataFrame) -> DataFrame:
    """fetch_id, link, status, reason of failed downloads."""
    failed = fetch_outcomes(fetches).where(~F.col("ok"))
    reason = F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    return failed.select("fetch_id", "link", "status", reason.alias("reason"))


def latest_fetches(fetches: DataFrame, with_body: bool = True) -> DataFrame:
    """The latest download of each link (latest fetched_at, ties larger id)."""
    cols = ["fetch_id", "status", "error"] + (["body_lines"] if with_body else [])
    out = _latest_rows(fetches, "link", "fetch_id").select("link", *cols)
    return out.withColumn("ok", is_success(F.col("status"), F.col("error")))


def crawl_coverage(lines: DataFrame, result_pages: DataFrame, fetches: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """line_no, query, links, pages, failures per phrase line.

    A link without any download counts as failed; a failed search gives 0s.
    Only the success flag of each link travels through the join, never bodies.
    """
    links = query_links(lines, result_pages, base)
    status = latest_fetches(fetches, with_body=False).select("link", "ok")
    outcomes = links.join(status, "link", "left").groupBy("line_no").agg(
        F.count(F.lit(1)).alias("links"), F.sum(F.col("ok").cast("int")).alias("pages")
    )
    requests = search_requests(lines, base).select("line_no", "query")
    joined = requests.join(outcomes, "line_no", "left")
    links_n = F.coalesce(F.col("links"), F.lit(0)).cast("bigint")
    pages_n = F.coalesce(F.col("pages"), F.lit(0)).cast("bigint")
    return joined.select("line_no", "query", links_n.alias("links"), pages_n.alias("pages"), (links_n - pages_n).alias("failures"))


def collected_pages(
    lines: DataFrame, result_pages: DataFrame, fetches: DataFrame, base: str = SEARCH_BASE, links: DataFrame | None = None
) -> DataFrame:
    """link, query, body: one stored page per line and successfully fetched link.

    ``links`` may hold an already stored ``query_links`` result.
    """
    links = query_links(lines, result_pages, base) if links is None else links
    downloads = latest_fetches(fetches).where(F.col("ok")).select(
        "link", join_lines(F.col("body_lines")).alias("body")
    )
    return links.join(downloads, "link", "inner").select("link", "query", "body")


def download_rejects(
    lines: DataFrame, result_pages: DataFrame, fetches: DataFrame, base: str = SEARCH_BASE, links: DataFrame | None = None
) -> DataFrame:
    """line_no, query, link, reason of result links whose download failed."""
    links = query_links(lines, result_pages, base) if links is None else links
    status = latest_fetches(fetches, with_body=False)
    joined = links.join(status, "link", "left").where(~F.coalesce(F.col("ok"), F.lit(False)))
    return joined.select("line_no", "query", "link", failure_reason().alias("reason"))
