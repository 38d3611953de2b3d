"""Collection: request URLs, result links, downloads, pages and coverage."""

import datetime as dt
import os
import time
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from lexiscope.operators import collect
from lexiscope.operators.fetch import fetch_pages
from lexiscope.plans import collect as plans
from lexiscope.sources import tables

T0 = dt.datetime(2026, 3, 1)


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")


def results_df(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, query string, request_url string, status int, fetched_at timestamp, html string")


def fetches_df(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id bigint, link string, fetched_at timestamp, status int, content_type string, error string, body_lines array<string>"
    )


def url(q):
    return f"http://search.example/search?q={q}"


def test_request_urls_form_encode_and_lower_case(spark):
    got = [r.request_url for r in collect.search_requests(lines_df(spark, ["travel in Côte", "Travel in A*b~", "﻿x\r", ""])).collect()]
    assert got == [url("travel+in+c%c3%b4te"), url("travel+in+a*b%7e"), url("%ef%bb%bfx%0d"), url("")]


RESULT_HTML = (
    '<html><head><link href="/url?q=http://head.example/&sa=U"></head><body>'
    '<a href="/url?q=http://a.example/x%3Fy&amp;sa=U&amp;x=1&amp;sa=D">1</a>'
    "<!-- <a href=\"/url?q=http://comment.example/&sa=U\">c</a> -->"
    "<script>var s='<a href=\"/url?q=http://script.example/&sa=U\">';</script>"
    "<A HREF='/url?q=https://b.example/p&amp;sa=U'>2</A>"
    '<a href="/url?q=http://www.google.example/&amp;sa=U">g</a>'
    '<a href="/url?q=ftp://c.example/&amp;sa=U">f</a>'
    '<a href="/url?q=http://d.example/a b&amp;sa=U">s</a>'
    '<a href="/search?q=x">rel</a>'
    '<a href="/url?q=http://a.example/x%3Fy&amp;sa=U&amp;x=1&amp;sa=D">dup</a>'
    "</body></html>"
)


def test_hrefs_links_and_rejects(spark):
    pages = results_df(spark, [(7, "travel in X", url("travel+in+x"), 200, T0, RESULT_HTML)])
    hrefs = [r.href for r in collect.result_page_hrefs(pages).orderBy("position").collect()]
    assert len(hrefs) == 7 and hrefs[0] == "/url?q=http://a.example/x%3Fy&sa=U&x=1&sa=D"
    links = [(r.position, r.link) for r in collect.result_links(pages).orderBy("position").collect()]
    assert links == [(1, "http://a.example/x%3Fy&sa=U&x=1"), (2, "https://b.example/p"), (3, "http://a.example/x%3Fy&sa=U&x=1")]
    rejects = [(r.position, r.target) for r in collect.result_link_rejects(pages).orderBy("position").collect()]
    assert rejects == [(4, "ftp://c.example/"), (5, "http://d.example/a b")]


def test_query_links_failures_pages_and_coverage(spark):
    lines = lines_df(spark, ["travel in X", "travel in Y", "travel in X", "travel in Z"])
    results = results_df(
        spark,
        [
            (1, "travel in X", url("travel+in+x"), 503, T0, None),
            (2, "travel in X", url("travel+in+x"), 200, T0 + dt.timedelta(hours=1), RESULT_HTML),
            (3, "travel in Y", url("travel+in+y"), 500, T0, "<body>err</body>"),
        ],
    )
    fetches = fetches_df(
        spark,
        [
            (1, "http://a.example/x%3Fy&sa=U&x=1", T0, 200, "text/html", None, ["<p>ni", "ce</p>"]),
            (2, "https://b.example/p", T0, 200, "text/html", None, ["x"]),
            (3, "https://b.example/p", T0 + dt.timedelta(hours=1), 404, None, "HTTP 404", None),
        ],
    )
    ql = [(r.line_no, r.position, r.link) for r in collect.query_links(lines, results).orderBy("line_no", "position").collect()]
    assert [x[:2] for x in ql] == [(1, 1), (1, 2), (1, 3), (3, 1), (3, 2), (3, 3)]
    failures = {(r.line_no, r.status) for r in collect.search_failures(lines, results).collect()}
    assert failures == {(2, 500), (4, None)}
    pages = Counter((r.link, r.query, r.body) for r in collect.collected_pages(lines, results, fetches).collect())
    assert pages == Counter({("http://a.example/x%3Fy&sa=U&x=1", "travel in X", "<p>nice</p>"): 4})
    coverage = {r.line_no: (r.links, r.pages, r.failures) for r in collect.crawl_coverage(lines, results, fetches).collect()}
    assert coverage == {1: (3, 2, 1), 2: (0, 0, 0), 3: (3, 2, 1), 4: (0, 0, 0)}


def test_download_log_splits_into_pages_and_rejects(spark):
    fetches = fetches_df(
        spark,
        [
            (1, "l1", T0, 200, "text/html", None, ["a", "b"]),
            (2, "l1", T0, 200, "text/html", None, []),
            (3, "l2", T0, 500, None, "HTTP 500", None),
            (4, "l3", T0, None, None, "connection reset", None),
            (5, "l4", T0, 302, None, None, None),
        ],
    )
    pages = {(r.fetch_id, r.body) for r in collect.fetched_pages(fetches).collect()}
    assert pages == {(1, "ab"), (2, "")}
    rejects = {(r.fetch_id, r.status, r.reason) for r in collect.fetch_rejects(fetches).collect()}
    assert rejects == {(3, 500, "HTTP 500"), (4, None, "connection reset"), (5, 302, "HTTP 302")}


def test_download_rejects_give_reasons(spark):
    lines = lines_df(spark, ["travel in X"])
    results = results_df(spark, [(1, "travel in X", url("travel+in+x"), 200, T0, RESULT_HTML)])
    fetches = fetches_df(
        spark,
        [
            (1, "http://a.example/x%3Fy&sa=U&x=1", T0, 200, "text/html", None, ["ok"]),
            (2, "https://b.example/p", T0, 404, None, None, None),
        ],
    )
    got = sorted((r.link, r.reason) for r in collect.download_rejects(lines, results, fetches).collect())
    assert got == [("https://b.example/p", "HTTP 404")]


def test_collection_writes_any_page_format(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    as_parquet = Counter(tuple(r) for r in plans.collect_job(spark, root, out=f"{scratch}/pq").collect())
    as_topic = Counter(tuple(r) for r in plans.collect_job(spark, root, out=f"{scratch}/topic", fmt="topic").collect())
    as_csv = Counter(tuple(r) for r in plans.collect_job(spark, root, out=f"{scratch}/csv", fmt="csv").collect())
    assert as_parquet == as_topic
    assert sum(as_csv.values()) == sum(as_parquet.values())


def test_hrefs_of_irregular_markup(spark):
    cases = {
        '<body><a title="a > b" href="in-tag">': ["in-tag"],
        '<body><a class="c"href="no-space">': ["no-space"],
        """<body><a title="see href='x' " href="real">""": ["real"],
        '<!-- <body> --><link href="head"><body><a href="body">': ["body"],
        '<body><a title="<b href=\'x\'>">': [],
        '<body><a data-href="x" HREF = \'\'>': [""],
        "<a href='no-body'>": [],
    }
    df = spark.createDataFrame([(h,) for h in cases], "html string")
    assert {r.html: r.h for r in df.select("html", collect.page_hrefs(df.html).alias("h")).collect()} == cases


# Parts of tags, put together at random below.
TAG_NAMES = ["a", "A", "link", "p", "area"]
ATTRIBUTES = [
    "href=", "HREF=", " href = ", "\nhref=", "data-href=", "title=", "class = ", "/href=",
]
VALUES = ["/url?q=", "http://", "https://", "ftp://", "a.example/", "google", "&amp;", "&lt;", "sa=U", "&amp;sa=", "%3F", " ", "\n", ">", "<b>", "href="]
BETWEEN = ["text", "</a>", "<!-- <a href='c'> -->", "<script>'<a href=\"s\">'</script>", "<body>", "<BODY class='x>'>", "<head>", "</head>", " < ", "<br/>"]


def test_tags_of_any_size_give_their_link(spark):
    many = " ".join(f"data-{i}='{i}>'" for i in range(100_000))
    cases = {
        f"<body><a {many} href='/x'>y</a><a href='/z'>": ["/x", "/z"],
        "<body>" + "<a " * 300_000 + "href='/x'": [],
        "<body>" + "<a " * 300_000 + "href='/x'>": ["/x"],
        "<body " * 200_000: [],
        "<script " * 200_000 + "><body><a href='/x'>": [],
        "<body><a =x == href = '/x' href='/y'><a title=''=''href='/z'>": ["/x"],
        "<body>" + "<a b=''=" * 100_000: [],
    }
    started = time.monotonic()
    df = spark.createDataFrame(list(enumerate(cases)), "i int, html string")
    found = {r.i: r.h for r in df.select("i", collect.page_hrefs(F.col("html")).alias("h")).collect()}
    assert found == dict(enumerate(cases.values()))
    assert time.monotonic() - started < 20


def test_random_result_pages_match_a_real_parser(spark):
    import random

    import textref
    rng = random.Random(7)

    def tag():
        quoted = []
        for _ in range(rng.randint(0, 3)):
            mark = rng.choice("'\"")
            quoted.append(rng.choice(ATTRIBUTES) + mark + "".join(rng.choices(VALUES, k=rng.randint(0, 6))) + mark)
        return f"<{rng.choice(TAG_NAMES)} {rng.choice(['', ' '])}" + rng.choice(["", " "]).join(quoted) + ">"

    docs = ["".join(tag() if rng.random() < 0.6 else rng.choice(BETWEEN) for _ in range(rng.randint(0, 20))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(docs)), "i int, html string")
    hrefs = collect.page_hrefs(F.col("html"))
    got = {r.i: (r.h, r.k) for r in df.select("i", hrefs.alias("h"), collect.kept_links(hrefs).alias("k")).collect()}
    assert sum(len(h) for h, _ in got.values()) > 500
    assert [d for i, d in enumerate(docs) if got[i] != (textref.hrefs(d), textref.kept_links(d))] == []


def replayed(answers):
    """A downloader that returns recorded answers: link -> (status, error, body_lines)."""

    def replay(batch):
        rows = [(link, s, None, e, b) for link in batch["link"] for s, e, b in [answers.get(link, (None, "no such host", None))]]
        return pd.DataFrame(rows, columns=["link", "status", "content_type", "error", "body_lines"]).astype({"status": "Int32"})

    return lambda links: fetch_pages(links, transport=replay)


def test_live_collection_gives_the_pages_of_the_recorded_one(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    latest = collect.latest_responses(tables.result_pages(spark, root)).collect()
    answers = {r.request_url: (r.status, None, None if r.html is None else [r.html]) for r in latest}
    for r in collect.latest_fetches(tables.web_fetches(spark, root)).collect():
        answers[r.link] = (r.status, r.error, r.body_lines)
    live = plans.live_collect_job(spark, tables.search_phrases(spark, root), f"{scratch}/live", fetch=replayed(answers))
    recorded = plans.collect_job(spark, root, out=f"{scratch}/recorded")
    assert Counter(map(tuple, live.collect())) == Counter(map(tuple, recorded.collect())) != Counter()


def results_page(*links):
    return (200, None, ["<body>" + "".join(f'<a href="/url?q={link}&amp;sa=U">x</a>' for link in links)])


def test_repeated_collection_adds_what_is_new_and_retries_what_failed(spark, scratch):
    lines, base, store = lines_df(spark, ["a", "a", "b", "c"]), "https://other.example/?q=", f"{scratch}/store"
    web = {
        f"{base}a": results_page("http://x/1", "http://x/1", "http://x/2"),
        f"{base}b": (503, "HTTP 503", None),
        "http://x/1": (200, None, ["one"]),
        "http://x/2": (404, "HTTP 404", None),
        "http://x/3": (200, None, None),
    }

    def run(n):
        pages = plans.repeat_collect_job(spark, lines, store, f"{scratch}/run{n}", replayed(web), base).collect()
        asked = {r.link for r in spark.read.parquet(f"{scratch}/run{n}/downloads").collect()}
        return sorted(map(tuple, pages)), asked

    assert run(1) == ([("http://x/1", "a", "one")], {"http://x/1", "http://x/2"})
    reasons = {r.link: r.reason for r in spark.read.parquet(f"{scratch}/run1/download_rejects").collect()}
    assert reasons == {"http://x/2": "HTTP 404"}
    assert {r.query for r in spark.read.parquet(f"{scratch}/run1/search_rejects").collect()} == {"b", "c"}
    # The web changes: a page is back, a search answers, and a stored page has other text.
    web |= {f"{base}b": results_page("http://x/1", "http://x/3"), "http://x/2": (200, None, ["t", "wo"]), "http://x/1": (200, None, ["new"])}
    pages = [("http://x/1", "a", "one"), ("http://x/1", "b", "new"), ("http://x/2", "a", "two"), ("http://x/3", "b", None)]
    assert run(2) == (pages, {"http://x/1", "http://x/2", "http://x/3"})
    assert run(3) == (pages, set())
