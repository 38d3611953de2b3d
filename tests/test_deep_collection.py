"""Following links, finding lost countries and withdrawing pages, over small tables that the tests write."""

import datetime as dt

from lexiscope.operators.collect import SEARCH_BASE
from lexiscope.operators.coverage import lost_countries
from lexiscope.plans import collect

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PAGES = "link string, query string, body string"


def anchors(*links):
    return "".join(f'<a href="{link}">x</a>' for link in links)


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def write_fetches(spark, root, found):
    """``found`` lists (link, status, body lines), the earliest first."""
    rows = [(i, link, status, None, lines, DAY + dt.timedelta(i)) for i, (link, status, lines) in enumerate(found)]
    write(spark, root, "web_fetches", rows, "fetch_id bigint, link string, status int, error string, body_lines array<string>, fetched_at timestamp")


def test_links_are_followed_until_no_page_is_new(spark, scratch):
    site = "https://a.example/"
    write(spark, scratch, "search_phrases", [(1, "travel in A"), (2, "travel in B"), (3, "travel in A")], "line_no bigint, line string")
    results = [("a", [f"{site}0", f"{site}gone"]), ("b", [f"{site}2"])]
    html = [f"<body>{anchors(*(f'/url?q={link}&sa=1' for link in links))}" for _, links in results]
    rows = [(i, None, f"{SEARCH_BASE}travel+in+{q}", 200, DAY, h) for i, ((q, _), h) in enumerate(zip(results, html, strict=True))]
    write(spark, scratch, "result_pages", rows, "request_id bigint, query string, request_url string, status int, fetched_at timestamp, html string")
    follow = {
        "0": anchors(f"{site}1", f"{site}2", "/relative", f"{site}a b", "https://google.example/", f"{site}0"),
        "1": f"<body>{anchors(f'{site}3')}<!-- {anchors(f'{site}5')}",
        "2": f"<head>{anchors(f'{site}5')}</head><body>{anchors(f'{site}1', f'{site}missing')}",
        "3": anchors(f"{site}0", f"{site}3#part"),
        "5": "never reached",
    }
    write_fetches(spark, scratch, [*((site + k, 200, [v[:9], None, v[9:]]) for k, v in follow.items()), (f"{site}gone", 404, ["x"])])
    found = collect.deep_collect_job(spark, scratch, f"{scratch}/out").collect()
    depths = {(r.query[-1], r.link.removeprefix(site)): r.depth for r in found}
    assert depths == {("A", "0"): 0, ("A", "1"): 1, ("A", "2"): 1, ("A", "3"): 2, ("B", "2"): 0, ("B", "1"): 1, ("B", "3"): 2, ("B", "0"): 3}
    assert len(found) == len(depths)
    assert all(r.body == follow[r.link.removeprefix(site)] for r in found)
    rejects = {(r.link.removeprefix(site), r.query[-1], r.reason) for r in spark.read.parquet(f"{scratch}/out/download_rejects").collect()}
    lost = {("missing", q, "not downloaded") for q in "AB"} | {("3#part", q, "not downloaded") for q in "AB"}
    assert rejects == lost | {("gone", "A", "HTTP 404")}


def test_each_country_is_lost_at_its_first_empty_stage(spark):
    def by_query(names, schema="line_no bigint, query string"):
        return spark.createDataFrame([(i, f"travel in {n}") for i, n in enumerate(names)], schema)

    lines = by_query(["map", "map", "sea", "sea", "half", "half", "links", "down", "dull", "off", ""], "line_no bigint, line string")
    pages = [("map", "nice"), ("map", "nice nice"), ("dull", "grey"), ("off", "nice"), ("half", "nice")]
    found = lost_countries(
        lines,
        by_query(["sea", "sea", "half"]),
        by_query(["map", "map", "half", "down", "dull", "off"]),
        spark.createDataFrame([("x", f"travel in {n}", b) for n, b in pages], PAGES),
        spark.createDataFrame([("nice",)], "word string"),
        spark.createDataFrame([("map",), ("half",), ("dull",), ("new",), ("",), (None,)], "country string"),
    )
    assert {r.country: tuple(r)[1:] for r in found.collect()} == {
        "map": (2, 2, 3, None),
        "half": (2, 1, 1, None),
        "sea": (2, 0, 0, "search"),
        "links": (1, 0, 0, "links"),
        "down": (1, 0, 0, "download"),
        "dull": (1, 1, 0, "score"),
        "off": (1, 1, 1, "coordinates"),
        "new": (0, 0, 0, "phrase"),
    }
