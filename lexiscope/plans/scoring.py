"""Batch scoring jobs over stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.html import body_part, head_part, visible_text, without_hidden
from lexiscope.functions.html import page_words_sql as _words_sql
from lexiscope.functions.text import flatten_lines
from lexiscope.operators import scoring
from lexiscope.session import spread
from lexiscope.sources import tables
from lexiscope.sources.lexicon import lexicon_words as _lexicon_words


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """link, query, body_text, head_text: the visible text of each page part.

    White-space runs collapse to one space and the ends are trimmed, as a
    reader sees the text; splitting it gives the page's words.
    """
    pages = spread(tables.crawled_pages(spark, root))
    html = without_hidden(F.col("body"))

    def readable(text):
        return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))

    return pages.select(
        "link",
        "query",
        readable(visible_text(body_part(html))).alias("body_text"),
        readable(visible_text(head_part(html))).alias("head_text"),
    )


def page_words(spark: SparkSession, root: str) -> DataFrame:
    """link, query, words: each stored page split into words, body words before head words."""
    return scoring.page_words_of(tables.crawled_pages(spark, root))


def matched_words(spark: SparkSession, root: str) -> DataFrame:
    """link, query, matched: each stored page's lexicon hits in page order, repeats kept."""
    return scoring.matched_words(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def page_scores(spark: SparkSession, root: str) -> DataFrame:
    """link, query, score: lexicon hits of each stored page row (null or empty body 0)."""
    return scoring.page_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def query_scores(spark: SparkSession, root: str) -> DataFrame:
    """query, score: page scores summed per exact search phrase, zero totals kept."""
    return scoring.query_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def country_scores(spark: SparkSession, root: str) -> DataFrame:
    """country, score: lexicon hits per country; countries without hits are absent."""
    return scoring.country_scores(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def country_words(spark: SparkSession, root: str) -> DataFrame:
    """country, word: one row per word occurrence of every page with a phrase."""
    return scoring.country_words(tables.crawled_pages(spark, root))


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    """country, word: one row per lexicon hit of every page with a phrase."""
    return scoring.lexicon_hits(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def lexicon_words(spark: SparkSession, root: str) -> DataFrame:
    """word: the lexicon as a relation of distinct words."""
    return _lexicon_words(tables.lexicon(spark, root))


def lexicon_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """word, hits, pages: how often each lexicon word occurs and on how many page rows."""
    return scoring.lexicon_word_totals(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def country_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """country, word, hits: each country's hit total broken down by lexicon word."""
    return scoring.country_word_totals(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def top_lexicon_words_per_country(spark: SparkSession, root: str) -> DataFrame:
    """country, rank, word, hits: the three most frequent lexicon words per country."""
    return scoring.top_lexicon_words_per_country(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """link, query, word, freq: occurrences of each distinct word within each page row."""
    return scoring.word_frequencies(tables.crawled_pages(spark, root))


def query_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """query, word, freq: word occurrences over all pages of each search phrase."""
    return scoring.query_word_frequencies(tables.crawled_pages(spark, root))


def query_countries(spark: SparkSession, root: str) -> DataFrame:
    """query, country: the country of each distinct phrase, with 'travel in' deleted."""
    return scoring.query_countries(tables.crawled_pages(spark, root))


def unscorable_pages(spark: SparkSession, root: str) -> DataFrame:
    """link, body: quarantined page rows whose search phrase is missing."""
    return scoring.unscorable_pages(tables.crawled_pages(spark, root))


def flattened_bodies(spark: SparkSession, root: str) -> DataFrame:
    """link, query, body with CR and LF deleted, as the collector stores pages."""
    pages = tables.crawled_pages(spark, root)
    return pages.select("link", "query", flatten_lines(F.col("body")).alias("body"))


def country_score_per_page(spark: SparkSession, root: str) -> DataFrame:
    """country, pages, hits, hits_per_page: hit totals set against crawl depth."""
    return scoring.country_score_per_page(tables.crawled_pages(spark, root), tables.lexicon(spark, root))


def repeated_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """link, query, body_sha256, copies: stored page rows written more than once."""
    return scoring.repeated_page_rows(tables.crawled_pages(spark, root))


def approx_distinct_links_per_country(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """country, links: HyperLogLog++ estimate of distinct links per country.

    Sketches merge map-side, so a country holding a third of all rows costs
    one small sketch per task instead of a shuffle of its links.
    """
    pages = tables.crawled_pages(spark, root).where(F.col("query").isNotNull() & F.col("link").isNotNull())
    with_country = scoring.with_country(pages)
    return with_country.groupBy("country").agg(F.approx_count_distinct("link", rsd).cast("bigint").alias("links"))


# ---------------------------------------------------------------------------
# DuckDB statements (over views named after the tables) of what the
# scoring queries return; the tests compare each query with its statement.

_COUNTRY_SQL = r"regexp_replace(replace(query, 'travel in', ''), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"
_LEXICON_LIST_SQL = "(select coalesce(list(distinct word), []::VARCHAR[]) as lex from lexicon where word is not null)"
_PAGES_WITH_WORDS_SQL = f"""
pages as (select row_number() over () as rid, link, query, body, {_words_sql('body')} as words from crawled_pages),
hits as (select p.*, list_filter(words, lambda w: list_contains(l.lex, w)) as matched from pages p, {_LEXICON_LIST_SQL} l)"""

PAGE_WORDS_SQL = f"with {_PAGES_WITH_WORDS_SQL} select link, query, words from pages"
MATCHED_WORDS_SQL = f"with {_PAGES_WITH_WORDS_SQL} select link, query, matched from hits"
PAGE_SCORES_SQL = f"with {_PAGES_WITH_WORDS_SQL} select link, query, len(matched)::BIGINT as score from hits"
PHRASE_HIT_TOTALS_SQL = f"with {_PAGES_WITH_WORDS_SQL} select query, sum(len(matched))::BIGINT as score from hits group by query"
COUNTRY_HIT_TOTALS_SQL = f"""with {_PAGES_WITH_WORDS_SQL}
select {_COUNTRY_SQL} as country, sum(len(matched))::BIGINT as score from hits
where query is not null group by 1 having sum(len(matched)) > 0"""
COUNTRY_WORD_OCCURRENCES_SQL = f"""with {_PAGES_WITH_WORDS_SQL}
select {_COUNTRY_SQL} as country, unnest(words) as word from pages where query is not null"""
COUNTRY_HITS_SQL = f"""with {_PAGES_WITH_WORDS_SQL}
select {_COUNTRY_SQL} as country, unnest(matched) as word from hits where query is not null"""
COUNTRY_WORD_HIT_TOTALS_SQL = f"select country, word, count(*)::BIGINT as hits from ({COUNTRY_HITS_SQL}) group by 1, 2"
TOP_THREE_WORDS_PER_COUNTRY_SQL = f"""select country, rank::INTEGER as rank, word, hits from (
  select *, row_number() over (partition by country order by hits desc, word asc) as rank from ({COUNTRY_WORD_HIT_TOTALS_SQL})
) where rank <= 3"""
DISTINCT_LEXICON_WORDS_SQL = "select distinct word from lexicon where word is not null"
LEXICON_WORD_USE_SQL = f"""with {_PAGES_WITH_WORDS_SQL},
occ as (select rid, unnest(matched) as word from hits),
per_word as (select word, count(*) as hits, count(distinct rid) as pages from occ group by word)
select w.word, coalesce(p.hits, 0)::BIGINT as hits, coalesce(p.pages, 0)::BIGINT as pages
from ({DISTINCT_LEXICON_WORDS_SQL}) w left join per_word p on p.word = w.word"""
WORD_COUNTS_PER_PAGE_SQL = f"""with {_PAGES_WITH_WORDS_SQL},
occ as (select rid, link, query, unnest(words) as word from pages)
select link, query, word, count(*)::BIGINT as freq from occ group by rid, link, query, word"""
WORD_COUNTS_PER_PHRASE_SQL = f"""with {_PAGES_WITH_WORDS_SQL},
occ as (select query, unnest(words) as word from pages where query is not null)
select query, word, count(*)::BIGINT as freq from occ group by query, word"""
PHRASE_COUNTRIES_SQL = f"select query, {_COUNTRY_SQL} as country from (select distinct query from crawled_pages where query is not null)"
PAGES_WITHOUT_PHRASE_SQL = "select link, body from crawled_pages where query is null"
FLATTENED_BODIES_SQL = r"select link, query, regexp_replace(body, '[\r\n]', '', 'g') as body from crawled_pages"
COUNTRY_HITS_PER_PAGE_SQL = f"""with {_PAGES_WITH_WORDS_SQL}
select {_COUNTRY_SQL} as country, count(*)::BIGINT as pages, sum(len(matched))::BIGINT as hits,
sum(len(matched))::DOUBLE / count(*) as hits_per_page from hits where query is not null group by 1"""
REPEATED_PAGE_ROWS_SQL = """select link, query, sha256(body) as body_sha256, count(*)::BIGINT as copies
from crawled_pages group by link, query, body having count(*) > 1"""
