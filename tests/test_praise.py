"""Words near praise and countries praised alike, against plain readings of both rules."""

import math
from collections import Counter
from itertools import combinations

import pytest

from conftest import lexicon_df, pages_df
from lexiscope.operators import praise
from lexiscope.plans import locate, scoring
from lexiscope.sources import tables


def plain_candidates(bodies, lexicon, reach=5):
    occurrences, near = Counter(), Counter()
    for words in bodies:
        for i, word in enumerate(words):
            if word not in lexicon:
                occurrences[word] += 1
                near[word] += any(w in lexicon for w in words[max(0, i - reach) : i + reach + 1])
    usual = sum(near.values()) / max(1, sum(occurrences.values()))
    return {w: (occurrences[w], n, pytest.approx(n / occurrences[w] / usual)) for w, n in near.items() if n}


@pytest.mark.parametrize("max_inline", [100, 0])
def test_words_near_praise(spark, max_inline):
    far = " ".join(f"w{i}" for i in range(12))
    bodies = ["nice old town nice", f"{far} nice {far}", "dull town", "nice", "", None]
    rows = [(str(i), None, b) for i, b in enumerate(bodies * 2)]
    found = praise.lexicon_candidates(pages_df(spark, rows), lexicon_df(spark, ["nice", "nice", "unused"]), max_inline=max_inline)
    expected = plain_candidates([b.split() for b in bodies if b], {"nice", "unused"})
    assert {r.word: (r.occurrences, r.near, r.lift) for r in found.collect()} == expected
    assert praise.lexicon_candidates(pages_df(spark, []), lexicon_df(spark, []), max_inline=max_inline).collect() == []


@pytest.mark.parametrize("max_inline", [100, 0])
def test_words_come_back_whole_and_in_order(spark, max_inline):
    said = {"<p></p>": [], " . ": [], "a\u00a0b nice": ["a\u00a0b", "nice"], "one,two\n<p>one": ["one", "two", "one"]}
    pages = pages_df(spark, [(None, None, body) for body in [*said, None, ""] * 2])
    found = praise._words_and_hit_places(pages, lexicon_df(spark, ["nice", None]), max_inline)
    expected = [(words, [i for i, w in enumerate(words) if w == "nice"]) for words in said.values()]
    assert sorted((r.words, r.hits) for r in found.collect()) == sorted(expected)


def test_pages_are_compared_without_lists_of_words(spark):
    def grouped(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        types = [n.schema().simpleString() for n in below if node.nodeName() == "Aggregate"]
        return types + [t for n in below for t in grouped(n)]

    found = praise._words_and_hit_places(pages_df(spark, [(None, None, "nice")]), lexicon_df(spark, ["nice"]), 100)
    assert grouped(found._jdf.queryExecution().optimizedPlan()) == ["struct<page:string,text:string>"]


def test_words_near_praise_in_stored_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pages = tables.crawled_pages(spark, root).dropDuplicates(["body"])
    lexicon = {r.word for r in tables.lexicon(spark, root).collect()}
    expected = plain_candidates([r.words for r in scoring.scoring.page_words_of(pages).collect()], lexicon)
    found = praise.lexicon_candidates(tables.crawled_pages(spark, root), tables.lexicon(spark, root)).collect()
    assert {r.word: (r.occurrences, r.near, r.lift) for r in found} == expected


def plain_similarities(hits):
    """``hits`` maps (country, word) to a number."""
    countries, words = sorted({c for c, _ in hits}), sorted({w for _, w in hits})
    of = {c: sum(hits.get((c, w), 0) for w in words) for c in countries}
    share = {w: sum(hits.get((c, w), 0) for c in countries) / sum(of.values()) for w in words}
    profile = {c: [hits.get((c, w), 0) / of[c] - share[w] for w in words] for c in countries}
    return {
        (a, b): sum(x * y for x, y in zip(profile[a], profile[b], strict=True)) / math.hypot(*profile[a]) / math.hypot(*profile[b])
        for a, b in combinations(countries, 2)
    }


def test_countries_praised_alike(spark):
    said = {"A": "nice nice fine", "B": "nice fine fine", "C": "nice nice fine", "hotels in D": "fine", "E": "dull"}
    pages = [(None, f"travel in {c}", body) for c, body in said.items()] + [(None, None, "nice")]
    coordinates = spark.createDataFrame([(c, 1.0) for c in ["A", "A", "B", "C", "D", "E", None]], "country string, longitude double")
    lexicon = lexicon_df(spark, ["nice", "fine", "unused"])
    expected = {("A", "B"): -1.0, ("A", "C"): 1.0, ("B", "C"): -1.0}
    for times in (1, 2):
        found = praise.similar_countries(pages_df(spark, pages * times), lexicon, coordinates).collect()
        assert {(r.country_a, r.country_b): r.similarity for r in found} == expected
    # both countries say exactly the same as all: no profile, no likeness
    same = [(None, f"travel in {c}", "nice fine") for c in "AB"]
    assert [tuple(r) for r in praise.similar_countries(pages_df(spark, same), lexicon, coordinates).collect()] == [("A", "B", None)]
    assert praise.similar_countries(pages_df(spark, []), lexicon, coordinates).collect() == []


def test_stored_countries_praised_alike(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    listed = locate.parsed_coordinates(spark, root)
    names = {r.country for r in listed.collect()}
    hits = {(r.country, r.word): r.hits for r in scoring.country_word_totals(spark, root).collect() if r.country in names}
    found = praise.similar_countries(tables.crawled_pages(spark, root), tables.lexicon(spark, root), listed).collect()
    assert {(r.country_a, r.country_b): r.similarity for r in found} == pytest.approx(plain_similarities(hits), abs=1e-6)
