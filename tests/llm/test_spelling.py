import random
from collections import Counter

import pytest

from lexiscope.llm import spelling


def are_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped_directly(counts, min_letters, times):
    """Every word compared with every other."""
    kept = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= 2}
    form, near = {}, {w: [v for v in kept if are_near(w, v)] for w in kept}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best is not None and kept[best] >= times * kept[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}


def words_df(spark, counts):
    return spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)], "word string, n string")


@pytest.mark.parametrize("index_words", [5, 100_000])
def test_equals_a_comparison_of_all_words(spark, index_words):
    rng = random.Random(index_words)
    counts = Counter()
    for _ in range(60):
        stem = "".join(rng.choice("abÿé") for _ in range(rng.randrange(3, 6))) + "station"[: rng.randrange(8)]
        counts[stem] += rng.choice((1, 2, 3, 40, 500))
        for _ in range(3):
            at = rng.randrange(len(stem))
            counts[stem[:at] + rng.choice(("", "a", "b" + stem[at])) + stem[at + 1 :]] += rng.randrange(1, 5)
    for w in ("aaaaaa", "aaaaaaa", "aaaaaaaa", "baaaaaa", "aaaaaab"):
        counts[w] += 2
    found = spelling.group_variants(words_df(spark, counts), min_letters=4, times=3, index_words=index_words)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == grouped_directly(counts, 4, 3)


def test_forms_are_followed_to_the_last(spark):
    # Made-up spellings, each one letter from the next and ten times rarer.
    counts = {"stationary": 2, "stationery": 20, "stationerz": 200, "ztationerz": 2000}
    found = {r.word: (r.form, r.root) for r in spelling.group_variants(words_df(spark, counts)).collect()}
    forms = ["stationery", "stationerz", "ztationerz", None]
    assert found == {w: (form, "ztationerz") for w, form in zip(counts, forms)}


def test_words_are_whole_runs_of_letters(spark):
    long = "y" * 100_000
    docs = [(1, f"Éclairs, ÉCLAIRS eclair_eclairs 1stationary2 {long}"), (None, "Stationary"), (2, None), (3, "")]
    found = spelling.words_of(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.word for r in found), key=len) == ["Éclairs", "Éclairs", "eclairs", "stationary", "stationary", long]
    assert Counter(r.doc_id for r in found) == {1: 5, None: 1}


def test_tables_without_variants(spark):
    assert spelling.group_variants(words_df(spark, {})).collect() == []
    assert spelling.group_variants(spark.createDataFrame([(None,), (None,), ("lonely-word",)], "word string")).collect() == []
