import random

import pytest

from lexiscope.llm import line_dedup


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lines string, n_chars long")


@pytest.fixture(scope="module")
def rows():
    """Invented lines; passages of several lines stand in many documents."""
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(8))
    passages = [[line() for _ in range(12)] for _ in range(3)]
    texts = []
    for i in range(60):
        own = [line() for _ in range(rng.randrange(1, 30))]
        at = rng.randrange(len(own) + 1)
        texts.append("\n".join(own[:at] + (passages[i % 3] if i % 4 else []) + own[at:]))
    texts += [None, "", "one line", "\n\n\n", "\n\n\n", texts[1], "a\nb\n" * 40]
    made = [(i * 7 % 101, t, "kept", None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*made, made[2], (None, texts[5], "x", None), (None, "no\nid\nhere", "x", 3)]


def check(rows, found, least):
    """Each text lost only runs of lines, and every one of these lines still stands in a text.

    A run may join passages that stay in different documents.
    """
    assert len(found) == len(rows)
    before = {}
    for doc_id, text, *_ in rows:
        before.setdefault(doc_id, []).append(text)
    left, lost = {line for r in found for line in (r.text or "").split("\n")}, 0
    for r in found:
        matches = []
        for text in before[r.doc_id]:
            lines = None if text is None else text.split("\n")
            for span in r.removed[::-1]:
                if lines is not None:
                    del lines[span.first : span.first + span.n]
            if (lines is None and r.text is None) or (lines is not None and "\n".join(lines) == r.text):
                matches.append(text)
        assert matches
        if r.removed:
            lines = matches[0].split("\n")
            for span in r.removed:
                assert span.n > 1 and left.issuperset(lines[span.first : span.first + span.n])
                lost += span.n
    assert lost >= least


def test_repeated_passages_go_but_for_the_first(spark, rows):
    docs = docs_df(spark, rows)
    found = line_dedup.remove_repeated_lines(docs, removed_as="removed").collect()
    check(rows, found, 500)
    assert all(r.lines in ("kept", "x") and (not r.removed or r.n_chars == len(r.text)) for r in found)
    again = line_dedup.remove_repeated_lines(docs_df(spark, rows[::-1]), removed_as="removed").collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns


def test_whole_passages_stay_in_one_document_only(spark, rows):
    found = line_dedup.remove_repeated_lines(docs_df(spark, rows)).collect()
    owners = {}
    for r in found:
        for line in (r.text or "").split("\n"):
            owners.setdefault(line, set()).add(r.doc_id)
    assert {line for line, ids in owners.items() if len(ids) > 1} <= {""}
    assert owners.keys() >= {line for _, text, *_ in rows for line in (text or "").split("\n")}


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_short_passages_go_whatever_stands_around_them(spark, gap):
    rows = []
    for i in range(100):
        passage = [f"passage {i} line {j}" for j in range(2 + i % 4)]
        for doc_id in (i, 100 + i):
            rows.append((doc_id, gap.join([f"before {doc_id}", *passage, f"after {doc_id}"]), None, None))
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs_df(spark, rows)).collect()}
    assert all(texts[doc_id] == text for doc_id, text, *_ in rows if doc_id < 100)
    assert not [doc_id for doc_id in range(100, 200) if "passage" in texts[doc_id]]


def removed_directly(rows):
    """Line numbers that each text loses, found by comparing all neighbouring lines with words."""
    pairs, texts = {}, sorted({(d, t) for d, t, *_ in rows if t})
    for doc_id, text in texts:
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip()]
        for a, b in zip(worded, worded[1:]):
            pairs.setdefault("\n".join(lines[a : b + 1]), []).append((doc_id, text, range(a, b + 1)))
    gone = {place: set() for place in texts}
    for places in pairs.values():
        for doc_id, text, span in places[1:]:
            gone[doc_id, text].update(span)
    return gone


def test_removed_lines_equal_a_direct_comparison(spark):
    rng = random.Random(9)
    parts = ["a", "b", "c", "", " ", "d e", "f"]
    rows = [(i, "\n".join(rng.choice(parts) + str(rng.randrange(3)) * rng.randrange(2) for _ in range(rng.randrange(25))), None, None) for i in range(80)]
    expected = removed_directly(rows)
    found = line_dedup.remove_repeated_lines(docs_df(spark, rows), removed_as="removed").collect()
    for r in found:
        text = rows[r.doc_id][1]
        lost = {i for span in r.removed for i in range(span.first, span.first + span.n)}
        assert lost == expected.get((r.doc_id, text), set())
    assert sum(map(len, expected.values())) > 200


def test_lone_headings_stay(spark):
    rows = [(i, f"own {i}\n\nHeading\n\nother {i}", None, None) for i in range(40)]
    assert all("\n\nHeading\n\n" in r.text for r in line_dedup.remove_repeated_lines(docs_df(spark, rows)).collect())


def test_boundaries_do_not_depend_on_position(spark):
    passage = [f"line {i} of a passage" for i in range(40)]
    rows = [(i, "\n".join([f"own {i} {j}" for j in range(i)] + passage), None, None) for i in range(5)]
    spans = {}
    for r in line_dedup._chunks(docs_df(spark, rows), 2).collect():
        spans.setdefault(r.doc_id, set()).add(r.chunk)
    shared = set.intersection(*spans.values())
    assert sum(chunk.count("\n") + 1 for chunk in shared) > 15


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(docs_df(spark, []), removed_as="removed").collect() == []


def test_stored_documents_without_python(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    found = line_dedup.documents_without_repeated_lines(spark, f"{data_dir}/sf0.001")
    assert "Python" not in found._jdf.queryExecution().toString()
    check(rows, found.collect(), 1)
