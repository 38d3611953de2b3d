import re

import pytest

from lexiscope.llm import mixing


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def rows():
    made, at = [], 0
    for source, documents, length in (("a", 40, 30), ("b", 200, 50), ("c", 5, 10), (None, 60, 20), ("é", 1, 500)):
        for i in range(documents):
            text = words(length + i % 7)
            made.append((at, text, source, len(text), "kept"))
            at += 1
    return [*made, (at, None, "b", None, None), (at + 1, " \n\t ", "b", 4, None), (None, words(9), "a", 26, None), made[0]]


def filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated sharing of what capped sources leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, free = sum(sizes.values()), {}, set(order)
    while free:
        unit = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else unit * weight[s]
        free -= over or free
    return target


def test_shares_follow_targets(spark, rows):
    found = mixing.mix_shares(docs_df(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(mixing.WORD, text or ""))
    targets = filled(sizes)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(target) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=2)
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = mixing.mix_shares(docs_df(spark, rows[::-1])).collect()
    assert sorted(found, key=str) == sorted(again, key=str)


def test_many_ranges_give_the_same_mix(spark, rows, monkeypatch):
    one = sorted(mixing.mix_shares(docs_df(spark, rows)).collect(), key=str)
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 7)
    assert sorted(mixing.mix_shares(docs_df(spark, rows)).collect(), key=str) == one


def test_mixed_texts_hold_the_words_taken(spark, rows):
    docs = docs_df(spark, rows)
    taken = {}
    for r in mixing.mix_shares(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.dtypes == docs.dtypes
    got, texts = {}, {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len((r.text or "").split())
        assert r.text is None or texts[r.doc_id].startswith(r.text) and r.n_chars in (len(r.text), None)
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in got.items() if v}


def test_empty_and_wordless_tables(spark):
    assert mixing.mix_shares(docs_df(spark, [])).collect() == []
    assert mixing.mix_documents(docs_df(spark, [])).collect() == []
    (row,) = mixing.mix_shares(docs_df(spark, [(1, None, None, None, None)])).collect()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)


def test_main_path_runs_no_python(spark, rows):
    plan = mixing.mix_documents(docs_df(spark, rows))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
