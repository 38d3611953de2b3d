import hashlib
import random

import pytest

from lexiscope.llm import fingerprints as fp


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, run string")


def words(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}ß" for _ in range(n))


def test_hashes_depend_on_their_own_characters_only():
    text = words(random.Random(1), 40)
    whole = fp.shingle_hashes(text).tolist()
    assert whole == [fp.shingle_hashes(text[i : i + 12])[0] for i in range(len(text) - 11)]
    assert fp.shingle_hashes("ab")[0] != fp.shingle_hashes("ba")[0]


def test_fingerprints_merge_and_tell_containment():
    rng = random.Random(2)
    short, long = words(rng, 500), words(rng, 20_000)
    both = long + " " + short
    a, b = fp.sketch(short), fp.sketch(both)
    assert fp.contained(a, b) > 0.95 and fp.contained(b, a) < 0.1 and fp.contained(a, fp.sketch(long)) < 0.05
    merged = fp.merge(a, fp.sketch(long))
    assert set(merged) <= set(b) and len(b) - len(merged) < 10
    assert fp.from_text(fp.to_text(a)).tolist() == a.tolist()
    exact = set(fp.shingle_hashes(short)), set(fp.shingle_hashes(fp_edit := fp.edited(short, long)))
    share = len(exact[0] & exact[1]) / min(map(len, exact))
    assert fp.likeness(a, fp.sketch(fp_edit)) == pytest.approx(share, abs=0.15)
    assert fp.likeness(fp.sketch(""), fp.sketch(None)) == 1 and fp.likeness(a, fp.sketch("")) == 0


def test_short_texts_are_found_in_long_ones():
    rng = random.Random(5)
    long = words(rng, 5000)
    starts = [rng.randrange(len(long) - 50) for _ in range(300)]
    shorts, whole = [long[i : i + 50] for i in starts], fp.sketch(long)
    assert all(fp.likeness(fp.sketch(short), whole) == 1 for short in shorts)
    assert all(fp.likeness(fp.sketch(short), fp.sketch(fp.edited(short, long))) > 0 for short in shorts)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_every_document_meets_the_next(spark, partitions):
    rng = random.Random(3)
    rows = [(i * 7, words(rng, rng.choice((0, 1, 5, 90))), "x") for i in range(60)]
    rows += [(None, "first of all", "x"), (14, None, "x"), (14, "again", None), (14, "again", None), (9999, "last one", None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = fp.compare_with_edits(docs_df(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(((d, t or "") for d, t, _ in rows), key=lambda r: (r[0] is not None, r))
    expected = []
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        cut = len(text) // 4
        changed = text[: len(text) - cut] + following[:cut]
        expected.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), fp.to_text(fp.sketch(text)), fp.to_text(fp.sketch(changed))))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in found)
    large = [r for r in found if r.n_chars > 500]
    assert all(r.near_edited > 0.4 and r.near_next < 0.1 for r in large) and large


def test_small_tables(spark):
    assert fp.compare_with_edits(docs_df(spark, [])).collect() == []
    (one,) = fp.compare_with_edits(docs_df(spark, [(5, "alone here", None)])).collect()
    assert (one.doc_id, one.near_next) == (5, 1.0)
    assert [r.fingerprint for r in fp.fingerprint_documents(docs_df(spark, [(1, None, None)])).collect()] == [""]
