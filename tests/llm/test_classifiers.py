import random

import numpy as np
import pytest

from lexiscope.llm import quality_classifier, toxicity
from lexiscope.llm.linear import LogisticModel


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic string, quality string")


def split_labels(spark, data_dir, column):
    """Labels of the stored documents: those to learn from, and held-out truth."""
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = {r.doc_id: r[column] for r in labels.filter("doc_id % 4 = 1").collect()}
    return labels.filter("doc_id % 4 <> 1"), held


def test_logistic_model_learns_and_survives_odd_input():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 5)).astype(np.float32)
    y = (x[:, 0] - x[:, 3] > 0).astype(np.float32)
    assert ((LogisticModel.fit(x, y).probabilities(x) > 0.5) == y).mean() > 0.97
    assert (LogisticModel.fit(x[:0], y[:0]).probabilities(x) == 0.5).all()
    assert (LogisticModel.fit(x, np.ones(500)).probabilities(x) > 0.9).all()


def test_held_out_toxicity(spark, data_dir):
    labels, held = split_labels(spark, data_dir, "toxic")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    toxic = [i for i, y in held.items() if y]
    assert len(found) == docs.count()
    assert sum(found[i] for i in toxic) > 0.7 * len(toxic)  # some labels have no counterpart in the text
    assert sum(found[i] for i, y in held.items() if not y) < 0.01 * len(held)


def test_held_out_quality(spark, data_dir):
    labels, held = split_labels(spark, data_dir, "quality")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = {r.doc_id: r.kept for r in quality_classifier.classify_quality(docs, labels).collect()}
    good, bad = [i for i, y in held.items() if y], [i for i, y in held.items() if not y]
    assert sum(found[i] for i in good) > 0.985 * len(good)
    assert sum(not found[i] for i in bad) > 0.9 * len(bad)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(("sun", "rain", "idiot" if i % 3 == 0 else "snow")) for _ in range(20)), "en", None, "x", "y") for i in range(60)]
    rows += [(None, None, None, None, None, None), (3, "", None, "s", None, None), (3, "", None, "s", None, None), (70, "word " * 100_000, "en", "s", None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 > 0)) for i in range(60)] + [(None, 1, 1), (5, None, None), (999, 0, 1), (4, 0, 1)], "doc_id long, toxic int, quality int")
    return docs_df(spark, rows), labels


def test_odd_rows_and_empty_tables(spark, odd):
    docs, labels = odd
    chain = toxicity.train(docs, labels)
    found = toxicity.score_toxicity(docs, chain).collect()
    assert len(found) == 64 and {r.doc_id for r in found if r.toxic} == {i for i in range(0, 60, 3)}
    assert toxicity.score_toxicity(docs.limit(0), chain).collect() == []
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert len(quality_classifier.classify_quality(docs, labels).collect()) == 64
    for table, known in ((docs.limit(0), labels), (docs, labels.limit(0))):
        assert quality_classifier.keep_good(table, known).count() == table.count()
        assert toxicity.score_toxicity(table, toxicity.train(table, known)).filter("toxic and p_toxic < 0.5").count() == 0
