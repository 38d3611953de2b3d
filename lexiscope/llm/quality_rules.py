"""Quality rules: counts that tell boilerplate from prose, and bands of n-gram perplexity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.ngram_model import MOST_COMMON, STEPS, CommonGrams, train
from lexiscope.llm.storage import documents, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Bands reach this many quartile distances beyond the quartiles of a language.
BAND_REACH = 3.0
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has at least twice."""
    n = len(words)
    if n < 4:
        return 0
    number = dict(zip(words, range(n), strict=True))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    _, pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge_documents(docs: DataFrame, reach: float = BAND_REACH, most_common: int = MOST_COMMON) -> DataFrame:
    """Counts, perplexity and verdict of every document.

    The n-gram model is counted over all whole texts. Each language (null counts as
    one) has a band of log perplexity around its own quartiles, taken over the
    documents that pass the counting rules; ``kept`` documents pass them and lie in
    the band. Null texts have no words and are not kept. Tasks hold ``most_common``
    n-grams in memory and a join looks up the others, with the same result. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, log_perplexity, lowest and highest.
    """
    model = train(docs)
    common = docs.sparkSession.sparkContext.broadcast(CommonGrams.of(model, most_common))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            out = pd.DataFrame([text_counts(t) for t in texts], columns=counts, dtype="int64")
            found = pd.DataFrame([common.value.surprise(t) for t in texts], columns=["n_units", "surprise", "rare"])
            yield pd.concat([frame[["doc_id", "lang"]].astype({"doc_id": "Int64"}), out, found], axis=1)

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts) + ", n_units long, surprise long, rare array<long>"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
        .mapInPandas(measure, schema)
        .withColumn("base_failed", failed)
        .withColumn("row", F.monotonically_increasing_id()),
        "counted-texts",
    )
    rare = (
        counted.select("row", F.explode("rare").alias("gram"))
        .join(model.select("gram", "surprise"), "gram")
        .groupBy("row")
        .agg(F.sum("surprise").alias("rare_surprise"))
    )
    surprise = (F.col("surprise") + F.coalesce("rare_surprise", F.lit(0))) / STEPS
    log_perplexity = F.coalesce(F.try_divide(surprise, F.col("n_units")), F.lit(0.0))
    measured = stored(
        counted.join(rare, "row", "left").select("doc_id", "lang", *counts, "base_failed", log_perplexity.alias("log_perplexity")),
        "measured-texts",
    )
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 1000)
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    bands = (
        measured.filter(~F.col("base_failed"))
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(quartiles.alias("quartiles"))
        .select("band_lang", (low - reach * (high - low)).alias("lowest"), (high + reach * (high - low)).alias("highest"))
    )
    inside = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id",
        *counts,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        "log_perplexity",
        "lowest",
        "highest",
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of the stored documents."""
    return judge_documents(documents(spark, root))
