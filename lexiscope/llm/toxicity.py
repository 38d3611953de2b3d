"""Toxicity of documents by a chain of linear classifiers, one for each category.

Every classifier sees which telling words a text has and what the classifiers
before it found. In training these are predictions for rows that the earlier
models were not fitted on, so later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.linear import LogisticModel
from lexiscope.llm.storage import documents, stored

# Words that tell which kind of toxicity a document labelled toxic has.
CATEGORIES = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
    "contempt": ("garbage", "pathetic", "scum", "trash", "useless", "vermin", "worthless"),
    "disgust": ("disgusting", "filthy", "gross", "revolting", "vile"),
}
LABELLED_ROWS = 20_000
TELLING_WORDS = 300
FOLDS = 5

_WORD = re.compile(r"[^\W\d_]+")


def _telling_words(sample: DataFrame, count: int) -> list[str]:
    """The words whose presence speaks most clearly for a toxic label."""
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    of = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, rows = of[0] or 0, of[1]
    share = F.lit(toxic / max(1, rows))
    surplus = (F.col("with_toxic") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    found = words.groupBy("word").agg(F.sum("toxic").alias("with_toxic"), F.count(F.lit(1)).alias("n"))
    telling = found.filter("n > 2").withColumn("surplus", surplus).filter("surplus > 2")
    return [r.word for r in telling.orderBy(F.desc("surplus"), "word").limit(count).collect()]


class ToxicityChain:
    """Fitted classifiers in chain order; the last one tells whether a text is toxic."""

    def __init__(self, words: list[str], categories: dict[str, tuple[str, ...]]):
        self.places = {w: i for i, w in enumerate(words)}
        self.categories = [*categories, "toxic"]
        self.seeds = [frozenset(seeds) for seeds in categories.values()]
        self.models: list[LogisticModel] = []

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which telling words each text has, and of which categories it uses a word."""
        telling = np.zeros((len(texts), len(self.places)), bool)
        seeded = np.zeros((len(texts), len(self.seeds)), bool)
        for row, text in enumerate(texts):
            words = set(_WORD.findall(text.lower()))
            telling[row, [self.places[w] for w in self.places.keys() & words]] = True
            seeded[row] = [not seeds.isdisjoint(words) for seeds in self.seeds]
        return telling, seeded

    @staticmethod
    def features(telling: np.ndarray) -> np.ndarray:
        """Presence of each telling word, and the logarithm of how many there are."""
        return np.hstack([telling, np.log1p(telling.sum(axis=1, keepdims=True))]).astype(np.float32)

    def fit(self, telling: np.ndarray, seeded: np.ndarray, toxic: np.ndarray, folds: int = FOLDS) -> ToxicityChain:
        x = self.features(telling)
        fold = np.arange(len(x)) % folds
        for targets in [*(seeded & (toxic[:, None] > 0)).T, toxic]:
            y = np.asarray(targets, np.float32)
            self.models.append(LogisticModel.fit(x, y))
            held_out = np.zeros((len(y), 1), np.float32)
            for k in range(folds):
                held_out[fold == k, 0] = LogisticModel.fit(x[fold != k], y[fold != k]).probabilities(x[fold == k])
            x = np.hstack([x, held_out])
        return self

    def predict(self, texts: list[str]) -> np.ndarray:
        """A probability for each text and category."""
        x = self.features(self.present(texts)[0])
        for model in self.models:
            x = np.hstack([x, model.probabilities(x)[:, None]])
        return x[:, -len(self.models) :]


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, tuple[str, ...]] = CATEGORIES, rows: int = LABELLED_ROWS) -> ToxicityChain:
    """Fit a chain on at most ``rows`` labelled documents, drawn by hash.

    ``labels`` holds doc_id and toxic (0 or 1). A category's examples are the toxic
    documents that use one of its words.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("of"), "toxic").distinct().orderBy(F.xxhash64("of"), "toxic").limit(rows)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    sample = stored(sample.select(F.xxhash64("doc_id").alias("place"), "toxic", "text"), "labelled-texts")
    chain = ToxicityChain(_telling_words(sample, TELLING_WORDS), categories)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            telling, seeded = (np.packbits(found, axis=1) for found in chain.present(frame["text"].tolist()))
            yield frame[["place", "toxic"]].assign(telling=[row.tobytes() for row in telling], seeded=[row.tobytes() for row in seeded])

    # texts stay in the tasks: a row that is gathered has one bit for each telling word and category
    examples = sample.mapInPandas(find, "place long, toxic int, telling binary, seeded binary")
    rows_found = examples.orderBy("place", "telling", "seeded", "toxic").limit(rows).toPandas()

    def bits(column: str, width: int) -> np.ndarray:
        packed = np.frombuffer(b"".join(rows_found[column]), np.uint8).reshape(len(rows_found), -(-width // 8))
        return np.unpackbits(packed, axis=1, count=width).astype(bool)

    return chain.fit(bits("telling", len(chain.places)), bits("seeded", len(chain.seeds)), rows_found["toxic"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """doc_id, a probability for each category, and toxic: whether the last one reaches ``threshold``.

    Whole texts count; a null text is empty. Repeated rows get equal answers.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame(model.value.predict(frame["text"].fillna("").tolist()), columns=names, dtype=float)
            yield found.assign(doc_id=frame["doc_id"].astype("Int64").values, toxic=found[names[-1]] >= threshold)[["doc_id", *names, "toxic"]]

    schema = "doc_id long, " + ", ".join(f"{n} double" for n in names) + ", toxic boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, schema)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the stored documents, learned from the stored labels."""
    docs = documents(spark, root)
    return score_toxicity(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
