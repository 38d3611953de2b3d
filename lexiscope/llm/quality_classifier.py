"""Co-trained quality classifier: one view reads the text, the other the page's metadata.

Both start from the labelled documents. In each round the views score all
documents, and the labels of which one view is sure join the other view's training
rows. In the end each view is calibrated on labelled rows that neither was fitted
on, and what each adds to the prior odds is summed.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.linear import LogisticModel, sigmoid
from lexiscope.llm.storage import documents, stored

LABELLED_ROWS = 10_000
ROUNDS = 2
# Pseudo-labels for each class that a view passes on in a round, and how sure it must be.
PASSED_ON = 500
SURE = 0.97
PAIR_BUCKETS = 512
CONTENT_FEATURES = PAIR_BUCKETS + 6
NAME_BUCKETS = 16
SIZE_BUCKETS = 24
METADATA_FEATURES = 2 * NAME_BUCKETS + SIZE_BUCKETS

CAPITALS = string.ascii_uppercase.encode()
NO_MARKS = f"{string.ascii_letters}{string.digits} \t\r\n".encode() + bytes(range(128, 256))


def content_view(texts: list[str]) -> np.ndarray:
    """What a text consists of: shares of hashed byte pairs, as square roots, and of lines, marks, capitals and repeated words."""
    x = np.zeros((len(texts), CONTENT_FEATURES), np.float32)
    for row, text in zip(x, texts, strict=True):
        data = text.encode("utf-8", "surrogatepass")
        codes = np.frombuffer(data, np.uint8).astype(np.uint32)
        if len(codes) > 1:
            pairs = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(23)
            row[:PAIR_BUCKETS] = np.sqrt(np.bincount(pairs, minlength=PAIR_BUCKETS) / len(pairs))
        words, size = text.split(), max(1, len(text))
        many = max(1, len(words))
        row[PAIR_BUCKETS:] = (
            np.log1p(text.count("\n")),
            len(data.translate(None, NO_MARKS)) / size,
            (len(data) - len(data.translate(None, CAPITALS))) / size,
            len(words) / size,
            len(set(words)) / many**0.9,
            sum(map(str.__eq__, words, words[1:])) / many,
        )
    return x


def metadata_view(sizes: list[int], langs: list, sources: list) -> np.ndarray:
    """A page's language, source and size in characters, each as one of several kinds."""
    x = np.zeros((len(sizes), METADATA_FEATURES), np.float32)
    for row, size, lang, source in zip(x, sizes, langs, sources, strict=True):
        row[zlib.crc32(str(lang).encode()) % NAME_BUCKETS] = 1
        row[NAME_BUCKETS + zlib.crc32(str(source).encode()) % NAME_BUCKETS] = 1
        row[2 * NAME_BUCKETS + min(size.bit_length(), SIZE_BUCKETS - 1)] = 1
    return x


def _both_views(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = frame["text"].fillna("").tolist()
    return content_view(texts), metadata_view([len(t) for t in texts], frame["lang"].tolist(), frame["source"].tolist())


@dataclass
class QualityModel:
    """Both views' classifiers with their calibrations."""

    content: LogisticModel
    metadata: LogisticModel
    calibrations: tuple[LogisticModel, LogisticModel]
    prior: float  # log odds of good quality of a document that nothing is known of

    def quality(self, views: np.ndarray) -> np.ndarray:
        """Log odds by both views, each of which adds what it knows beyond the prior."""
        return views.sum(axis=1) - self.prior

    def views(self, frame: pd.DataFrame) -> np.ndarray:
        """Calibrated log odds of good quality, a column for each view."""
        models = self.content, self.metadata
        odds = [model.logits(view) for model, view in zip(models, _both_views(frame), strict=True)]
        return np.column_stack([c.logits(view[:, None]) for c, view in zip(self.calibrations, odds, strict=True)])


def _features(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """learner, label and both views of the few documents of ``docs``, in an order that reruns repeat.

    They arrive as Arrow buffers, which the driver reads in place.
    """

    def views(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            content, metadata = _both_views(frame)
            yield frame[["doc_id", "label", "learner"]].assign(content=[r.tobytes() for r in content], metadata=[r.tobytes() for r in metadata])

    found = docs.mapInPandas(views, "doc_id long, label int, learner int, content binary, metadata binary").toArrow()
    found = found.sort_by([(c, "ascending") for c in found.column_names]).combine_chunks()
    learner, label = found["learner"].to_numpy(), found["label"].to_numpy().astype(np.float32)
    return learner, label, [_matrix(found[c], w) for c, w in (("content", CONTENT_FEATURES), ("metadata", METADATA_FEATURES))]


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    parts = [np.frombuffer(part.buffers()[2], np.float32, len(part) * width) for part in rows.chunks if len(part)]
    return np.concatenate(parts or [np.empty(0, np.float32)]).reshape(-1, width)


def _fit(x: list[np.ndarray], y: list[np.ndarray], held: tuple[list[np.ndarray], np.ndarray]) -> QualityModel:
    models = [LogisticModel.fit(a, b) for a, b in zip(x, y, strict=True)]
    # Log odds of rows kept apart, with one invented row of each class so that neither is ever certain.
    if not len(held[1]):
        same = LogisticModel(np.zeros(1), np.ones(1), np.ones(1), 0.0)
        return QualityModel(models[0], models[1], (same, same), 0.0)
    calibrations = []
    for model, rows in zip(models, held[0], strict=True):
        odds = np.concatenate((model.logits(rows), [4.0, -4.0]))
        calibrations.append(LogisticModel.fit(odds[:, None], np.concatenate((held[1], [1, 0])), ridge=1e-2))
    good = (held[1].sum() + 1) / (len(held[1]) + 2)
    return QualityModel(models[0], models[1], (calibrations[0], calibrations[1]), float(np.log(good / (1 - good))))


def train(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, rows: int = LABELLED_ROWS) -> QualityModel:
    """Co-train both views on at most ``rows`` labelled documents, drawn by hash, and pseudo-labels.

    ``labels`` holds doc_id and quality (1 good, 0 bad). Every document is scored in
    every round; of those that a view is sure about, the first by hash are passed on.
    """
    known = labels.filter("quality is not null and doc_id is not null").select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("label")).distinct()
    chosen = known.orderBy(F.xxhash64("of"), "label").limit(rows)
    columns = ["doc_id", "text", *[F.col(c).cast("string") for c in ("lang", "source")]]
    texts = docs.select(F.col("doc_id").cast("long"), *columns[1:])
    texts_of = lambda some: texts.join(F.broadcast(some), F.col("doc_id") == F.col("of")).drop("of")
    _, label, views = _features(texts_of(chosen.withColumn("learner", F.lit(0))).limit(2 * rows))
    apart = np.arange(len(label)) % 5 == 0
    held = [v[apart] for v in views], label[apart]
    x, y = [v[~apart] for v in views], [label[~apart]] * 2
    model = _fit(x, y, held)
    for turn in range(rounds if len(label) else 0):
        scored = stored(_view_scores(texts, model).join(F.broadcast(chosen.select("of")), F.col("doc_id") == F.col("of"), "left_anti"), "view-scores")
        picks = _sure_labels(scored, turn)
        learner, more_labels, more = _features(texts_of(picks).limit(8 * PASSED_ON))
        x = [np.vstack([x[i], more[i][learner == i]]) for i in (0, 1)]
        y = [np.concatenate([y[i], more_labels[learner == i]]) for i in (0, 1)]
        model = _fit(x, y, held)
    return model


def _sure_labels(scored: DataFrame, turn: int) -> DataFrame:
    """of, learner, label: the documents of whose class one view is sure, for the other view to learn from.

    Of each class, the first by hash are passed on; the hashes differ from turn to turn.
    """

    def vote(view: str, learner: int) -> Column:
        label = (F.col(view) > 0).cast("int")
        return F.when(F.abs(view) > float(np.log(SURE / (1 - SURE))), F.struct(F.lit(learner).alias("learner"), label.alias("label")))

    votes = scored.select(F.col("doc_id").alias("of"), F.explode(F.array(vote("content", 1), vote("metadata", 0))).alias("vote"))
    order = Window.partitionBy("learner", "label").orderBy(F.xxhash64(F.lit(turn), "of"), "of")
    placed = votes.filter("vote is not null and of is not null").select("of", "vote.*").withColumn("place", F.dense_rank().over(order))
    return placed.filter(F.col("place") <= PASSED_ON).drop("place").distinct()


def _view_scores(texts: DataFrame, model: QualityModel) -> DataFrame:
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = model.views(frame)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "content": found[:, 0], "metadata": found[:, 1]})

    return texts.mapInPandas(score, "doc_id long, content double, metadata double")


def quality_scores(model: QualityModel):
    """A column function of text, lang and source: the probabilities of good quality by content, metadata and both."""

    @F.pandas_udf("content double, metadata double, quality double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        odds = model.views(pd.DataFrame({"text": text, "lang": lang, "source": source}))
        return pd.DataFrame({"content": sigmoid(odds[:, 0]), "metadata": sigmoid(odds[:, 1]), "quality": sigmoid(model.quality(odds))})

    return lambda docs: score(docs["text"], docs["lang"].cast("string"), docs["source"].cast("string"))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, content, metadata, quality, kept for every document; ``kept`` is a quality of 0.5 or more.

    Null and empty texts are scored by what else is known. Without usable labels every
    document scores 0.5 and is kept.
    """
    scores = quality_scores(train(docs, labels))
    return docs.select("doc_id", scores(docs).alias("s")).select("doc_id", "s.*", (F.col("s.quality") >= 0.5).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with their columns."""
    scores = quality_scores(train(docs, labels))
    return docs.select(F.struct("*").alias("doc"), scores(docs).alias("s")).filter(F.col("s.quality") >= 0.5).select("doc.*")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the stored documents, learned from the stored labels."""
    return classify_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
