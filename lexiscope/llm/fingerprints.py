"""Fingerprints of whole documents that can be merged and compared at any sizes.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range,
so it grows with its text. The fingerprint of two texts together is the union of
theirs, and the share of a short text found in a much longer one can be told from
the two fingerprints alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.storage import documents, text_slices

SHINGLE_CHARACTERS = 12
# One shingle hash in so many is kept; with fewer, texts of one short line often have none to compare.
ONE_IN = 4
FIRST = -(2**63)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: str) -> np.ndarray:
    """48-bit hashes of all runs of 12 characters; of the whole text if it is shorter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    hashes, width = points * _MIX, 1
    factor = _BASE
    with np.errstate(over="ignore"):
        if len(points) < SHINGLE_CHARACTERS:
            for point in hashes[1:]:
                hashes[0] = hashes[0] * _BASE + point
            hashes = hashes[:1]
        else:
            quarter = hashes
            while width < 8:
                hashes = hashes[:-width] * factor + hashes[width:]
                width, factor = 2 * width, factor * factor
                quarter = hashes if width == 4 else quarter
            hashes = hashes[:-4] * _BASE**np.uint64(4) + quarter[8:]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return (hashes ^ (hashes >> np.uint64(29))) >> np.uint64(16)


def sketch(text: str | None) -> np.ndarray:
    """The hashes that a text's fingerprint keeps, sorted: the lowest, and all below the fraction."""
    if not text:
        return np.empty(0, np.uint64)
    hashes = shingle_hashes(text)
    low = hashes[hashes < np.uint64(2**48 // ONE_IN)]
    return np.unique(low) if len(low) else hashes.min(keepdims=True)


def to_text(hashes: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits, 12 for each hash."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint written by ``to_text``."""
    digits = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, 6)
    return np.hstack([np.zeros((len(digits), 2), np.uint8), digits]).reshape(-1).view(">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    both = np.union1d(a, b)
    low = both[both < np.uint64(2**48 // ONE_IN)]
    return low if len(low) else both[:1]


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has, from 0 to 1; 1 for an empty a in an empty b."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text that the other one contains, from 0 to 1."""
    return contained(a, b) if len(a) <= len(b) else contained(b, a)


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of bounded text, since fingerprints take more room than their texts."""
    for frame in frames:
        for part in text_slices(frame["text"].fillna("").tolist()):
            yield frame.iloc[part]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, fingerprint of every whole text; a null text counts as empty."""

    def take(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _parts(frames):
            texts = frame["text"].fillna("")
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].astype("Int64").values,
                    "n_chars": [len(t) for t in texts],
                    "fingerprint": [to_text(sketch(t)) for t in texts],
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(take, "doc_id long, n_chars long, fingerprint string")


def _ordered(docs: DataFrame) -> DataFrame:
    """The documents in runs of ascending doc_id, each run followed by the next run's first document.

    Every run lies in one partition, in order. The bounds of the runs, as many as
    the session has shuffle partitions, are all that reaches the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("place", [i / runs for i in range(1, runs)] or [0.5], 100 * runs)
    least, found = rows.agg(F.min("place"), cuts).first()
    starts = np.array(sorted({least, *found}) if found else [FIRST], np.int64)

    @F.pandas_udf("int")
    def run_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, place, side="right") - 1)

    run: Column = run_of("place")
    firsts = spark.createDataFrame(pd.DataFrame({"start": starts, "before": (np.arange(len(starts)) - 1) % len(starts)}))
    heads = rows.join(F.broadcast(firsts), F.col("place") == F.col("start"))
    return (
        rows.select(run.alias("run"), F.lit(False).alias("next_run"), "place", "text")
        .union(heads.select(F.col("before").cast("int"), F.lit(True), "place", "text"))
        .repartition(runs, "run")
        .sortWithinPartitions("run", "next_run", "place", "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The next document is that with the next doc_id (after the last: the first); a
    null doc_id comes first, and rows with one doc_id follow each other by text.
    Null texts count as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in _parts(frames):
            found = []
            for run, next_run, place, text in frame.itertuples(index=False):
                own = sketch(text)
                if last and last[0] == run and not last[1]:
                    changed = edited(last[3], text)
                    other = sketch(changed)
                    found.append(
                        (
                            None if last[2] == FIRST else last[2],
                            len(last[3]),
                            hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                            to_text(last[4]),
                            to_text(other),
                            likeness(last[4], other),
                            likeness(last[4], own),
                        )
                    )
                last = run, next_run, place, text, own
            out = pd.DataFrame(found, columns=names)
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _ordered(docs).mapInPandas(compare, schema)


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the stored documents, compared with edited texts and with the next documents."""
    return compare_with_edits(documents(spark, root))
