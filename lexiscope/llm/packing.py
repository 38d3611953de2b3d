"""Pack tokenized documents into as few sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.packing_plan import packing_plan
from lexiscope.llm.storage import documents, stored, text_slices
from lexiscope.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
END_ID = 0
ROWS_PER_RANK_GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """doc_id, row, piece, start, length, ids_crc32 (and ids): documents cut to at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null text is empty, so
    every document has a piece. ``row`` numbers a task's documents.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, row = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for frame in frames:
            ids, texts = frame["doc_id"], frame["text"].fillna("").tolist()
            for part in text_slices(texts):
                found = []
                for doc_id, tokens in zip(ids[part], encode(texts[part]), strict=True):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        some = tokens[at : at + 4 * capacity]
                        found.append((doc_id, row, piece, at // 4, len(some) // 4, zlib.crc32(some), some)[: 7 if keep_ids else 6])
                    row += 1
                out = pd.DataFrame(found, columns=names)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    names = ["doc_id", "row", "piece", "start", "length", "ids_crc32", "ids"][: 7 if keep_ids else 6]
    schema = "doc_id long, row long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def _slots(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of a length go, by their rank: keys, first sequences, offsets.

    Pieces of ``length`` with ranks from ``key - length * 2**40`` on go to
    consecutive sequences from the first, all at the same offset.
    """
    ranks, rows, sequence = [0] * len(histogram), [], 0
    for pattern, times in packing_plan(histogram):
        offset = 0
        for length in pattern:
            rows.append((length * 2**40 + ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows) or [(0, 0, 0)], np.int64)
    return table[:, 0], table[:, 1], table[:, 2]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` plus sequence_id and offset: the sequence that holds a piece, and its place there.

    ``pieces`` must be stored, since two jobs read it. Only the histogram of
    lengths, at most ``capacity`` numbers, reaches the driver and comes back as the
    plan; pieces are ranked within their length in groups of bounded size.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    keys, sequences, offsets = _slots(histogram)

    groups = F.array(*[F.lit(int(n) // ROWS_PER_RANK_GROUP + 1) for n in histogram])
    grouped = pieces.withColumn("in_group", F.expr("xxhash64(doc_id, row, piece)")).withColumn(
        "in_group", F.pmod("in_group", F.get(groups, F.col("length").cast("int")))
    )
    earlier = Window.partitionBy("length").orderBy("in_group").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = (
        grouped.groupBy("length", "in_group")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "in_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_rank"))
    )
    order = Window.partitionBy("length", "in_group").orderBy("doc_id", "row", "piece", "start", "ids_crc32")
    ranked = (
        grouped.withColumn("rank", F.row_number().over(order))
        .join(first_ranks, ["length", "in_group"])
        .withColumn("key", F.col("length") * 2**40 + F.col("first_rank") + F.col("rank") - 1)
        .select(*pieces.columns, "key")
    )

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = frame.pop("key").to_numpy()
            slot = np.searchsorted(keys, key, side="right") - 1
            yield frame.assign(sequence_id=sequences[slot] + key - keys[slot], offset=offsets[slot])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence that holds it.

    With ``keep_ids`` the pieces carry their ids, so ordering a sequence's pieces
    by offset gives its tokens. Repeated rows and ids are packed like any others;
    an empty table gives no sequences.
    """
    return assign_sequences(stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens."""
    packed = pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
