"""Token ids in files that give any token without decoding a block.

Ids are cut into bytes, lowest first. The first level holds one byte of every id
and a bitmap that marks the ids with further bytes; those go on in the next
level, in order. A directory of counted marks leads from a place in one level to
its place in the next, so one id costs a few lookups wherever it stands.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.storage import documents, stored, text_slices
from lexiscope.llm.tokens import encoder, tokenizer_file
from lexiscope.session import new_work_dir

END_ID = 2
TOKENS_PER_SEGMENT = 1_000_000
# Bits that one entry of a rank directory covers.
BLOCK = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """The byte levels of unsigned ids: a header with each level's size, then bytes, marks and directory."""
    sizes, parts, values = [], [], np.asarray(ids, np.uint64)
    while True:
        further = values > 255
        sizes.append(len(values))
        parts.append((values & np.uint64(255)).astype(np.uint8).tobytes())
        if not further.any():
            return struct.pack(f"<{1 + len(sizes)}Q", len(sizes), *sizes) + b"".join(parts)
        marks = np.packbits(further, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (BLOCK // 8)))
        counts = np.bitwise_count(marks.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint64)
        parts += [marks.tobytes(), np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u8").tobytes()]
        values = values[further] >> np.uint64(8)


class CodedIds:
    """Ids as ``encode_ids`` wrote them, read in place."""

    def __init__(self, data: bytes):
        (levels,) = struct.unpack_from("<Q", data)
        sizes = struct.unpack_from(f"<{levels}Q", data, 8)
        at, self.levels = 8 + 8 * levels, []
        for i, size in enumerate(sizes):
            blocks = -(-size // BLOCK) if i < levels - 1 else 0
            low = np.frombuffer(data, np.uint8, size, at)
            marks = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + size)
            ranks = np.frombuffer(data, "<u8", blocks, at + size + len(marks))
            self.levels.append((low, marks, ranks))
            at += size + len(marks) + 8 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(marks: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """Marks before ``place``."""
        if place // BLOCK == len(ranks):
            place, rest = place - 1, int(marks[(place - 1) // 8] >> (place - 1) % 8 & 1)
        else:
            rest = 0
        first = place // BLOCK * BLOCK // 8
        whole = int(np.bitwise_count(marks[first : place // 8]).sum())
        return int(ranks[place // BLOCK]) + whole + (int(marks[place // 8]) & (1 << place % 8) - 1).bit_count() + rest

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for low, marks, ranks in self.levels:
            value |= int(low[place]) << shift
            if not len(marks) or not marks[place // 8] >> place % 8 & 1:
                break
            place, shift = self._rank(marks, ranks, place), shift + 8
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """The ids at places start to stop - 1; only these are read."""
        pieces = []
        for low, marks, ranks in self.levels:
            pieces.append((low[start:stop].astype(np.uint32), None))
            if not len(marks) or start == stop:
                break
            bits = np.unpackbits(marks[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]
            pieces[-1] = pieces[-1][0], bits.astype(bool)
            start = self._rank(marks, ranks, start)
            stop = start + int(bits.sum())
        values = np.empty(0, np.uint32)
        for low, further in reversed(pieces):
            if further is not None and len(values):
                low[further] |= values << np.uint32(8)
            values = low
        return values


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents, in ascending order of doc_id, as segments under ``path``.

    A segment holds whole documents, about a million ids, and the documents' ids and
    lengths. Null texts are empty; every document ends with ``end_id``. Rows without
    doc_id come first; rows with the same doc_id follow each other by text.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, end, before = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        held: list[tuple[int | None, bytes]] = []
        size = 0
        for frame in frames:
            ids, texts = frame["doc_id"].astype("Int64").tolist(), frame["text"].fillna("").tolist()
            for part in text_slices(texts):
                for doc_id, tokens in zip(ids[part], to_ids(texts[part]), strict=True):
                    held.append((None if pd.isna(doc_id) else doc_id, tokens + end))
                    size += len(tokens) // 4 + 1
                    if size >= TOKENS_PER_SEGMENT:
                        yield segment(frame["part"].iloc[0], before, held)
                        before, held, size = before + size, [], 0
        if held:
            yield segment(frame["part"].iloc[0], before, held)

    def segment(part: int, before: int, held: list) -> pd.DataFrame:
        codes = encode_ids(np.frombuffer(b"".join(tokens for _, tokens in held), "<u4"))
        lengths = [len(tokens) // 4 for _, tokens in held]
        return pd.DataFrame([(part, before, sum(lengths), [d for d, _ in held], lengths, codes)], columns=names)

    names = ["part", "before", "n_tokens", "doc_ids", "lengths", "codes"]
    schema = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInPandas(encode, schema)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments under ``path`` with ``first``: how many ids stand before each in the whole corpus."""
    segments = spark.read.parquet(path)
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        segments.groupBy(F.col("part").alias("of"))
        .agg(F.sum("n_tokens").alias("n"))
        .select("of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_first")),
        "token-file-parts",
    )
    return segments.join(parts, F.col("part") == F.col("of")).withColumn("first", F.col("part_first") + F.col("before")).drop("of", "part_first")


def token_at(segments: DataFrame, position: int) -> int:
    """The id at a position of the whole corpus, counted from 0."""
    row = segments.filter((F.col("first") <= position) & (F.col("first") + F.col("n_tokens") > position)).select("first", "codes").first()
    if row is None:
        raise IndexError(position)
    return CodedIds(row.codes)[position - row.first]


def stored_documents_index(segments: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of each document, read back from the segments' ids."""

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, doc_ids, lengths, codes in frame.itertuples(index=False):
                tokens, ends = CodedIds(codes).between(0, int(sum(lengths))).astype("<u4", copy=False), np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                ids = pd.Series(doc_ids).astype("Int64")
                yield pd.DataFrame({"doc_id": ids, "start": first + starts, "n_tokens": lengths, "ids_crc32": sums})

    return segments.select("first", "doc_ids", "lengths", "codes").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of the stored documents to token files and list the documents found in them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), path)
    return stored_documents_index(read_token_files(spark, path))
