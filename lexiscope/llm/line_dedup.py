"""Remove passages of several lines that the corpus repeats, with DataFrame functions only.

Rolling hashes over each two neighbouring line hashes decide where chunks of lines
end, so the same passage is cut alike wherever it stands in a document. A passage's
outer lines, and all lines of a short one, may share their chunks with whatever stands
around it, so each two neighbouring lines are a small chunk as well. Chunks are grouped
by their bytes, and all but the first occurrence of a group go. Lines without a word
count only between others, and a line that repeats alone stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.storage import documents, stored

# One line in so many ends a chunk.
LINES_PER_CHUNK = 3


def _as_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a generator, so that later expressions do not compute them again."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _chunks(docs: DataFrame, lines_per_chunk: int) -> DataFrame:
    """The chunks of two or more lines with a word: doc_id, text_hash, first, n, chunk. Lines are counted from 0."""
    texts = docs.select("doc_id", "text").filter(F.col("text").contains("\n"))
    lines = _as_rows(texts, lines=F.split("text", "\n", -1)).select("doc_id", F.xxhash64("text").alias("text_hash"), "lines")
    worded = F.filter(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    placed = _as_rows(lines, at=worded).filter(F.size("at") > 1)
    hashed = _as_rows(placed, hashes=F.transform("at", lambda i: F.xxhash64(F.get("lines", i))))

    def span(start: Column, end: Column) -> Column:
        """Lines from one with a word to another, given by their places in ``at``."""
        first, last = F.get("at", start), F.get("at", end)
        return F.struct(first.alias("first"), (last - first + 1).alias("n"))

    count = F.size("at")
    before = F.concat(F.array(F.lit(0).cast("long")), F.slice("hashes", 1, count - 1))
    closes = F.zip_with("hashes", before, lambda own, last: F.pmod(F.xxhash64(last, own), F.lit(lines_per_chunk)) == 0)
    ends = F.filter(F.transform(closes, lambda end, i: F.when(end | (i == count - 1), i)), lambda i: i.isNotNull())
    ended = _as_rows(hashed, ends=ends)
    starts = F.concat(F.array(F.lit(0)), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda end: end + 1))
    bounds = F.filter(F.zip_with(starts, "ends", lambda start, end: F.struct(start.alias("start"), end.alias("end"))), lambda b: b["end"] > b["start"])
    neighbours = F.transform(F.sequence(F.lit(0), count - 2), lambda i: span(i, i + 1))
    spans = F.array_distinct(F.concat(F.transform(bounds, lambda b: span(b["start"], b["end"])), neighbours))
    chunk = F.array_join(F.slice("lines", F.col("first") + 1, F.col("n")), "\n")
    return ended.select("doc_id", "text_hash", "lines", F.inline(spans)).select("doc_id", "text_hash", "first", "n", chunk.alias("chunk"))


def _joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of lines with those that overlap or touch made one."""
    order = Window.partitionBy("doc_id", "text_hash").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("opens", F.when(F.col("first") <= reached, 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return joined.select("doc_id", "text_hash", "first", (F.col("end") - F.col("first")).alias("n"))


def repeated_chunks(docs: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """doc_id, text_hash, first, n: the runs of lines that repeat others, but for the occurrence that stays.

    The first occurrence in the document with the smallest doc_id stays. Rows that
    repeat a doc_id and its text are one document; rows without doc_id lose their
    copies of what other documents have and keep what only they share.
    """
    # Grouping by the chunk itself compares bytes; its hashes then stand for it.
    hashes = F.xxhash64("chunk").alias("hash"), F.hash("chunk").alias("hash_too")
    chunks = _chunks(docs, lines_per_chunk)
    repeated = stored(
        chunks.groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("owner"))
        .filter(F.col("copies") > 1)
        .select(*[h.alias(name) for h, name in zip(hashes, ("of", "of_too"), strict=True)], "owner"),
        "repeated-chunks",
    )
    found = stored(
        chunks.select("doc_id", "text_hash", "first", "n", *hashes)
        .join(repeated, (F.col("hash") == F.col("of")) & (F.col("hash_too") == F.col("of_too")))
        .select("doc_id", "text_hash", "first", "n", "hash", "owner"),
        "chunk-occurrences",
    )
    stays = (
        found.filter(F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id", "text_hash", "hash")
        .agg(F.min("first").alias("first"))
        .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), F.col("first").alias("f"), F.col("hash").alias("h"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")) & (F.col("first") == F.col("f"))
    gone = found.join(stays, same & (F.col("hash") == F.col("h")), "left_anti")
    return _joined_spans(gone.select("doc_id", "text_hash", "first", (F.col("first") + F.col("n")).alias("end")))


def remove_repeated_lines(docs: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK, removed_as: str | None = None) -> DataFrame:
    """``docs`` without repeated chunks, its columns and rows kept; ``n_chars``, if there, follows the text.

    ``removed_as`` names a further column that lists the removed lines: first (from 0)
    and n. Null, empty and one-line texts stay as they are; a text may end up empty.
    """
    gone = (
        repeated_chunks(docs, lines_per_chunk)
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
        .agg(F.array_sort(F.collect_list(F.struct("first", "n"))).alias("gone"))
        .hint("merge")  # grows with the corpus, so it is never sent whole to every task
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    met = rows.join(gone, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    split = _as_rows(
        met, lines=F.when(F.col("gone").isNotNull(), F.split("doc.text", "\n", -1)), after=F.transform("gone", lambda g: g["first"] + g["n"])
    )
    starts = F.concat(F.array(F.lit(0)), F.col("after"))
    stops = F.concat(F.transform("gone", lambda g: g["first"]), F.array(F.size("lines")))
    left = F.flatten(F.zip_with(starts, stops, lambda start, stop: F.slice(F.col("lines"), start + 1, stop - start)))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    done = _as_rows(split.select("doc", "gone", text.alias("left")), new_text=F.col("left"))
    changed = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length("new_text"))
    columns = [changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    if removed_as:
        columns.append(F.coalesce("gone", F.array().cast("array<struct<first:int,n:int>>")).alias(removed_as))
    return done.select(*columns)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without the passages that earlier documents have, and which lines went."""
    return remove_repeated_lines(documents(spark, root), removed_as="removed")
