"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; each result is
written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexiscope.llm.line_dedup import remove_repeated_lines
from lexiscope.llm.mixing import mix_documents
from lexiscope.llm.packing import pack_documents
from lexiscope.llm.quality_classifier import keep_good
from lexiscope.llm.simhash import one_of_each
from lexiscope.llm.storage import documents, stored
from lexiscope.llm.tokens import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of several lines that another document has already."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut each source's documents to its share of the corpus."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048, one row for each piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
