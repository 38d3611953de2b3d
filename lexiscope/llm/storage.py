"""Tables that several jobs of one operator read, and text batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from lexiscope.session import new_work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later jobs then read files instead of repeating the work, and the loss of an
    executor costs at most its running tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: Sequence[str], characters: int = 2_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``characters`` each, to bound what a task expands at once."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
