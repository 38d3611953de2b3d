"""The word list as a relation, and its size-checked inline form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest word list inlined into expressions as a hash set; beyond it the
# scorer joins word occurrences to the list instead.
MAX_INLINE_WORDS = 100_000


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """One row per distinct word, compared exactly; repeats count once."""
    return lexicon.where(F.col("word").isNotNull()).select("word").distinct()


def inline_words(lexicon: DataFrame, limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The distinct words as a Python list when there are at most ``limit``.

    Repeats count once. At most ``limit + 1`` words reach the Spark driver, so the
    check itself is bounded.
    ``None`` means the list is too large to inline.
    """
    rows = lexicon_words(lexicon).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["word"] for r in rows)
