"""A character n-gram model with modified Kneser-Ney smoothing, counted and smoothed by Spark.

Texts are read as UTF-16 units, so that four of them fit 64 bits and no two characters
share a symbol. The model is a table that grows with the n-grams of the corpus. Tasks
get its most frequent n-grams in memory; a join finds the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored, text_slices

ORDER = 4
SYMBOL_BITS = 16
# Surprise is summed in whole steps of this many to a nat, so that sums do not depend on their order.
STEPS = 2**24
# N-grams that each task holds in memory, 16 bytes each.
MOST_COMMON = 2**22


def grams(text: str) -> np.ndarray:
    """Each UTF-16 unit of a text with the three before it, packed to 64 bits; zeros stand before the text."""
    units = np.frombuffer(b"\0\0" * (ORDER - 1) + text.encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    packed = units[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= units[ORDER - 1 - back : len(units) - back] << np.uint64(SYMBOL_BITS * back)
    return packed.view(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """gram, n: how often each packed n-gram occurs in all whole texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].dropna().tolist()
            for part in text_slices(texts, 8_000_000):
                found, n = np.unique(np.concatenate([grams(t) for t in texts[part]]), return_counts=True)
                yield pd.DataFrame({"gram": found, "n": n})

    return docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def smooth(counted: DataFrame) -> DataFrame:
    """gram, n, probability: that the last unit of each n-gram follows the others.

    Shorter n-grams count the different units before them. Rows with n = 0 get the
    probability of an n-gram that no text has.
    """
    orders = {ORDER: counted}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1)
        orders[order] = orders[order + 1].groupBy(shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
    every = reduce(DataFrame.union, (table.select(F.lit(order).alias("order"), "n") for order, table in orders.items()))
    seen = {order: n for order, *n in every.groupBy("order").agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).collect()}
    smoothed = None
    for order in range(1, ORDER + 1):
        if smoothed is None:
            rows = orders[order].withColumn("shorter_probability", F.lit(2.0**-SYMBOL_BITS))
        else:
            shorter = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
            lower = smoothed.select(F.col("gram").alias("shorter"), F.col("probability").alias("shorter_probability"))
            rows = orders[order].withColumn("shorter", shorter).join(lower, "shorter")
        smoothed = rows.select("gram", "n", _probability(seen.get(order, [0] * 4)).alias("probability"))
    return smoothed


def _probability(seen: list[int]) -> Column:
    """Discounted share of an n-gram in its context, and its part of what the discounts leave to shorter n-grams."""
    # Discounts for n-grams seen once, twice and more often, from how many there are of each.
    seen = [max(1, found) for found in seen]
    y = seen[0] / (seen[0] + 2 * seen[1])
    discounts = [0.0, *(min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), k) for k in (1, 2, 3))]
    times = F.least("n", F.lit(3))
    # A context has at most one row for each of the 65,536 units.
    context = Window.partitionBy(F.shiftrightunsigned("gram", SYMBOL_BITS))
    total = F.sum("n").over(context)
    left = sum(discounts[k] * F.count_if(times == k).over(context) for k in (1, 2, 3))
    own = F.coalesce(F.try_divide(F.col("n") - F.array(*map(F.lit, discounts))[times], total), F.lit(0.0))
    return own + F.coalesce(F.try_divide(left, total), F.lit(1.0)) * F.col("shorter_probability")


def train(docs: DataFrame) -> DataFrame:
    """gram, n, surprise of every n-gram of ``docs``; surprise is the negative log probability in steps."""
    surprise = F.round(-F.log("probability") * STEPS).cast("long")
    return stored(smooth(stored(count_grams(docs), "ngram-counts")).select("gram", "n", surprise.alias("surprise")), "ngram-model")


@dataclass
class CommonGrams:
    """Sorted n-grams and their surprise."""

    codes: np.ndarray
    surprises: np.ndarray

    @classmethod
    def of(cls, model: DataFrame, most: int = MOST_COMMON) -> CommonGrams:
        """The most frequent n-grams of a model, ``most`` at most: all whose count has enough binary digits."""
        digits = F.length(F.bin("n"))
        least, room = 65, most
        for row in sorted(model.groupBy(digits.alias("digits")).agg(F.count("*").alias("found")).collect(), reverse=True):
            room -= row.found
            if room < 0:
                break
            least = row.digits
        table = model.filter(digits >= least).select("gram", "surprise").toArrow()
        codes, surprises = (table[name].to_numpy() for name in ("gram", "surprise"))
        order = np.argsort(codes)
        return cls(codes[order], surprises[order])

    def surprise(self, text: str) -> tuple[int, int, np.ndarray]:
        """Number of units of a text, summed surprise of its n-grams that are here, and its other n-grams."""
        wanted = np.sort(grams(text))
        if not len(self.codes):
            return len(wanted), 0, wanted
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        here = self.codes[at] == wanted
        return len(wanted), int(self.surprises[at[here]].sum()), wanted[~here]
