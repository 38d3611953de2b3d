"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored


def _to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (or to the node, if that is smaller)."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")).withColumnRenamed("a", "node")
    met = links.join(smallest, F.col("a") == F.col("node"))
    ends = F.col("b") if keep_smaller else F.when(F.col("b") > F.col("a"), F.col("b"))
    moved = met.select(ends.alias("a"), F.col("least").alias("b"))
    if keep_smaller:
        moved = moved.union(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node (column a or b) reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Paths
    shrink exponentially, and no step holds more links than the first. Roots are
    not listed themselves; self-links and repeated links do no harm.
    """
    larger_first = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = stored(links.filter(F.col("a") != F.col("b")).select(*larger_first).distinct(), "links")
    seen = None
    while True:
        both_ways = now.union(now.select(F.col("b"), F.col("a")))
        large = _to_smallest(both_ways, keep_smaller=False)
        now = stored(_to_smallest(large.select(*larger_first), keep_smaller=True), "links")
        sums = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = sums
