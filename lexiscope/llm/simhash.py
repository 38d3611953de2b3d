"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most ``d`` bits agree, in at least one of
several bit groups, up to that group's own limit, if the limits plus one add up
to ``d + 1``. Correlated bits share a group; the limits are those with the least
estimated work. Each fingerprint is filed under its bits of a group and looked up
under all values within the group's limit; whatever meets is verified on 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.components import component_roots
from lexiscope.llm.storage import documents, stored

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS_APART = 4
SEED = 42
ROWS_PER_BLOCK = 20_000
SKETCH_WIDTH = 1024
# Cost of shuffling one row, in verified pairs.
PAIRS_PER_ROW = 50


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A bit is
    set if it is set in more than half of the shingles' hashes, repeats included.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[words - 1 :] or ends.tolist()[-1:]
    set_bits, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, len(ends), 50_000):
        some = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at:], ends[at : at + 50_000])])
        hashes = np.frombuffer(some, np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint of every whole text; a null text counts as empty."""

    def take(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, words) for t in frame["text"]], np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": bits})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(take, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return (values[:, None] >> np.arange(BITS)) & 1


def bit_correlations(distinct: DataFrame) -> np.ndarray:
    """Correlation of each pair of the 64 bits over all fingerprints, summed up by Spark."""

    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((BITS + 1, BITS + 1))
        for frame in frames:
            rows = _bits(frame["fingerprint"].to_numpy()).astype(np.float32)
            rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
            sums += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(sums.size), "n": sums.ravel()})

    sums = np.zeros((BITS + 1) ** 2)
    for cell, n in distinct.select("fingerprint").mapInPandas(together, "cell int, n double").groupBy("cell").sum("n").collect():
        sums[cell] = n
    sums = sums.reshape(BITS + 1, BITS + 1) / max(1.0, sums[-1])
    mean = sums[-1, :-1]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return (sums[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread)


def bit_groups(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Cut the 64 bits into groups of nearly equal size, correlated bits together."""
    strength, free, found = np.abs(correlation) - 2 * np.eye(BITS), set(range(BITS)), []
    for left in range(groups, 0, -1):
        rest = sorted(free)
        group = [rest[int(strength[np.ix_(rest, rest)].max(axis=1).argmax())]]
        free.remove(group[0])
        while len(group) < round((len(free) + len(group)) / left):
            rest = sorted(free)
            group.append(rest[int(strength[np.ix_(rest, group)].sum(axis=1).argmax())])
            free.remove(group[-1])
        found.append(sorted(group))
    return found


def _mask(bits: list[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def equal_pairs(distinct: DataFrame, masks: list[int]) -> list[float]:
    """Estimated pairs of fingerprints that agree on all bits of each mask.

    Every task adds random signs into a short array for each mask; the squares of
    the summed arrays estimate the squares of the values' frequencies over all rows.
    """

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(masks), SKETCH_WIDTH))
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            for i, mask in enumerate(masks):
                mixed = (values & mask).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                slot = (mixed >> np.uint64(40)).astype(np.int64) % SKETCH_WIDTH
                sums[i] += np.bincount(slot, 1.0 - 2.0 * (mixed >> np.uint64(63)), SKETCH_WIDTH)
        yield pd.DataFrame({"cell": np.arange(sums.size), "n": sums.ravel()})

    rows, sums = distinct.count(), np.zeros(len(masks) * SKETCH_WIDTH)
    for cell, n in distinct.select("fingerprint").mapInPandas(signed, "cell int, n double").groupBy("cell").sum("n").collect():
        sums[cell] = n
    return [max(0.0, (float(s @ s) - rows) / 2) for s in sums.reshape(len(masks), -1)]


def group_limits(sizes: list[int], pairs: list[float], rows: int, apart: int) -> tuple[float, list[int]]:
    """Least estimated cost and the limit of each group; -1 leaves a group out.

    Limits plus one add up to ``apart + 1``. A group's cost is its filed and looked-up
    rows plus the pairs that meet, both growing with the values within its limit.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for size, equal in zip(sizes, pairs, strict=True):
        options: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for limit in range(-1, apart + 1 - used):
                values = sum(comb(size, k) for k in range(limit + 1))
                met = min(equal * values, rows * (rows - 1) / 2)
                total = cost + met + PAIRS_PER_ROW * rows * (values + (limit > 0)) * (limit >= 0)
                if (at := used + limit + 1) not in options or total < options[at][0]:
                    options[at] = total, [*limits, limit]
        best = options
    return best[apart + 1]


def search_plan(distinct: DataFrame, apart: int = MAX_BITS_APART) -> list[tuple[list[int], int]]:
    """The bit groups to search and their limits, for the number of groups with the least cost."""
    correlation = bit_correlations(distinct)
    cuts = [bit_groups(correlation, n) for n in range(2, apart + 2)] or [[list(range(BITS))]]
    pairs = iter(equal_pairs(distinct, [_mask(group) for groups in cuts for group in groups]))
    rows, plans = distinct.count(), []
    for groups in cuts:
        cost, limits = group_limits([len(g) for g in groups], [next(pairs) for _ in groups], rows, apart)
        plans.append((cost, [(g, limit) for g, limit in zip(groups, limits, strict=True) if limit >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that it reaches by the links a-b."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while (apart := root[u] != root[v]).any():
        u, v = u[apart], v[apart]
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links_within(keys: np.ndarray, filed: np.ndarray, values: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links of each run of equal keys, reduced to spanning links. Filed rows lead their run."""
    ends = np.searchsorted(keys, keys, side="right")
    at, found, size = np.flatnonzero(filed), [], 0
    step = 1
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= apart]
        found.append((values[near], values[near + step]))
        size += len(near)
        if size > 1_000_000:
            found = [_spanning(*map(np.concatenate, zip(*found, strict=True)))]
            size = len(found[0][0])
        step += 1
    if not size:
        return values[:0], values[:0]
    return _spanning(*map(np.concatenate, zip(*found, strict=True)))


def links(distinct: DataFrame, apart: int = MAX_BITS_APART) -> DataFrame:
    """a, b: links that connect all fingerprints at most ``apart`` bits from each other.

    Groups of near copies come back as spanning links, not as all their pairs.
    Values under which very many fingerprints are filed or looked up are cut into
    blocks, and every pair of blocks is compared in a task of its own.
    """
    parts = crowds = None
    for number, (bits, limit) in enumerate(search_plan(distinct, apart)):
        near = [_mask(list(flip)) for k in range(limit + 1) for flip in combinations(bits, k)]
        flips = F.explode(F.array(*[F.lit(x) for x in near])).alias("flip")
        value = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
        rows = distinct.select(F.lit(number).alias("part"), "fingerprint", flips).withColumn("value", value.bitwiseXOR(F.col("flip")))
        # Fingerprints filed under a value look themselves up under all near ones, which get as crowded.
        filed = distinct.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > ROWS_PER_BLOCK / len(near))
        crowd = filed.select(F.lit(number).alias("part"), "value", "n", flips).withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        parts = rows if parts is None else parts.union(rows)
        crowds = crowd if crowds is None else crowds.union(crowd)
    blocks = F.ceil(F.col("n") / ROWS_PER_BLOCK)
    large = (
        crowds.groupBy("part", "value")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > ROWS_PER_BLOCK)
        .select(F.col("part").alias("large_part"), F.col("value").alias("large_value"), blocks.alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    met = (
        parts.join(large, (F.col("part") == F.col("large_part")) & (F.col("value") == F.col("large_value")), "left")
        .select(
            F.xxhash64("part", "value").alias("value"),
            "fingerprint",
            (F.col("flip") == 0).alias("filed"),
            F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("block"),
        )
        .select(F.xxhash64("value", "block").alias("value"), "fingerprint", "filed")
        .repartition("value")
        .sortWithinPartitions("value", F.desc("filed"))
    )

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            kept = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            keys = kept["value"].to_numpy()
            if keys[0] == keys[-1]:
                continue
            whole = int(np.searchsorted(keys, keys[-1]))
            yield linked(kept.iloc[:whole])
            kept = kept.iloc[whole:]
        if kept is not None:
            yield linked(kept)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _links_within(*(rows[c].to_numpy() for c in ("value", "filed", "fingerprint")), apart)
        return pd.DataFrame({"a": a, "b": b})

    return met.mapInPandas(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, apart: int = MAX_BITS_APART) -> DataFrame:
    """doc_id, fingerprint, component_id: the group of near copies that holds each document.

    Fingerprints link at ``apart`` or fewer differing bits; component_id is the
    smallest doc_id that can be reached over links. Texts without words have
    fingerprint zero and link like others. Rows with a null doc_id belong to their
    group, whose id is null only if no member has one. Equal fingerprints are
    compared once, however many documents share them.
    """
    found = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(links(distinct, apart))
    members = roots.union(roots.select(F.col("root"), F.col("root")).distinct())
    first = (
        members.join(distinct, F.col("node") == F.col("fingerprint"))
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    linked = members.join(first, "root").select("node", "component_id")
    groups = stored(
        distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
            F.col("fingerprint").alias("bits"), F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return found.join(groups, F.col("fingerprint") == F.col("bits")).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, apart: int = MAX_BITS_APART) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Of rows that repeat that doc_id one stays. Rows without a doc_id all stay, since
    nothing tells them apart.
    """
    drop = near_duplicates(docs, words, apart).filter("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id")).join(drop, F.col("id") == F.col("copy"), "left_anti")
    return kept.filter("id is null").select("doc.*").union(kept.filter("id is not null").dropDuplicates(["id"]).select("doc.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the stored documents, fingerprints as 16 hexadecimal digits."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
