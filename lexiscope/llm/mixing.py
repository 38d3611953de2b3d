"""Mix sources to target weights, measured in words, with DataFrame functions only.

Every document gets a hash-random key. Within each source the keys are cut into
equal ranges, each range is sorted, and prefix sums of the word counts (within
ranges, then over the ranges' totals) tell how many words precede a document.
The mix takes a source's documents in that order up to its exact budget, and
begins again when the budget exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.storage import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
ROWS_PER_RANGE = 200_000


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size, documents, target: how many words each source gives to the mix.

    ``sizes`` holds source and size for each document. Sources take the weights
    in turn, by code point, a null source last. The targets add up to all words;
    none exceeds ``max_repeats`` times its source, and what it leaves is shared
    by weight among the others. One row per source passes through the windows.
    """
    every = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_need = Window.orderBy("share_at_limit", "turn").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("share_at_limit", F.col("limit") / F.col("weight"))
        # Words per unit of weight if exactly the sources before this one stop at their limit.
        # The largest of these values is the one at which the targets add up.
        .withColumn(
            "share",
            (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(by_need), F.lit(0.0)))
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0))),
        )
        .withColumn("target", F.least("limit", F.col("weight") * F.max("share").over(every)))
        .select("source", "source_size", "documents", "target")
    )


def _random_key(seed: int, doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """targets plus where each source's last, partial pass over its documents ends.

    ``passes``: whole passes; ``cut_key``: key at which the partial pass ends;
    ``cut_share``: share of that document still taken. Documents with one key
    (rows that repeat a doc_id) are cut alike.
    """
    ranges = F.greatest(F.lit(1), F.ceil(F.col("documents") / ROWS_PER_RANGE))
    known = targets.withColumns(
        {
            "of": F.col("source"),
            "passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
            "ranges": ranges,
        }
    ).withColumn("last_words", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    rows = (
        sized.join(known.select("of", "ranges", "last_words"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("range", F.floor(F.col("key") / F.lit(float(2**63)) * F.col("ranges")))
        .select("source", "range", "key", "size", "last_words")
    )
    before_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .select(
            F.col("source").alias("s"),
            F.col("range").alias("r"),
            F.coalesce(F.sum("range_size").over(before_range), F.lit(0)).alias("earlier"),
        )
    )
    sorted_range = Window.partitionBy("source", "range").orderBy("key")
    ends = (
        rows.withColumn("within", F.sum("size").over(sorted_range.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("same_key", F.sum("size").over(sorted_range.rangeBetween(0, 0)))
        .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("before", F.col("earlier") + F.col("within") - F.col("same_key"))
        .filter((F.col("before") < F.col("last_words")) & (F.col("before") + F.col("same_key") >= F.col("last_words")))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(
            F.max("key").alias("cut_key"),
            F.max((F.col("last_words") - F.col("before")) / F.col("same_key")).alias("cut_share"),
        )
    )
    cuts = known.join(ends, F.col("of").eqNullSafe(F.col("cut_source")), "left")
    # Stored, so that its size is known: Spark sends few sources to every task and splits large ones otherwise.
    return stored(cuts.select("of", "source_size", "target", "passes", "cut_key", "cut_share"), "mix-cuts")


def _words_of_last_pass() -> Column:
    return (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share")).cast("long"))
        .otherwise(F.lit(0))
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _random_key(seed, F.col("doc_id")).alias("key")
    )


def mix_shares(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target, taken: the words the mix takes of each document.

    Null or empty texts have size 0 and give nothing; an empty table gives an
    empty result. The same rows and seed always give the same mix.
    """
    sized = stored(_sized(docs, seed), "mix-sizes")
    cuts = source_cuts(sized, source_targets(sized, weights, max_repeats))
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + _words_of_last_pass()).cast("long").alias("taken"),
    )


def mix_documents(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    The document at which a source's budget ends keeps its first words only, with
    ``n_chars`` (if the table has it) adjusted. Documents without words are kept once.
    """
    sized = stored(_sized(docs, seed), "mix-sizes")
    cuts = source_cuts(sized, source_targets(sized, weights, max_repeats))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        _random_key(seed, F.col("doc_id")).alias("key"),
    )
    last = _words_of_last_pass()
    whole = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("passes") + (last == F.col("size")).cast("long"))
    partial = F.when((last > 0) & (last < F.col("size")), F.array(last)).otherwise(F.array().cast("array<bigint>"))
    copies = F.concat(F.array_repeat(F.col("size"), whole.cast("int")), partial)
    first_words = F.array_join(
        F.slice(F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("words").cast("int")),
        "",
    )
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(F.col("words") < F.col("size"), F.length(text)).otherwise(F.col("doc.n_chars"))} if "n_chars" in docs.columns else {"text": text}
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", "size", F.explode(copies).alias("words"))
        .select(*[changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5:2:1 mix of all sources takes of each stored document."""
    return mix_shares(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "source")
