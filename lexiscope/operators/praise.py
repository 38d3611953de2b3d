"""The company that praise keeps: words near lexicon hits, and countries praised in the same words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.operators.locate import MAX_BROADCAST_COORDINATES, bounded_broadcast
from lexiscope.operators.scoring import country_word_totals, explode_items, with_words
from lexiscope.session import spread
from lexiscope.sources.lexicon import MAX_INLINE_WORDS, inline_words, lexicon_words

# A word is near praise if a hit stands at most this many places from it.
REACH = 5


def _words_and_hit_places(pages: DataFrame, lexicon: DataFrame, max_inline: int) -> DataFrame:
    """words and hits (places of lexicon words, from 0) of each distinct body.

    Bodies are told apart by their digest, so the shuffle carries words, not markup. It
    carries them as one text with blanks between, since a list gives each short word a
    place and padding of its own.
    """
    worded = with_words(spread(pages.where(F.col("body") != "")))
    texts = worded.select(F.sha2("body", 256).alias("page"), F.array_join("words", " ").alias("text"))
    once = texts.groupBy("page").agg(F.first("text").alias("text")).select("page", F.array_remove(F.split("text", " "), "").alias("words"))
    inline = inline_words(lexicon, max_inline)
    if inline is not None:
        listed = (lambda w: w.isin(inline)) if inline else (lambda w: F.lit(False))
        return once.withColumn("hits", F.array_compact(F.transform("words", lambda w, i: F.when(listed(w), i))))
    once = once.checkpoint()
    places = once.select("page", F.posexplode("words").alias("place", "word")).join(lexicon_words(lexicon), "word", "left_semi")
    found = once.join(places.groupBy("page").agg(F.collect_list("place").alias("hits")), "page", "left")
    return found.withColumn("hits", F.coalesce("hits", F.array().cast("array<int>")))


def lexicon_candidates(pages: DataFrame, lexicon: DataFrame, reach: int = REACH, max_inline: int = MAX_INLINE_WORDS) -> DataFrame:
    """word, occurrences, near, lift of words outside the lexicon that stand near its words.

    ``near`` counts the occurrences at most ``reach`` places from a hit. ``lift`` sets
    their share against that of all words outside the lexicon: above 1, the word keeps
    company with praise. Each distinct body counts once, however often it is stored.
    """
    counted = _words_and_hit_places(pages, lexicon, max_inline)
    around = F.transform("hits", lambda h: F.sequence(F.greatest(h - reach, F.lit(0)), F.least(h + reach, F.size("words") - 1)))

    def tally(word: Column, near: int) -> Column:
        return F.struct(word.alias("word"), F.lit(near).alias("near"))

    tallies = F.concat(
        F.transform("words", lambda w: tally(w, 0)),
        F.transform(F.array_distinct(F.flatten(around)), lambda i: tally(F.get("words", i), 1)),
    )
    per_word = (
        explode_items(counted.select(tallies.alias("tallies")), "tallies", "t")
        .groupBy(F.col("t.word").alias("word"))
        .agg(F.sum(1 - F.col("t.near")).alias("occurrences"), F.sum("t.near").alias("near"))
        .join(lexicon_words(lexicon), "word", "left_anti")
        .checkpoint()
    )
    near, occurrences = per_word.agg(F.sum("near"), F.sum("occurrences")).first()
    usual = F.lit((near or 0) / (occurrences or 1))
    return per_word.where(F.col("near") > 0).withColumn("lift", F.col("near") / F.col("occurrences") / usual)


def similar_countries(pages: DataFrame, lexicon: DataFrame, coordinates: DataFrame) -> DataFrame:
    """country_a, country_b, similarity: how alike two countries on the map are praised.

    A country's profile is each lexicon word's share of its hits, less that word's share
    of all these countries' hits, so that words common to all praise make none alike. The
    similarity is the cosine between two profiles, null if one of them is zero throughout.
    There is one row for each pair, so the result grows with the square of the countries
    in ``coordinates``; pages are only read to count hits.
    """
    listed = coordinates.where(F.col("country").isNotNull()).select("country").distinct()
    hits = country_word_totals(pages, lexicon).join(listed, "country", "left_semi").checkpoint()
    words = hits.groupBy("word").agg(F.sum("hits").alias("of_word"))
    countries = hits.groupBy("country").agg(F.sum("hits").alias("of_country"))
    total = hits.agg(F.sum("hits")).first()[0] or 0

    # Profiles times all hits times the country's hits: whole numbers, which keep every angle and are zero exactly.
    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    share = exact(F.coalesce("hits", F.lit(0))) * exact(F.lit(total)) - exact(F.col("of_word")) * exact(F.col("of_country"))
    every_word = countries.crossJoin(F.broadcast(words)) if words.count() <= MAX_INLINE_WORDS else countries.crossJoin(words)
    profiles = (
        every_word.join(hits, ["country", "word"], "left")
        .groupBy("country")
        .agg(F.array_sort(F.collect_list(F.struct("word", share.cast("double").alias("share")))).alias("words"))
        .select("country", F.col("words.share").alias("profile"))
        .checkpoint()
    )

    def product(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    normed = profiles.withColumn("norm", F.sqrt(product("profile", "profile")))
    first = normed.select(*[F.col(c).alias(f"{c}_a") for c in normed.columns])
    second = bounded_broadcast(normed.select(*[F.col(c).alias(f"{c}_b") for c in normed.columns]), MAX_BROADCAST_COORDINATES)
    norms = F.col("norm_a") * F.col("norm_b")
    cosine = F.when(norms > 0, F.round(product("profile_a", "profile_b") / norms, 6) + F.lit(0.0))
    return first.join(second, F.col("country_a") < F.col("country_b")).select("country_a", "country_b", cosine.alias("similarity"))
