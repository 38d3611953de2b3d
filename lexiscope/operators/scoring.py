"""Page words, lexicon hits, page scores and their totals.

Scoring stays per row wherever it can: the word list (a few dozen words,
checked against a bound) is inlined as a hash set and each page is reduced
to its hits or its score inside one projection, with no shuffle. Only the
totals shuffle, after map-side partial aggregation, so a phrase or country
that holds a third of all pages costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.html import page_words
from lexiscope.functions.text import TRAVEL_PHRASE, country_of
from lexiscope.session import spread
from lexiscope.sources.lexicon import MAX_INLINE_WORDS, inline_words, lexicon_words

ROW_ID = "_row_id"

# Ways in which a frequent word's occurrences are split in a join to a long word list.
WORD_SPLITS = 16


def explode_items(df: DataFrame, array: str, out: str, *keep: str) -> DataFrame:
    """One row per array element, keeping ``keep`` columns.

    ``explode`` makes the optimizer infer a non-empty-array filter and push
    it below the projection that builds the array, which would run the whole
    HTML-to-words chain twice. ``explode_outer`` plus a null filter above the
    generator gives the same rows with the chain evaluated once.
    """
    exploded = df.select(*keep, F.explode_outer(array).alias(out))
    return exploded.where(F.col(out).isNotNull())


def with_words(pages: DataFrame, html: str = "body", out: str = "words") -> DataFrame:
    """Add the page's words (body words first, then head words)."""
    return pages.withColumn(out, page_words(F.col(html)))


def with_matched(
    df: DataFrame,
    lexicon: DataFrame,
    words: str = "words",
    out: str = "matched",
    max_inline: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add the words that are lexicon hits, in order, repeats kept.

    Hits are exact, case-sensitive matches; a word listed twice counts once.
    A word list within ``max_inline`` words becomes an in-expression hash set;
    a larger one is joined to the word occurrences instead.
    """
    inline = inline_words(lexicon, max_inline)
    if inline is not None:
        return df.withColumn(out, _filter_hits(F.col(words), inline))
    return _matched_by_join(df, lexicon, words, out)


def _filter_hits(words: Column, lexicon: list[str]) -> Column:
    if not lexicon:
        return F.filter(words, lambda w: F.lit(False))
    return F.filter(words, lambda w: w.isin(lexicon))


def _matched_by_join(df: DataFrame, lexicon: DataFrame, words: str, out: str) -> DataFrame:
    """Hits of rows against a word list too large to inline.

    Word occurrences are tagged with a row id and position, semi-joined to
    the word list on a shuffle and gathered back per row in position order.
    The tagged rows are checkpointed to the shared checkpoint folder first, so
    both branches of the join see the same ids even when tasks are retried.
    """
    if df.isStreaming:
        raise ValueError("a stream has no row ids to gather words by; use partial_scores or hit_words")
    tagged = df.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    occurrences = tagged.select(ROW_ID, F.posexplode(words).alias("pos", "word"))
    hits = occurrences.join(lexicon_words(lexicon), "word", "left_semi")
    gathered = hits.groupBy(ROW_ID).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]).alias(out)
    )
    joined = tagged.join(gathered, ROW_ID, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))).drop(ROW_ID)


def _occurrences_with_hits(df: DataFrame, lexicon: DataFrame, keep: tuple[str, ...], how: str) -> DataFrame:
    """Word occurrences joined to a word list of any size, on streams too.

    The word's place in its page splits frequent words over several tasks; the
    word list is repeated once for each split.
    """
    occurrences = df.select(*keep, F.posexplode_outer("words").alias("pos", "word"))
    split = occurrences.withColumn("split", F.coalesce(F.col("pos") % WORD_SPLITS, F.lit(0)))
    listed = lexicon_words(lexicon).select(
        "word", F.explode(F.sequence(F.lit(0), F.lit(WORD_SPLITS - 1))).alias("split"), F.lit(1).alias("hit")
    )
    return split.join(listed, ["word", "split"], how)


def partial_scores(df: DataFrame, lexicon: DataFrame, *keep: str, max_inline: int = MAX_INLINE_WORDS) -> DataFrame:
    """``keep`` columns and score, to be summed: pages without hits give 0.

    ``df`` has the pages' ``words``. There is one row per page while the word list
    fits in an expression, and one per word occurrence beyond that.
    """
    inline = inline_words(lexicon, max_inline)
    if inline is not None:
        matched = df.withColumn("matched", _filter_hits(F.col("words"), inline))
        return matched.select(*keep, F.size("matched").cast("bigint").alias("score"))
    joined = _occurrences_with_hits(df, lexicon, keep, "left")
    return joined.select(*keep, F.coalesce("hit", F.lit(0)).cast("bigint").alias("score"))


def hit_words(df: DataFrame, lexicon: DataFrame, *keep: str, max_inline: int = MAX_INLINE_WORDS) -> DataFrame:
    """``keep`` columns and word: one row per hit, for a word list of any size."""
    inline = inline_words(lexicon, max_inline)
    if inline is not None:
        return explode_items(df.withColumn("matched", _filter_hits(F.col("words"), inline)), "matched", "word", *keep)
    return _occurrences_with_hits(df, lexicon, keep, "inner").select(*keep, "word")


def page_words_of(pages: DataFrame) -> DataFrame:
    """link, query, words: every page row, repeats kept; null body gives []."""
    return with_words(spread(pages)).select("link", "query", "words")


def matched_words(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """link, query, matched: each page's hits in page order, repeats kept."""
    return with_matched(page_words_of(pages), lexicon).select("link", "query", "matched")


def page_scores(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """link, query, score: lexicon hits per page row (null or empty body 0)."""
    scored = with_matched(page_words_of(pages), lexicon)
    return scored.select("link", "query", F.size("matched").cast("bigint").alias("score"))


def query_scores(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """query, score: page scores summed per exact phrase (nulls form one group).

    Phrases whose pages never hit keep a row with 0; empty input gives none.
    """
    scores = partial_scores(with_words(spread(pages)), lexicon, "query")
    return scores.groupBy("query").agg(F.sum("score").cast("bigint").alias("score"))


def scorable(pages: DataFrame) -> DataFrame:
    """Pages that can be keyed for scoring: their phrase is present."""
    return pages.where(F.col("query").isNotNull())


def unscorable_pages(pages: DataFrame) -> DataFrame:
    """link, body of page rows whose phrase is missing (the quarantine)."""
    return pages.where(F.col("query").isNull()).select("link", "body")


def with_country(df: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    return df.withColumn("country", country_of(F.col("query"), phrase))


def query_countries(pages: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """query, country for every distinct non-null phrase."""
    queries = scorable(pages).select("query").distinct()
    return with_country(queries, phrase)


def country_scores(pages: DataFrame, lexicon: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """country, score: lexicon hits per country; countries with none are absent."""
    scores = partial_scores(with_words(spread(scorable(pages))), lexicon, "query")
    totals = with_country(scores, phrase).groupBy("country").agg(F.sum("score").cast("bigint").alias("score"))
    # filter after the aggregation: a filter on the page score would be pushed
    # below the projection and evaluate the word chain a second time
    return totals.where(F.col("score") > 0)


def country_words(pages: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """country, word: one row per word occurrence of every scorable page."""
    words = with_words(spread(scorable(pages)))
    return explode_items(with_country(words, phrase), "words", "word", "country")


def lexicon_hits(pages: DataFrame, lexicon: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """country, word: one row per hit occurrence of every scorable page."""
    return hit_words(with_country(with_words(spread(scorable(pages))), phrase), lexicon, "country")


def lexicon_join(occurrences: DataFrame, lexicon: DataFrame, max_broadcast: int = MAX_INLINE_WORDS) -> DataFrame:
    """Word occurrences (any columns plus ``word``) inner-joined to the lexicon.

    The relational form of ``lexicon_hits``: the distinct word list is
    broadcast after a bounded size check, else joined on a shuffle. It yields
    the same rows as filtering with the inlined word set, which the scoring
    operators prefer because it needs no exploded occurrence table.
    """
    from lexiscope.operators.locate import bounded_broadcast

    words = bounded_broadcast(lexicon_words(lexicon), max_broadcast)
    return occurrences.join(words, "word", "inner").select(*occurrences.columns)


def country_word_totals(pages: DataFrame, lexicon: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """country, word, hits: each country's total broken down by lexicon word."""
    hits = lexicon_hits(pages, lexicon, phrase)
    return hits.groupBy("country", "word").agg(F.count(F.lit(1)).alias("hits"))


def top_lexicon_words_per_country(
    pages: DataFrame, lexicon: DataFrame, k: int = 3, phrase: str = TRAVEL_PHRASE
) -> DataFrame:
    """country, rank, word, hits: the k most frequent hit words per country.

    Ties go to the word first in code-point order. Each window partition holds
    at most one row per lexicon word, so no country can overload a task.
    """
    from pyspark.sql.window import Window

    totals = country_word_totals(pages, lexicon, phrase)
    order = Window.partitionBy("country").orderBy(F.col("hits").desc(), F.col("word").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("country", F.col("rank").cast("int"), "word", "hits")


def word_counts(words: Column) -> Column:
    """(word, freq) of each distinct word: the lengths of the runs in sorted order."""

    def runs(ordered: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(ordered))
        firsts = F.filter(places, lambda i: (i == 1) | (F.get(ordered, i - 1) != F.get(ordered, i - 2)))
        ends = F.concat(F.slice(firsts, 2, F.size(ordered)), F.array(F.size(ordered) + 1))
        return F.zip_with(
            firsts,
            ends,
            lambda first, end: F.struct(F.get(ordered, first - 1).alias("word"), (end - first).cast("bigint").alias("freq")),
        )

    # the lambda binds the sorted words, so that they are sorted once
    some = F.filter(F.array(F.sort_array(words)), lambda ordered: F.size(ordered) > 0)
    return F.get(F.transform(some, runs), F.lit(0))


def word_frequencies(pages: DataFrame) -> DataFrame:
    """link, query, word, freq: occurrences of each distinct word per page row.

    Each row counts its own words, so nothing is shuffled and identical page
    rows stay separate.
    """
    counted = with_words(spread(pages)).select("link", "query", word_counts(F.col("words")).alias("counts"))
    return explode_items(counted, "counts", "c", "link", "query").select("link", "query", "c.word", "c.freq")


def query_word_frequencies(pages: DataFrame) -> DataFrame:
    """query, word, freq: word occurrences over all pages of each phrase."""
    words = with_words(spread(scorable(pages)))
    exploded = explode_items(words, "words", "word", "query")
    return exploded.groupBy("query", "word").agg(F.count(F.lit(1)).alias("freq"))


def lexicon_word_totals(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """word, hits, pages: each lexicon word's occurrences and page rows.

    Every page row counts, null phrases included. Each row contributes one
    (word, count) pair per distinct hit word, so at most one partial row per
    word and task reaches the shuffle. Words never found get 0 and 0.
    """
    matched = with_matched(with_words(spread(pages)).select("words"), lexicon)
    per_row = matched.select(
        F.explode(
            F.transform(
                F.array_distinct("matched"),
                lambda w: F.struct(w.alias("word"), F.size(F.filter("matched", lambda x: x == w)).alias("n")),
            )
        ).alias("h")
    )
    found = per_row.groupBy(F.col("h.word").alias("word")).agg(
        F.sum("h.n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("pages")
    )
    words = lexicon_words(lexicon)
    return words.join(found, "word", "left").select(
        "word",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
    )


def country_score_per_page(pages: DataFrame, lexicon: DataFrame, phrase: str = TRAVEL_PHRASE) -> DataFrame:
    """country, pages, hits, hits_per_page for every country of a scorable page.

    Totals count every occurrence on every page row, so a country crawled
    more deeply scores higher; hits per page row sets countries side by side.
    """
    scores = with_country(page_scores(scorable(pages), lexicon), phrase)
    totals = scores.groupBy("country").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("score").cast("bigint").alias("hits")
    )
    return totals.withColumn("hits_per_page", F.col("hits") / F.col("pages"))


def repeated_page_rows(pages: DataFrame) -> DataFrame:
    """link, query, body_sha256, copies for page rows stored more than once.

    Repeated rows count again in every total; this report finds them. Rows
    are compared through a SHA-256 of the body, so the shuffle carries
    digests rather than page bodies, and partial aggregation folds a hot
    group of copies map-side.
    """
    keyed = pages.select(
        "link", "query", F.sha2(F.col("body"), 256).alias("body_sha256"), F.col("body").isNull().alias("no_body")
    )
    groups = keyed.groupBy("link", "query", "body_sha256", "no_body").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("link", "query", "body_sha256", "copies")
