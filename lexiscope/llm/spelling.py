"""Groups spelling variants: words one letter apart, of which one is much more frequent.

Two words one letter apart agree on the first or the last half of either. So every word
is filed under its halves, and an FM-index of each file finds those that differ by one
letter in the other half.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored
from lexiscope.llm.word_index import WordIndex

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# A variant's form is at least so many times as frequent.
TIMES_AS_FREQUENT = 10
# Words that one index holds, about; a half that more words share gets several.
INDEX_WORDS = 100_000
FILE = ["side", "parts", "file", "words", "searches"]


def words_of(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id, word: every run of at least so many letters in whole texts, with A-Z in lower case.

    A null or empty text has no words.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{min_letters},}}+)"), F.lit(1))
    return docs.select("doc_id", F.explode_outer(runs).alias("word")).where(F.col("word").isNotNull())


def _filed(counted: DataFrame, index_words: int) -> DataFrame:
    """The words under their halves: FILE, word, n, half, filed, asks.

    A word is filed under each half that a neighbour may search for, and asks with its
    own halves. A half shared by more than ``index_words`` words gets files of its own:
    its words go to several, and each part of its searches to each of them.
    """
    length = F.length("word")

    def halves(side: str, own: Column) -> Column:
        """Own half and the one that a word one letter longer or shorter has, by length."""
        other = F.when(length % 2 == (0 if side == "start" else 1), own - 1).otherwise(own + 1)
        return F.array(*[F.struct(F.lit(side).alias("side"), n.alias("half"), F.lit(asks).alias("asks")) for n, asks in ((own, True), (other, False))])

    first = F.floor(length / 2).cast("int")
    sides = F.concat(halves("start", first), halves("end", length - first))
    keyed = counted.select("word", "n", F.explode(sides).alias("s")).select("word", "n", "s.*")
    text = F.when(F.col("side") == "start", F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    keyed = keyed.withColumn("key", F.xxhash64("side", text))
    # At most one key in every index_words rows is crowded, so this table stays small.
    crowded = keyed.groupBy("key").count().where(F.col("count") > index_words)
    crowded = crowded.select("key", F.ceil(F.col("count") / index_words).cast("int").alias("parts"))
    keyed = keyed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    keyed = keyed.withColumn("part", F.expr("cast(pmod(xxhash64(word), parts) as int)"))
    # Rows of the grid (words by searches) that the word takes part in.
    grid = """concat(
        transform(sequence(0, parts - 1), i -> struct(part as words, i as searches, true as filed, asks and i = part as asks)),
        transform(filter(sequence(0, parts - 1), i -> asks and i != part), i -> struct(i as words, part as searches, false as filed, true as asks)))"""
    files = max(1, 4 * counted.count() // index_words)
    file = F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(files))).alias("file")
    return keyed.select("side", "parts", file, "word", "n", "half", F.explode(F.expr(grid)).alias("c")).select(
        "side", "parts", "file", "c.words", "c.searches", "word", "n", "half", "c.filed", "c.asks"
    )


def _search_file(rows: pd.DataFrame) -> pd.DataFrame:
    """How many near words each asking word has in one file, and the most frequent of them."""
    backwards = rows["side"].iat[0] == "start"
    rows["read"] = [w[::-1] for w in rows["word"]] if backwards else rows["word"]
    words = rows[rows["filed"]].drop_duplicates("read").sort_values("read", ignore_index=True)
    asking = rows[rows["asks"]].sort_values("read", ignore_index=True)
    found = asking[["word", "n"]].assign(n_near=0, near=None, near_n=None)
    if words.empty or asking.empty:
        return found
    own = asking["read"].isin(words["read"]).to_numpy()
    query, word = WordIndex(words["read"].tolist()).one_letter_away(asking["read"].tolist(), asking["half"].to_numpy(np.int64), own)
    pairs = pd.DataFrame({"query": query, "near": words["word"].to_numpy()[word], "near_n": words["n"].to_numpy()[word]})
    if not backwards:  # words that share the first half too are found from there
        starts = [w[: len(w) - half] for w, half in zip(asking["word"], asking["half"], strict=True)]
        pairs = pairs[np.array([not near.startswith(starts[q]) for q, near in zip(pairs["query"], pairs["near"], strict=True)], bool)]
    best = pairs.sort_values(["query", "near_n", "near"], ascending=[True, False, True]).drop_duplicates("query").set_index("query")
    found["n_near"] = pairs["query"].value_counts().reindex(found.index, fill_value=0)
    return found.assign(near=best["near"].reindex(found.index), near_n=best["near_n"].reindex(found.index).astype("Int64"))


def near_words(counted: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """word, n, n_near, near, near_n for distinct words with their counts n.

    Near words differ by exactly one inserted, deleted or replaced letter; ``near`` is
    the most frequent (of equals the first in code-point order), null if there is none.
    """
    schema = "word string, n long, n_near long, near string, near_n long"
    found = _filed(counted, index_words).groupBy(*FILE).applyInPandas(_search_file, schema)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best")
    merged = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where following ``form`` from each word ends; every round doubles the steps taken.

    Counts rise from form to form, so chains are short and have an end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES_AS_FREQUENT, index_words: int = INDEX_WORDS) -> DataFrame:
    """word, form, root, n, n_near, form_n for every distinct word that is long and frequent enough.

    ``words`` has a row with ``word`` for each occurrence; nulls are left out, and an
    empty table gives no rows. n is the number of occurrences, n_near that of other words
    one letter away. ``form`` is the most frequent of these (of equals the first in
    code-point order) if it has at least ``times`` as many occurrences, else null. ``root``
    is the end of the chain of forms, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    near = near_words(stored(counted.where(F.col("n") >= min_count), "word-counts"), index_words)
    is_form = F.col("near_n") >= times * F.col("n")
    found = stored(near.select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = _last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
