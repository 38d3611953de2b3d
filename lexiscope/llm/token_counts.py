"""How many tokens each whole text has, without keeping the tokens.

Texts enter an Arrow function and only their lengths come back. Long texts are cut
where the tokenizer cuts anyway, and the pieces are encoded in batches of about
equal bytes, so neither one long text nor many of them need much memory at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiscope.llm.storage import documents
from lexiscope.llm.tokens import encoder, tokenizer_file

TOKEN_LIMIT = 1024
PIECE_CHARACTERS = 100_000
BATCH_BYTES = 1_000_000

# Before a single blank or line end between two words no token goes on.
_SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n]\w)")


def safe_pieces(text: str, characters: int = PIECE_CHARACTERS) -> Iterator[str]:
    """The text in pieces that are encoded alike alone and together.

    A piece has about the given length; it is longer where the text has no safe
    place to cut.
    """
    start = 0
    while len(text) - start > characters and (cut := _SAFE_CUT.search(text, start + characters)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _with_special_strings(path: str) -> tuple[Tokenizer, re.Pattern]:
    """The tokenizer as its file defines it, and a pattern of the strings that it reads as special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    strings = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, re.compile("|".join(strings) or r"(?!)")


def text_lengths(texts: list[str], path: str, characters: int = PIECE_CHARACTERS, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """The number of tokens of each text, as the tokenizer of the file counts them by default."""
    tokenizer, special = _with_special_strings(path)
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in safe_pieces(text, characters)]
    batch = np.cumsum([len(piece.encode()) for _, piece in pieces]) // batch_bytes
    cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1), len(pieces)]
    lengths = np.zeros(len(texts), np.int64)
    for start, end in pairwise(cuts):
        plain = [(i, piece) for i, piece in pieces[start:end] if not special.search(piece)]
        for (i, _), ids in zip(plain, encoder(path)([piece for _, piece in plain]), strict=True):
            lengths[i] += len(ids) // 4
        for i, piece in pieces[start:end]:
            if special.search(piece):
                lengths[i] += len(tokenizer.encode(piece, add_special_tokens=False))
    return lengths


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit of every whole text, one row for each row of ``docs``.

    ``tokenizer`` is a vocabulary file whose tokenizer cuts texts before blanks. A null
    text is empty and has no tokens; special strings inside a text count as their one
    token; nothing is added, cut off or padded. Null and repeated ids are kept as they are,
    other columns are left out, and an empty table gives no rows.
    """

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_lengths(texts.to_pylist(), tokenizer))

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the stored documents, and which exceed 1024 tokens."""
    return count_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
