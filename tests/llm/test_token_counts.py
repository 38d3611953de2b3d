import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiscope.llm import token_counts
from lexiscope.llm.tokens import LONG_TEXT, TextEncoder, merge_ranks, tokenizer_file

# Made-up scraps that meet in every order: blanks, line ends, marks, digits, special strings.
SCRAPS = ["word", " ", "  ", "\n", "\t", "don't", "42", "_", "é", "é", "中文", "!", "...", "<|endoftext|>", "<|endof", " ", "\x1c", "😀", "İ", "ς"]


def odd_texts(seed, n=300):
    rng = random.Random(seed)
    return ["".join(rng.choice(SCRAPS) + " " * rng.randrange(2) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(("characters", "batch_bytes"), [(5, 30), (100_000, 1_000_000)])
def test_lengths_equal_the_librarys(name, characters, batch_bytes):
    path = tokenizer_file(name)
    tokenizer, texts = Tokenizer.from_file(path), odd_texts(characters)
    expected = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.text_lengths(texts, path, characters, batch_bytes).tolist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_is_encoded_as_by_the_tokenizer(name):
    encoder = TextEncoder(tokenizer_file(name))
    assert encoder.encoding
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    # each character beside letters, digits, marks, blanks and itself, in made-up texts
    texts = [f"a{c}a 1{c}1 !{c}! {c} {c}{c}  '{c} {c}\u0327\u0301" for c in characters]
    texts += [" " * 3 * LONG_TEXT + "a", "One two\n" * (LONG_TEXT // 4), "it's IT'S 'st ''s !'s ' s don't'"]
    expected = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, ids, e in zip(texts, encoder(texts), expected, strict=True) if np.frombuffer(ids, "<u4").tolist() != e.ids] == []


def test_other_tokenizers_encode_texts_themselves():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    model = json.loads(tokenizer.to_str())["model"]
    assert merge_ranks(model)[b" t"] == tokenizer.token_to_id("Ġt")
    first, second = model["vocab"]["Ġt"], model["vocab"]["Ġa"]
    assert merge_ranks({**model, "vocab": model["vocab"] | {"Ġt": second, "Ġa": first}}) is None


def test_pieces_join_to_the_text():
    for text in ["", "x" * 50, "one two three four", "a\nb" * 30, *odd_texts(7)]:
        pieces = list(token_counts.safe_pieces(text, 6))
        assert "".join(pieces) == text and (text == "" or "" not in pieces)
    assert len(list(token_counts.safe_pieces("one two three four", 6))) > 1


def test_every_row_is_counted(spark):
    long = "some words, and more. " * 20_000
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (None, None, None), (2, "", "x"), (3, long, "x"), (4, "a <|endoftext|>", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=2).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "").ids), n > 2) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []
