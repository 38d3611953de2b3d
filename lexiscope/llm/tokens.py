"""Token ids of whole texts, encoded inside Spark tasks.

tiktoken merges letters to tokens several times faster than the tokenizers that the
vocabulary files define, but cuts texts by a single pattern and knows no word ends. So
texts are cut as the tokenizer would, with a blank as the end of each word, and tokenizers
that cut otherwise encode their texts themselves.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Byte-level tokenizers keep texts as they are and cut them here.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
BYTE_LEVEL_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Tokenizers with word ends lower texts and drop white space.
_BLANKS = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
LOWER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, _BLANKS, {"type": "Lowercase"}]}
_WORD = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_SPLIT = {"type": "Split", "pattern": _WORD, "behavior": "Removed", "invert": True}
WORDS = {"type": "Sequence", "pretokenizers": [_SPLIT, {**BYTE_LEVEL, "use_regex": False}]}

ENDED_WORD = "[^ ]+ "

# White space other than blanks, what stands apart from the letters beside it, and characters newer than Arrow's patterns.
_OTHER_SPACE = r"[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_APART = r"'(?:s|t|re|ve|m|ll|d)|\pN|[^ \pL\pN]+"
_UNKNOWN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

# A text of so many characters may have more white space in a row than tiktoken takes.
LONG_TEXT = 500_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_TEXT}}}")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letters in which byte-level vocabularies write bytes: printable ones stay, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_ranks(model: dict) -> dict[bytes, int] | None:
    """The ids of a byte-pair model's entries by their bytes, or None if tiktoken could give other ids.

    Entries that end a word end in a blank. tiktoken joins the neighbours that form the
    entry with the lowest id. The model's own merges do the same if their entries are
    numbered in the order of the merges, and each entry's letters merge to that entry.
    """
    if model["type"] != "BPE" or model["dropout"] or model["continuing_subword_prefix"]:
        return None
    letters, word_end = _byte_letters(), model["end_of_word_suffix"]
    blank = letters[ord(" ")]

    def written(entry: str) -> str:
        return entry.removesuffix(word_end) + blank if word_end and entry.endswith(word_end) else entry

    vocabulary = {written(entry): i for entry, i in model["vocab"].items()}
    merges = [(written(a), written(b)) for a, b in model["merges"]]
    if word_end:
        merges = sorted([(letter, blank) for letter in letters.values()], key=lambda pair: vocabulary["".join(pair)]) + merges
    merged = [vocabulary["".join(pair)] for pair in merges]
    same = BPE(vocab=vocabulary, merges=merges)
    if len(vocabulary) < len(model["vocab"]) or merged != sorted(set(merged)) or any(len(same.tokenize(e)) != 1 for e in vocabulary):
        return None
    byte_of = {letter: byte for byte, letter in letters.items()}
    return {bytes(byte_of[letter] for letter in entry): i for entry, i in vocabulary.items()}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(self.tokenizer.to_str())
        cuts = parts["normalizer"], parts["pre_tokenizer"]
        self.ends_words = cuts == (LOWER, WORDS)
        known = cuts in [(LOWER, WORDS), (None, BYTE_LEVEL)] and all(t["special"] for t in parts["added_tokens"])
        ranks = merge_ranks(parts["model"]) if known else None
        pattern = ENDED_WORD if self.ends_words else BYTE_LEVEL_CUTS
        self.encoding = ranks and tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.encoding:
            return [self._whole(text) for text in texts]
        if self.ends_words:
            ready = self._with_word_ends(texts)
        else:
            ready = [None if len(text) >= LONG_TEXT and _LONG_SPACE.search(text) else text for text in texts]
        return [self._whole(text) if cut is None else self._merged(cut) for text, cut in zip(texts, ready, strict=True)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, text: str) -> bytes:
        if len(text) < LONG_TEXT:
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        # slower than a list of ids, but many ids need far less memory
        return self.encoding.encode_to_numpy(text, disallowed_special=()).tobytes()

    def _with_word_ends(self, texts: list[str]) -> list[str | None]:
        """Lowered texts with a blank after each word, run of marks and digit; None where a character is unknown."""
        normalize = self.tokenizer.normalizer.normalize_str
        # The tokenizer lowers each letter alone, so a sigma that ends a word is like any other.
        lowered = [t.replace("Σ", "σ").lower() if unicodedata.is_normalized("NFC", t) else normalize(t) for t in texts]
        column = pa.array([f"{t} " for t in lowered], pa.large_string())
        apart = pc.replace_substring_regex(pc.replace_substring_regex(column, _OTHER_SPACE, " "), _APART, r" \0 ")
        return pc.if_else(pc.match_substring_regex(column, _UNKNOWN), None, apart).to_pylist()


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file."""
    return TextEncoder(path)
