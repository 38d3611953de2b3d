"""Find licence notices in documents by how well known wordings compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.storage import documents

GNU = [
    ("GPL", "General Public License", "2.0", "2"),
    ("GPL", "General Public License", "3.0", "3"),
    ("LGPL", "Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0", "3"),
    ("AGPL", "Affero General Public License", "3.0", "3"),
]
GNU_DATES = ["June 1991", "29 June 2007", "February 1999", "29 June 2007", "19 November 2007"]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Licences (SPDX identifiers) and wordings that grant them: short notices, source headers, and the telling sentences and titles of licence texts.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *(
        (f"{short}-{version}", f"free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {number} of the License")
        for short, name, version, number in GNU
    ),
    *((f"{short}-{version}", f"GNU {name} Version {number}, {date}") for (short, name, version, number), date in zip(GNU, GNU_DATES, strict=True)),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"Licensed under a Creative Commons {name} 4.0 International License.") for kind, name in CREATIVE_COMMONS.items()),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("proprietary", "All rights reserved."),
]
# Words that only notices are likely to have; text without any is not compressed.
CUES = r"licen[cs]e|copyright|©|rights reserved|permission is hereby|permission to use|redistribution and use|redistribute it|endorse or promote|public domain"
# A licence named without "under" counts only in a title or the like, at most so many times as long as the wording.
LONGEST_TITLE = 2
# Words around a licence's name that notices vary freely.
OPENINGS = frozenset("this work is was software project document text released licensed distributed available published made under the terms of and a".split())

# Ends of candidate blocks: lines without words, sentence ends, and line ends before a new notice. Other line ends only wrap a text.
_SENTENCES = re.compile(
    r"\n(?:[^\w\n©]*\n)+"
    r"|(?<=[.!?])[^\S\n]*\n"
    r"|\n(?=[^\w\n©]*(?:©|(?:Copyright|Licensed|Released|All rights reserved|Permission|Redistribution|This work)\b))"
    r"|(?<=[.!?])\s+(?=[^\W\d_a-z]|©)"
)
_WORD = re.compile(r"\w+")


def _wrapped(words: str) -> str:
    """A pattern for words between which a line end and the next line's comment mark may stand."""
    return words.replace(" ", r"[^0-9A-Za-z]{1,40}")


_WRAPPED_CUES = _wrapped(CUES)
# Both BSD licences open alike. One that has the second condition but not the third is the shorter one.
_BSD_OPENING, _BSD_SECOND, _BSD_THIRD = (
    re.compile(_wrapped(words), re.IGNORECASE) for words in ("redistribution and use in source", "in binary form must reproduce", "endorse or promote")
)
# The words of each wording that no notice may leave out.
_NEEDED = [set(_WORD.findall(wording.lower())) - OPENINGS for _, wording in WORDINGS]


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    """A compressor without dictionary, and one with each wording as its raw dictionary."""
    plain = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=False, write_dict_id=False)
    raw = [zstandard.ZstdCompressionDict(w.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, w in WORDINGS]
    return zstandard.ZstdCompressor(compression_params=plain), [zstandard.ZstdCompressor(compression_params=plain, dict_data=d) for d in raw]


def size_reductions(block: str) -> list[tuple[float, int]]:
    """How much smaller each wording makes the compressed block, and its index; the largest first."""
    data = block.lower().encode("utf-8", "surrogatepass")
    alone, known = _compressors()
    size = len(alone.compress(data))
    return sorted(((1 - len(c.compress(data)) / size, -i) for i, c in enumerate(known)), reverse=True)


def differences(wording: str, block: str) -> tuple[list[str], list[str]]:
    """Words that the block lacks, and words that it has between those of the wording.

    Opening words that stand apart, earlier in the sentence, are not taken for those of the wording.
    """
    a, b = (_WORD.findall(t.lower()) for t in (wording, block))
    same = [m for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks() if m.size]
    gaps = [b[m.b + m.size : following.b] for m, following in pairwise(same)]
    apart = 0
    for i, gap in enumerate(gaps):
        if not OPENINGS.issuperset(a[same[i].a : same[i].a + same[i].size]):
            break
        if not OPENINGS.issuperset(gap):
            apart = i + 1
    met = {i for m in same[apart:] for i in range(m.a, m.a + m.size)}
    return [word for i, word in enumerate(a) if i not in met], [word for gap in gaps[apart:] for word in gap]


def notices(text: str) -> list[tuple[int, str, str | None, float, list[str], list[str]]]:
    """Each candidate block's place, text, licence (null if none is confirmed), reduction and wording differences."""
    found, start, cue = [], 0, re.compile(_WRAPPED_CUES, re.IGNORECASE)
    for end in [*(m.span() for m in _SENTENCES.finditer(text)), (len(text), len(text))]:
        block = text[start : end[0]]
        if cue.search(block):
            best, words = None, set(_WORD.findall(block.lower()))
            for reduction, index in size_reductions(block):
                if best and not _NEEDED[-index] <= words:
                    continue
                licence, wording = WORDINGS[-index]
                lacks, adds = differences(wording, block)
                confirmed = OPENINGS.issuperset(lacks + adds) and ("under" not in lacks or len(block) <= LONGEST_TITLE * len(wording))
                if confirmed or best is None:
                    best = (start, block, licence if confirmed else None, reduction, lacks, adds)
                if confirmed:
                    break
            found.append(best)
        start = end[1]
    return _with_bsd_told_apart(text, found)


def _with_bsd_told_apart(text: str, found: list[tuple]) -> list[tuple]:
    """The same notices, with BSD openings named by the conditions up to the next opening."""
    end = len(text)
    for i in reversed(range(len(found))):
        place, block, licence, *rest = found[i]
        if licence == "BSD-3-Clause" and _BSD_OPENING.search(block):
            if _BSD_SECOND.search(text, place, end) and not _BSD_THIRD.search(text, place, end):
                found[i] = (place, block, "BSD-2-Clause", *rest)
            end = place
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, place, block, license, reduction, lacks, adds: a row for every block that may be a notice.

    Whole texts are searched. ``license`` is null where no wording is confirmed; the
    other columns then describe the closest one. Of equally good wordings the first in
    ``WORDINGS`` counts. Documents without candidates have no row.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, *notice) for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True) for notice in notices(text)]
            out = pd.DataFrame(rows, columns=["doc_id", "place", "block", "license", "reduction", "lacks", "adds"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    schema = "doc_id long, place long, block string, license string, reduction double, lacks array<string>, adds array<string>"
    candidates = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("text").rlike(f"(?iu){_WRAPPED_CUES}"))
    return candidates.mapInPandas(scan, schema)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the stored documents."""
    return scan_licenses(documents(spark, root))
