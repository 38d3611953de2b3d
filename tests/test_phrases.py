"""Phrase files: line numbers over many files and splits, exact line ends."""

import random
import re

import pytest

from lexiscope.sources.phrases import phrase_argument, read_phrase_files


def lines_of(files):
    """The lines of the files' texts in name order."""
    found = []
    for name in sorted(files):
        lines = re.split("\r\n|\r|\n", files[name])
        found += lines[:-1] if lines[-1] == "" else lines
    return list(enumerate(found, 1))


def write_files(folder, files):
    for name, text in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(text.encode())


def read(spark, path):
    return [tuple(r) for r in read_phrase_files(spark, path).orderBy("line_no").collect()]


def test_every_line_end_and_mark(spark, scratch):
    files = {
        "b.txt": "﻿travel in Chad\r\n\r\ntravel in Peru \rone\r\r\ntwo\n\n",
        "a.txt": "last end missing",
        "c d.txt": "\r",
        "c!+%20.txt": "﻿﻿\n﻿",
        "e.txt": "",
        "f.txt": "x\r\n\r",
    }
    write_files(scratch, files)
    assert read(spark, scratch) == lines_of(files)
    assert read(spark, f"{scratch}/b.txt") == lines_of({"b.txt": files["b.txt"]})


@pytest.mark.parametrize("split_bytes", ["50b", "1m"])
def test_numbers_go_on_over_splits_and_files(spark, scratch, split_bytes):
    rng = random.Random(4)
    parts = ["travel in Chad", "\n", "\r\n", "\r", "", " ", "﻿", "Côte", "x" * 120]
    files = {f"part-{i:03}": "".join(rng.choice(parts) for _ in range(200)) for i in rng.sample(range(100), 12)}
    write_files(scratch, files)
    conf = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert read(spark, scratch) == lines_of(files)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_single_phrase(spark):
    assert [tuple(r) for r in phrase_argument(spark, "travel in Mali").collect()] == [(1, "travel in Mali")]
