import time
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexiscope.llm import packing
from lexiscope.llm.packing_plan import packing_plan
from lexiscope.llm.tokens import encoder, tokenizer_file


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


ODD_TEXTS = [None, "", " ", "a  b \n c", "x " * 3000, "one\0two three", "don't stop 12 34", "a b" * 700, "é ü\n\nß", "same", "same"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_kept_by_the_encoder_change_no_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [t or "" for t in ODD_TEXTS] * 2
    for text, ids in zip(texts, encoder(tokenizer_file(name))(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aBc9,.!_' \n\t\r\x85\u0301\u030cJΣσßİ漢\0"), max_size=40), max_size=5))
@example(texts=[" . ", "a , b .\nc"])
def test_any_text_is_encoded_as_by_the_tokenizer(name, texts):
    tokenizer = encoder(tokenizer_file(name)).tokenizer
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer_file(name))(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_plans_use_each_length_exactly(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=65)
    plan = packing_plan(histogram)
    used = np.zeros(65, int)
    for pattern, times in plan:
        assert sum(pattern) <= 64 and times > 0
        np.add.at(used, list(pattern), times)
    assert used.tolist() == histogram.tolist()


def test_plans_come_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(1).integers(20, 400, 3000)
    plan = packing_plan(np.bincount(lengths, minlength=513))
    assert sum(times for _, times in plan) <= -(-lengths.sum() // 512) + 1


def check_packed(rows, capacity, packed):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            some = np.array(ids[at : at + capacity], "<u4").tobytes()
            expected.append((doc_id, piece, at, len(some) // 4, zlib.crc32(some)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in packed)
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_packs_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_RANK_GROUP", 3)
    rows = [(i if i % 9 else None, text, "kept") for i, text in enumerate(ODD_TEXTS * 6)]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]
    packed = packing.pack_documents(docs_df(spark, rows), tokenizer_file("word_bpe_49k.json"), 256, keep_ids=True)
    found = packed.select(*columns).collect()
    assert check_packed(rows, 256, found) <= 1.03 * sum(r.length for r in found) / 256
    assert all(len(r.ids) == 4 * r.length for r in found)


def test_empty_table_packs_nothing(spark):
    assert packing.pack_documents(docs_df(spark, []), tokenizer_file("word_bpe_49k.json")).collect() == []


def test_stored_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    check_packed(rows, 2048, packing.packed_documents(spark, f"{data_dir}/sf0.001").collect())


def test_equal_lengths_are_planned_at_once():
    histogram = np.zeros(2049, np.int64)
    histogram[600] = 10_000_000
    started = time.monotonic()
    plan = packing_plan(histogram)
    assert sum(times for _, times in plan) == 3_333_334 and time.monotonic() - started < 5
