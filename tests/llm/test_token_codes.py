import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexiscope.llm import token_codes
from lexiscope.llm.tokens import tokenizer_file


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500), st.data())
def test_any_id_and_any_range_can_be_read(ids, data):
    coded = token_codes.CodedIds(token_codes.encode_ids(np.array(ids, np.uint32)))
    assert len(coded) == len(ids) and coded.between(0, len(ids)).tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert coded.between(start, stop).tolist() == ids[start:stop]
    assert [coded[i] for i in range(start, stop)] == ids[start:stop]


def check_index(rows, found):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start, expected, corpus = 0, [], []
    for doc_id, text in sorted(((d, t) for d, t, *_ in rows), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, corpus = start + len(ids), corpus + ids
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found)
    return corpus


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_codes, "TOKENS_PER_SEGMENT", 50)
    texts = [None, "", "a  b\n\nc ", "word " * 300, "é ß 漢字 \U0001f600", "same text", "same text"]
    rows = [(None if i % 10 == 9 else i * 31 % 50, text, "x") for i, text in enumerate(texts * 5)]
    token_codes.write_token_files(docs_df(spark, rows).repartition(3), tokenizer_file("byte_bpe_50k.json"), f"{scratch}/ids")
    segments = token_codes.read_token_files(spark, f"{scratch}/ids")
    corpus = check_index(rows, token_codes.stored_documents_index(segments).collect())
    assert segments.count() > 5
    for position in (0, 1, 49, 50, 51, len(corpus) // 2, len(corpus) - 1):
        assert token_codes.token_at(segments, position) == corpus[position]
    with pytest.raises(IndexError):
        token_codes.token_at(segments, len(corpus))


def test_empty_table(spark, scratch):
    token_codes.write_token_files(docs_df(spark, []), tokenizer_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert token_codes.stored_documents_index(token_codes.read_token_files(spark, f"{scratch}/none")).collect() == []


def test_stored_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    check_index(rows, token_codes.encoded_documents(spark, f"{data_dir}/sf0.001").collect())
