"""Encoding, decoding and token files against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statmart.llm import byte_bpe, token_files

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(FOLDER, byte_bpe.RANKS_FILE), encoding="ascii") as lines:
        return byte_bpe.parse_ranks(lines)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(params=["small", "odd", "empty"])
def docs(request, spark, small_dir, odd_docs):
    return {"small": lambda: spark.read.parquet(f"{small_dir}/documents.parquet"), "odd": lambda: odd_docs,
            "empty": lambda: odd_docs.limit(0)}[request.param]()


def test_encoding_matches_the_library(spark, folder_of, docs, library):
    rows = byte_bpe.run_byte_bpe(spark, folder_of(documents=docs)).collect()
    expected = Counter()
    for d in docs.collect():
        ids = library.encode_ordinary(d.text or "")
        expected[(d.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256((d.text or "").encode()).hexdigest())] += 1
    assert Counter(map(tuple, rows)) == expected


def test_any_text_is_encoded_like_the_library(ranks, library):
    encoder = byte_bpe.Encoder(ranks)
    alphabet = st.sampled_from(list("aAeéthing  \n\t\x1c\x85 　'sd.1漢😀ß_"))

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet, max_size=60))
    def check(text):
        assert encoder([text])[0].tolist() == library.encode_ordinary(text)
    check()


def test_decoding_waits_for_cut_characters():
    tokens = {i: bytes([i]) for i in range(256)}
    data = "é漢😀".encode()
    assert list(byte_bpe.decode_stream([[b] for b in data], tokens)) == ["", "é", "", "", "漢", "", "", "", "😀", ""]
    assert "".join(byte_bpe.decode_stream([[0xF0, 0x9F], [0x41]], tokens)) == "�A"


def test_stored_ids_are_decoded(spark):
    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    docs = spark.createDataFrame([(1, "naïve 漢字 text"), (2, None)], "doc_id long, text string")
    ids = byte_bpe.encode_texts(docs, path)
    assert {r.doc_id: r.decoded for r in byte_bpe.decode_ids(ids, path).collect()} == {1: "naïve 漢字 text", 2: ""}


def test_token_files_match_the_library(spark, folder_of, docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    rows = token_files.run_token_files(spark, folder_of(documents=docs)).collect()
    found = docs.collect()
    found.sort(key=lambda d: (d.doc_id is not None, d.doc_id or 0, d.text is not None, (d.text or "").encode()))
    start, expected = 0, []
    for d in found:
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0]
        expected.append((d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected


@given(st.lists(st.one_of(st.just(0), st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**60 - 1)),
                max_size=700))
def test_packed_values_come_back(values):
    words = token_files.pack(np.array(values, np.uint64))
    assert token_files.unpack(words, len(values)).tolist() == values


@pytest.fixture(scope="module")
def tokenizer_text():
    with open(os.path.join(FOLDER, token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_words_are_merged_without_encoding_each_as_a_text(tokenizer_text):
    """Made-up words, each with and without a mark behind it."""
    encoder, given_texts = token_files.new_encoder(tokenizer_text), []
    encode = encoder.encode
    encoder.encode = lambda texts: given_texts.extend(texts) or encode(texts)
    words = [f"{a}{b}{c}" for a in ("ba", "ßo", "Ki") for b in ("lu", "né", "to", "ri") for c in ("mix", "ǆa", "s", "wen")]
    text = "First " + " ".join([*words, *(word + mark for word in words for mark in (".", "'s", ",\n"))])
    library = Tokenizer.from_str(tokenizer_text)
    assert encoder([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(given_texts) < 10


def test_any_text_gets_the_ids_of_the_tokenizer(tokenizer_text):
    encoder, library = token_files.new_encoder(tokenizer_text), Tokenizer.from_str(tokenizer_text)
    alphabet = st.sampled_from(list("aAeéthing    \n\t\x1c\x85\xad\u0301 　'sd.1漢😀ß_×ŋɐʰ"))

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet, max_size=60))
    def check(text):
        assert encoder([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    check()
