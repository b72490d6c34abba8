"""Encoding equals the public tokenizer library, and decoding gives the text back."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no rank file")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as f:
        return bpe.Codec(f.read())


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("'strevlmd  \n\t　 1²é漢!"), st.characters(exclude_categories=["Cs"])), max_size=80), max_size=5))
def test_ids_equal_the_library(codec, library, texts):
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_long_pieces(codec, library):
    text = "ab" * 5000 + " " + "x" * 3000 + "ß" * 70
    assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_few_kept_pieces_give_the_same_ids(library):
    with open(RANKS, "rb") as f:
        own = bpe.Codec(f.read())
    own.tokens.size = 20
    for i in range(60):
        text = " ".join(f"word{chr(97 + n % 26)}{n}" for n in range(i, i + 15))
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)
        assert len(own.tokens) <= 20 and len(own.tokens.older) <= 20


def test_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Hello there", "z")], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode_documents(df, RANKS, decoded="back").collect()}
    assert bytes(rows[1].ids) == bytes(rows[2].ids) == b"" and bytes(rows[3].back) == b"Hello there"
    again = bpe.decode_documents(bpe.encode_documents(df, RANKS), RANKS).where("doc_id = 3").first()
    assert bytes(again.decoded) == b"Hello there"
    assert bpe.encode_documents(df.limit(0), RANKS).count() == 0


def test_piece_ends_decode_any_part(spark, codec, library):
    texts = ["", "It's 12 o'clock,  isn't it?", "ab" * 40 + "漢字 é"]
    for text, (ids, ends) in zip(texts, codec.encode_pieces(texts), strict=True):
        cuts = np.frombuffer(ends, "<u4").tolist()
        parts = [codec.decode(ids[4 * a : 4 * b]).decode() for a, b in zip([0, *cuts], cuts, strict=False)]
        assert parts == codec.splitter.split([text])[0] and codec.decode(ids, ends).decode() == text
    df = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    encoded = bpe.encode_documents(df, RANKS, ends="ends")
    rows = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_documents(encoded, RANKS, ends="ends").collect()}
    assert rows == dict(enumerate([*texts, ""]))
