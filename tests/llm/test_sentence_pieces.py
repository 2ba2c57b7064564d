"""SentencePiece round trips against the library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from graincheck.llm.sentence_pieces import PieceCodec, encode_and_decode

ODD = [None, "", " ", "  two  spaces ", "▁", "naïve 中文 😀 हिन्दी \x00 <s> <0x0A>\n\tend", "²..»", "a" * 30_000, "word " * 20_000, " " * 50]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_whole_texts_equal_the_library(spark, model, library):
    docs = spark.createDataFrame([(text, "x") for text in [*ODD, ODD[5]]], "text string, tokens string")
    for row in docs.select("text", encode_and_decode("text", model).alias("coded")).collect():
        if row["text"] is None:
            assert row["coded"]["tokens"] is None and row["coded"]["decoded"] is None
            continue
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        assert np.frombuffer(row["coded"]["tokens"], dtype="<u4").tolist() == ids
        assert row["coded"]["decoded"] == library.decode(ids)
    assert docs.where("false").select(encode_and_decode("text", model)).collect() == []


def test_random_texts_and_ids_equal_the_library(model, library):
    codec, pick = PieceCodec(model), random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice('abcdeinrst   ▁.,²0"»é\n😀') for _ in range(pick.randrange(30)))
        assert np.frombuffer(codec.encode(text), dtype="<i4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        ids = [pick.choice([pick.randrange(3, 259), pick.randrange(32_000), 0, 1, 2, 259]) for _ in range(pick.randrange(8))]
        assert codec.decode(np.array(ids, dtype="<i4").tobytes()) == library.decode(ids)
