"""Byte-pair encoding against the tokenizers library, on texts made up here."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from waybill.llm.byte_pairs import BytePairEncoder, decode_texts, encode_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = ["", None, " ", "Hello world, it's 3.5% off!  \n\n next", "a<|endoftext|> b<|endoftext|>", "<|endoftext|>",
         "x" * 3000, "ab" * 40 + " unquestionably" * 5, "Crème brûlée straße \u0085 İstanbul ΣΑΣ 東京 👩‍👩‍👧",
         "\x00\x01 \t\ttabs\r\n", "antidisestablishmentarianism" * 4, "՘ \U00032000x\U000323b0 1\U00032000",
         "Hello world, it's 3.5% off!  \n\n next", "  lead", "trail   ", "word " * 20000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def test_encoding_and_decoding_equal_the_library(spark, library):
    rows = [(i, t, "kept apart", [1]) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids array<int>").repartition(3)
    encoded = encode_texts(docs, TOKENIZER)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in decode_texts(encoded, TOKENIZER).collect()}
    assert len(ids) == len(texts) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert ids[i] == library.encode(text or "", add_special_tokens=False).ids
        assert texts[i] == (text or "")


def test_random_words_of_every_length(library):
    draw = random.Random(7)
    letters = "aeinrst'é 東0\n"
    texts = ["".join(draw.choices(letters, k=draw.randrange(1, 150))) for _ in range(3000)]
    texts += ["".join(draw.choices("aeinrst", k=k)) for k in range(1, 200)]
    packed = BytePairEncoder(TOKENIZER, max_bytes=1).packed(texts)
    for text, ids in zip(texts, packed):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode_as_in_the_library(spark, library):
    draw = random.Random(8)
    rows = [(i, draw.choices(range(50257), k=i)) for i in range(60)] + [(60, None)]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    for r in decode_texts(df, TOKENIZER).collect():
        assert r.text == library.decode(rows[r.doc_id][1] or [], skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(docs, TOKENIZER), TOKENIZER).collect() == []
