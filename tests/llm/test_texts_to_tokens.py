import os
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cirrus.llm import bpe
from tests.llm.conftest import ODD_ROWS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    return bpe.BytePairEncoder(definition), bpe.BytePairDecoder(definition), Tokenizer.from_file(PATH)


def same(both, text):
    own, back, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    encoded = own.encode(text)
    return np.frombuffer(encoded, "<u4").tolist() == ids and back.decode(encoded) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from("aaabbc  \n\t'sé!1"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60))
def test_any_text_encodes_as_the_library_does(both, text):
    assert same(both, text)


def test_repeats_blanks_and_special_tokens(both):
    for text in ["a" * 999, " " * 77 + "x", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endo", "\r\n\r\n 　x", *(t or "" for _, t, _ in ODD_ROWS)]:
        assert same(both, text)


def test_every_kind_of_white_space(both):
    spaces = [chr(c) for c in range(sys.maxunicode) if chr(c).isspace()] + list("​᠎﻿")
    assert all(same(both, f"a{s}{s}b {s}1") for s in spaces)


def test_random_vocabulary_strings(both):
    tokens, chance = list(both[0].spelled.values()), random.Random(5)
    for _ in range(1500):
        assert same(both, b"".join(chance.choices(tokens, k=4)).decode("utf-8", "ignore"))


def test_new_words_need_fewer_than_two_pair_tests_a_token():
    class Counted(dict):
        asked = 0

        def __getitem__(self, pair):
            self.asked += 1
            return apart[pair]

    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    apart, encoder.compatible = encoder.compatible, Counted()
    chance = random.Random(7)
    words = ["".join(chance.choices(["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"], k=5)) for _ in range(2000)]
    tokens = sum(len(encoder.encode(word)) // 4 for word in words)
    assert 0 < encoder.compatible.asked < 2 * tokens


def test_columns_round_trip(spark, odd_docs, no_docs):
    codec = bpe.BytePairCodec(spark, PATH)
    rows = odd_docs.withColumn("ids", codec.encode("text"))
    for row in rows.withColumn("back", codec.decode("ids")).select("text", "back", bpe.token_count("ids").alias("n"), "ids").collect():
        assert row["back"] == (row["text"] or "") and row["n"] == len(row["ids"]) // 4
    assert no_docs.select(codec.encode("text")).count() == 0
