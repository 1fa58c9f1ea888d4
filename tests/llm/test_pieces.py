"""Encoding by pieces against the tokenizer library, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shardshift.llm.token_files import PieceEncoder

PARTS = [*"aàZß .,'s<|>09\n\n\t  ;&-?­İſŉÿ×÷日é\r", "<|endoftext|>", " the", "'ll", "ing", ".\nA"]


@pytest.fixture
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids(path: str, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
    tokenizer = tokenizer or Tokenizer.from_file(path)
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_have_the_ids_of_whole_texts(path):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(5000)] + ["\n".join(["Gruß.", "b"] * 5000)]
    assert PieceEncoder(path).encode(texts) == ids(path, texts)


def test_new_words_go_straight_to_the_merges(path):
    encoder = PieceEncoder(path)
    encoder.pieces["\n"], encoder.pieces.tokenizer = ids(path, ["\n"])[0], None
    texts = ["Größe, unheard; of!", "one.\nTwo\nthree"]
    assert encoder.encode(texts) == ids(path, texts)


def test_added_tokens_within_words_are_found(path):
    encoder = PieceEncoder(path)
    encoder.tokenizer.add_tokens(["nhear"])
    encoder.pieces = type(encoder.pieces)(encoder.tokenizer)
    texts = ["Unheard, unheard"]
    assert encoder.encode(texts) == ids(path, texts, encoder.tokenizer) != ids(path, texts)
