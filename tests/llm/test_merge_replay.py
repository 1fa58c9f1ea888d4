"""Byte-level encoding against the tokenizer library, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest
import tiktoken

from shardshift.llm import merge_replay

PIECES = ["aaaa", "ab", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "漢字", "нет", "'s", "'ll", "123", "!", "-", "\x00", "\x1c", "　", "ֈ", "࢏", "👍🏽", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=merge_replay.PATTERN, mergeable_ranks=merge_replay.read_ranks(ranks), special_tokens={})


def made_up_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 0x2FF), rng.randint(0x300, 0xD7FF), rng.randint(0xE000, 0x10FFFF)])) for _ in range(30)) for _ in range(1000)]
    return [*texts, "", None, "a" * 50_000, "the" * 20_000, "".join(rng.choice("abcde") for _ in range(60_000)), " " * 5000]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, ranks, library):
    rows = [(i if i % 50 else None, text, b"x") for i, text in enumerate(made_up_texts())]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    found = merge_replay.decode_documents(merge_replay.encode_documents(docs, ranks), ranks).collect()

    def order(row):
        return (row[0] is None, row[0] or 0, bytes(row[1]), bytes(row[2]))

    expected = [(i, np.array(library.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text, _ in rows]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in found), key=order) == sorted(expected, key=order)


def test_lower_ranks_that_a_merge_uncovers_come_first():
    # made up for the test: "bca" and "ab" get their ranks in an order that no training gives
    tokens = [*(bytes([b]) for b in range(256)), b"bca", b"abc", b"ca", b"ab", b"bc"]
    own = {token: rank for rank, token in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=own, special_tokens={})
    pairs = np.array([own.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
    rng = random.Random(5)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(4, 30))) for _ in range(2000)]
    found = merge_replay.merge_pieces([w.encode() for w in words], own, pairs)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode_ordinary(w) for w in words]


def test_no_documents(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert merge_replay.decode_documents(merge_replay.encode_documents(docs, ranks), ranks).count() == 0
