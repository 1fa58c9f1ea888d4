"""What the ready-made corpus queries return, against plain Python over the same documents."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from shardshift.llm import merge_replay, queries
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return Counter((r.doc_id, r.text or "") for r in rows)


def sha(raw):
    return hashlib.sha256(raw).hexdigest()


def same(found, columns, texts, expected):
    """The query's rows equal what ``expected`` makes of each document."""
    rows = Counter(tuple(r[c] for c in columns) for r in found.collect())
    assert rows == Counter((doc_id, *expected(text)) for (doc_id, text), n in texts.items() for _ in range(n))


def test_rule_counts(spark, folder, texts):
    def counts(text):
        words = text.encode().split()
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if line.encode().split())
        return (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))

    found = queries.rule_verdicts(spark, folder)
    same(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], texts, counts)
    assert found.filter("base_failed and kept").count() == 0


def test_benchmark_hits(spark, folder, texts):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item.item_id))
    lengths = {len(w) for w in windows}

    def hits(text):
        words, hit, items = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit |= set(range(i, i + n))
                    items |= found
        return len(words), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit)

    same(queries.benchmark_passages(spark, folder), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], texts, hits)


def test_passage_removals(spark, folder, texts):
    starts = Counter(tuple(w[i:i + 35]) for (_, text), n in texts.items() for w in [text.encode().split()] for i in range(len(w) - 34) for _ in range(n))

    def cut(text):
        words = text.encode().split()
        gone = {i + k for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1 for k in range(35)}
        return len(words), len(gone), sha(b" ".join(w for i, w in enumerate(words) if i not in gone))

    same(queries.passage_removals(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"], texts, cut)


def test_encoded_texts(spark, folder, texts):
    ranks = merge_replay.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=merge_replay.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encoded(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return len(ids), sha(ids.tobytes()), sha(text.encode())

    same(queries.encoded_texts(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], texts, encoded)


def test_held_out_rows_and_shares(spark, folder, texts):
    def part(doc_id, parts):
        return zlib.crc32(str(doc_id).encode()) % parts

    told, scored = queries.document_languages(spark, folder).collect(), queries.document_quality(spark, folder).collect()
    assert all(r.held_out == (part(r.doc_id, 5) == 0) and 0 <= r.score <= 1 for r in told) and len(told) == texts.total()
    assert all(r.held_out == (part(r.doc_id, 3) == 1) and r.predicted == (r.score >= 0.5) for r in scored) and len(scored) == texts.total()
    mixed = queries.source_mix(spark, folder).collect()
    assert all(r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0) for r in mixed) and len(mixed) == texts.total()
