"""The divergence report against a plain count, on texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from shardshift.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, count long, term string"


def made_up_rows():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(600):
        lang, source = rng.choice(["en", "en", "en", "de", None, ""]), rng.choice(["web", "books", "Ärzte", None, "a", ""])
        some = words[:100] if source == "web" else words[50:]
        rows.append((i, rng.choice([" ", "-", "1", "\n"]).join(w.upper() if rng.random() < 0.3 else w for w in rng.choices(some, k=rng.randint(0, 60))), lang, source, 1, "x"))
    rows += [(1000, None, "en", "only-null", 1, "x"), (1001, "", "xx", "p", 1, "x"), (1002, "few words", "xx", "q", 1, "x"), (1003, "a " * 50_000, "en", "web", 1, "x")]
    return rows + rows[:5]


def plain_report(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    report = set()
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        holders = Counter(w for *_, words in mine for w in set(words))
        kept = [w for w, n in holders.items() if n >= min_docs]

        def shares(texts):
            counts = Counter(w for words in texts for w in words)
            total = sum(counts[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}, counts

        everywhere, _ = shares([words for *_, words in mine])
        own = {s: shares([words for _, source, words in mine if source == s]) for s in {d[1] for d in mine}}
        for source, (p, counts) in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), s.encode()) for s, (q, _) in own.items() if s != source]
            terms = [(everywhere[w] - p[w], w.encode()) for w in kept if counts[w] and p[w] > everywhere[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                report |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return report


@pytest.mark.parametrize("bits", [64, 4])
def test_report_equals_a_plain_count(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = [tuple(r) for r in divergence.source_divergence(docs, min_docs=30, top=7, digest_bits=bits).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_report(rows, 30, 7)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
