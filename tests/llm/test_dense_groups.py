"""A large group of near copies, made up for this test."""

import random

from shardshift.llm import similar_sets


def test_dense_group_is_joined_without_all_its_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = []
    for _ in range(300):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 4)):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(words)
    sets = [{tuple(t[i:i + 3]) for i in range(148)} for t in texts]
    groups = list(range(300))
    for b in range(300):
        for a in range(b):
            if groups[a] != groups[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]

    compared = []
    pairs_apart = similar_sets.pairs_apart

    def counted(*args):
        pairs = pairs_apart(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar_sets, "pairs_apart", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = similar_sets.similar_documents(docs, 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups))
    assert sum(compared) < 300


def test_near_misses_take_no_further_rounds(spark, monkeypatch):
    """Most texts of this group, made up for the test, are just too unlike to link."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = []
    for changed in [1] * 60 + [3] * 240:
        words = list(base)
        for at in rng.sample(range(150), changed):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(words)
    sets = [{tuple(t[i:i + 5]) for i in range(146)} for t in texts]
    groups = list(range(300))
    for b in range(300):
        for a in range(b):
            if groups[a] != groups[b] and 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]

    rounds = []
    components = similar_sets.connected_components
    monkeypatch.setattr(similar_sets, "connected_components", lambda edges: rounds.append(1) or components(edges))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = similar_sets.similar_documents(docs, 5, 88).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups))
    assert len(set(groups)) > 100
    assert len(rounds) <= 2
