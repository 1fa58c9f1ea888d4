"""The corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardshift.llm import (anomaly_rules, archives, decontamination, languages, licenses, mixing, quality_trees, repeated_passages,
                            similar_sets, token_files)
from shardshift.llm.license_texts import LICENSE_TEXTS
from shardshift.session import new_folder

DOCS = "doc_id long, text string, lang string, source string, size int, kept_key string"


def made_up_rows():
    """Random prose with copies, near copies, a shared passage, and odd rows: NULLs, blanks, repeated rows, a long text."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 160))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(50))
    near = [prose[0].split() + words[:40]] * 6
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in x) for x in near]
    texts = prose + prose[:8] + near + [f"{p}\n{passage} {q}" for p, q in zip(prose[10:14], prose[20:24])]
    texts += [None, "", " \t\n", "one", "Two Words", "two words", "same " * 300, " ".join(rng.choice(words) for _ in range(20_000))]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3]], passage


@pytest.fixture(scope="module")
def corpus(spark):
    rows, passage = made_up_rows()
    return rows, passage, spark.createDataFrame(rows, DOCS)


def words_of(text):
    return (text or "").encode().split()


def test_repeated_passages_match_brute_force(corpus):
    rows, _, docs = corpus
    window, starts = 35, {}
    for n, (_, text, *_) in enumerate(rows):
        w = words_of(text)
        for i in range(len(w) - window + 1):
            starts.setdefault(tuple(w[i:i + window]), []).append((n, i))
    covered = {(n, i + k) for places in starts.values() if len(places) > 1 for n, i in places for k in range(window)}
    expected = sorted((row[0], len(words_of(row[1])), b" ".join(w for i, w in enumerate(words_of(row[1])) if (n, i) not in covered).decode()) for n, row in enumerate(rows))
    found = sorted((r.doc_id, r.n_words, r.kept) for r in repeated_passages.remove_repeats(docs, window).collect())
    assert found == expected


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(corpus, words, percent):
    rows, _, docs = corpus
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in words_of(text)]
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = similar_sets.similar_documents(docs, words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((i, len(sets[i]), group[i]) for i, *_ in rows)


def test_benchmark_passages_are_found_whole_and_with_slack(spark, corpus):
    rows, passage, docs = corpus
    benchmark = spark.createDataFrame([(1, passage.upper()), (2, "Two, words!"), (3, None), (4, "nowhere to be found"), (5, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    holders = [i for i, text, *_ in rows if passage in (text or "")]
    assert len(holders) == 4 and all(found[i].item_ids == ["1", "5"] and found[i].n_hit == 50 for i in holders)
    assert {i for i, r in found.items() if r.item_ids == ["2"]} == {i for i, text, *_ in rows if (text or "").lower() == "two words"}
    swapped = passage.split()
    swapped[4], swapped[5] = swapped[5], swapped[4]
    one = spark.createDataFrame([(1, " ".join(swapped[:10]))], "doc_id long, text string")
    assert decontamination.find_passages(one, benchmark).first().n_hit == 0
    assert decontamination.find_passages(one, benchmark, slack=2).first().n_hit > 0


def test_slack_finds_rare_neighbours_that_swapped_places(spark):
    # made up for the test: "d" and "e" are the rarest words
    docs = spark.createDataFrame([(1, "x a b c e d f y"), (2, "x a b c d e f y"), (3, "a b c f a b c f"), (4, "e b c d a f"), (5, "e d f a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    found = {r.doc_id: r.n_hit for r in decontamination.find_passages(docs, benchmark, length=6, slack=1).collect()}
    assert found == {1: 6, 2: 6, 3: 0, 4: 0, 5: 0}


def test_mix_meets_targets_and_keeps_columns(corpus):
    rows, _, docs = corpus
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows) and plan == mixing.mixing_plan(docs).collect()
    assert all(r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6 for r in plan)
    targets = {(r.source_size, r.target) for r in plan}
    assert abs(sum(t for _, t in targets) - sum(r.size for r in plan)) < 1e-6
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_targets_equal_a_plain_loop_on_ties(spark):
    rng = random.Random(4)
    for sizes in ([10, 20, 30], [10, 21, 30], [5, 5, 5, 5], [0, 0, 7], [0], [1, 100, 3, 3, 40, 1], *([rng.randint(0, 12) for _ in range(rng.randint(1, 7))] for _ in range(12))):
        weights, limits, left, open_ones = [i % 3 + 1 for i in range(len(sizes))], [3 * s for s in sizes], float(sum(sizes)), set(range(len(sizes)))
        expected = [0.0] * len(sizes)
        while open_ones:
            level = left / sum(weights[i] for i in open_ones)
            full = {i for i in open_ones if limits[i] < level * weights[i] - 1e-9}
            for i in full or open_ones:
                expected[i] = limits[i] if full else level * weights[i]
            left -= sum(expected[i] for i in full)
            open_ones -= full or open_ones
        found = mixing.source_rates(spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, size long"))
        assert [r.target for r in found.orderBy("source").collect()] == pytest.approx(expected), sizes


def test_columns_named_like_those_of_the_operators_do_no_harm(spark, corpus):
    names = ["key", "places", "words", "term", "position", "start", "rate", "target", "size", "node", "group", "ids", "starts", "n_words", "lang_pred"]
    docs = corpus[2].select("doc_id", "text", "lang", "source", *[F.lit("x").alias(n) for n in names])
    benchmark = spark.createDataFrame([(1, corpus[1])], "item_id long, text string")
    assert decontamination.find_passages(docs, benchmark).filter("n_hit > 0").count() == 4
    for kept in (decontamination.without_passages(docs, benchmark), mixing.mix(docs), similar_sets.one_of_each_group(docs), languages.in_known_language(docs)):
        assert kept.columns == docs.columns and kept.count() > 0
    assert repeated_passages.remove_repeats(docs).count() == mixing.mixing_plan(docs).count() == docs.count()


def test_token_files_give_back_every_id(spark, corpus):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows, _, docs = corpus
    folder = new_folder(spark, "tokens")
    found = token_files.read_tokens(token_files.write_tokens(docs, folder, path, 2, file_tokens=5000), folder).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    texts = {i: t or "" for i, t, *_ in rows}
    assert [r.doc_id for r in found] == sorted(i for i, *_ in rows)
    for r in found:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, r.ids, r.ids_crc32) == (at, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_licences_match_after_normalisation(spark):
    text = "Copyright (c) 2020 Someone\n" + LICENSE_TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence")
    docs = spark.createDataFrame([(1, text), (2, LICENSE_TEXTS["ISC"]), (3, "Under the MIT license."), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert found == {1: "MIT", 2: "ISC", 3: None, 4: None, 5: None}


def test_licence_files_match_with_and_without_titles(spark):
    # made up for the test: licence files as projects ship them
    mit, bsd, apache = (LICENSE_TEXTS[x] for x in ("MIT", "BSD-3-Clause", "Apache-2.0"))
    texts = {"MIT": ["The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n" + mit, "# MIT Licence\r\n\r\nCopyright Someone\r\n" + mit],
             "BSD-3-Clause": ["BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n" + bsd],
             "Apache-2.0": [apache, apache[apache.index("TERMS AND"):], apache[:apache.index("APPENDIX")]],
             **{x: [LICENSE_TEXTS[x]] for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")},
             None: ["MIT License", "All rights reserved.", "license " * 50_000, "The MIT License\n" + mit + "Not for sale."]}
    rows = [(i, text, name) for i, (name, text) in enumerate((name, text) for name, given in texts.items() for text in given)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert found == {i: name for i, _, name in rows}


def test_archives_give_back_pages_and_revisits(spark):
    body = "<p>é</p>" * 40
    pages = spark.createDataFrame([(3, "http://a/ b", body), (1, None, body), (2, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (None, "http://f", body)],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    index = archives.write_archives(pages, folder, frame_bytes=500)
    found = {r.page_id: r for r in archives.read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)}
    assert found[1].payload.decode() == body and found[3].payload_bytes == len(body.encode())
    assert found[3].payload_digest == hashlib.sha256(body.encode()).hexdigest() and found[5].payload_bytes == 0


def test_models_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    fold = "crc32(cast(doc_id as string)) % 3"
    scored = quality_trees.quality_scores(docs, labels, f"{fold} != 1").join(labels, "doc_id").filter(f"{fold} = 1")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    told = languages.tell_languages(docs, f"{fold} != 1").join(docs.select("doc_id", "lang"), "doc_id").filter(f"{fold} = 1")
    assert told.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    kept = anomaly_rules.anomaly_verdicts(docs, labels).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in kept.collect()}
    assert kept[1] > 0.9 and kept[0] < 0.2


def test_rules_are_calibrated_on_every_label(spark):
    # made up for the test: random words, and a few bad texts of symbols whose ids have the greatest hashes of all
    ids = spark.range(25_000).selectExpr("id as doc_id", "int(row_number() over (order by xxhash64(id) desc) > 10) as quality")
    word = "if(quality = 1, substr(md5(concat(doc_id, '-', i)), 1, int(3 + (doc_id + i) % 5)), concat('#$%&|', i))"
    docs = ids.selectExpr("doc_id", "quality", f"concat_ws(' ', transform(sequence(1, 12), i -> {word})) as text")
    found = anomaly_rules.anomaly_verdicts(docs.select("doc_id", "text"), ids).join(ids, "doc_id")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] == 0 and kept[1] >= 0.995


def test_empty_tables(spark, corpus):
    docs = corpus[2].limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (repeated_passages.remove_repeats(docs), similar_sets.similar_documents(docs), decontamination.find_passages(docs, benchmark), mixing.mixing_plan(docs),
                  anomaly_rules.anomaly_verdicts(docs, labels), quality_trees.quality_scores(docs, labels), languages.tell_languages(docs)):
        assert found.count() == 0


def test_odd_rows_get_defined_answers(corpus, spark):
    rows, _, docs = corpus
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_trees.quality_scores(docs, labels).collect()} == {0.5}
    told = {r.doc_id: r.lang_pred for r in languages.tell_languages(docs).collect()}
    assert {told[i] for i, t, *_ in rows if not (t or "").strip()} == {"und"}
    assert similar_sets.one_of_each_group(docs).columns == docs.columns


def test_unlabelled_corpus_keeps_its_texts(corpus):
    rows, _, docs = corpus
    kept = languages.in_known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, text, *_ in rows if (text or "").strip())


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    # made up for the test: each language has its own letters, most of them few texts in many copies
    rng = random.Random(5)
    letters = {"en": "abcdef", "fr": "ghijkl", "fi": "mnopqr", "tr": "stuvwx", "cy": "yzaeim", "hu": "bdhlpt"}
    texts = {name: [" ".join("".join(rng.choices(own, k=5)) for _ in range(30)) for _ in range(900 if name == "en" else 3)] for name, own in letters.items()}
    rows = [(i, text, name) for i, (name, text) in enumerate((name, text) for name, own in texts.items() for text in own * (1 if name == "en" else 3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    assert {name for vote in model.members.values() for name in vote.names} == set(letters)
    one_each = docs.dropDuplicates(["text"])
    told = one_each.select("lang", languages.language_of(model, F.col("text"))["lang_pred"].alias("told"))
    assert told.filter("told != lang").count() == 0
