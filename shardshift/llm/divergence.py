"""Audit how differently the sources of a corpus use words, language by language.

Terms travel as 64-bit digests.  Reading tasks count the terms of each group
(language and source) and write them out once, digests beside strings.  All
counting then shuffles digests only.  Of the digests that are kept, the least and
the greatest string are compared: where they differ, two terms share the digest
and are counted anew by their strings.  Strings are joined back at the end, to
the few terms that the report lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, record_batch, small_side, stored, text_bytes

#: Maps A-Z to a-z and every ASCII character that is no letter to a blank.
FOLD = bytes(b if chr(b).isalpha() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())

#: Different terms that a task counts before it writes them out.
HELD_TERMS = 1_000_000

#: Rows of a language and a digest, some 64 bytes each in memory, that are broadcast to filter counts where they are read.
FEW_TERMS = 1_000_000

#: Shares are counted in billionths, with this much added to every count.
UNITS, ADDED = 1_000_000_000, 5


def count_terms(docs: DataFrame, digest_bits: int) -> DataFrame:
    """``lang, source, term, word, docs, count``: how often a group has a word and in how many documents.

    ``term`` is the word's digest.  A task writes a word of a group once, or again after ``HELD_TERMS``.
    """
    schema = "lang string, source string, term long, word string, docs long, count long"
    types = arrow_schema(docs, schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def close() -> Iterator[pa.RecordBatch]:
            for (lang, source), (all_of_them, holders) in counts.items():
                terms = np.array([xxhash.xxh3_64_intdigest(w) for w in all_of_them], np.uint64) >> np.uint64(64 - digest_bits)
                yield record_batch({"lang": [lang] * len(terms), "source": [source] * len(terms), "term": terms.view(np.int64),
                                    "word": [w.decode(errors="replace") for w in all_of_them], "docs": [holders[w] for w in all_of_them],
                                    "count": list(all_of_them.values())}, types)
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), text_bytes(batch)):
                words = text.translate(FOLD).split()
                all_of_them, holders = counts.setdefault((lang, source), (Counter(), Counter()))
                all_of_them.update(words)
                holders.update(set(words))
            if sum(len(c) for c, _ in counts.values()) >= HELD_TERMS:
                yield from close()
        yield from close()

    return docs.mapInArrow(count, schema)


def kept_terms(counted: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """``(counts, words)`` of the terms that at least ``min_docs`` documents of a language have.

    ``counts`` is ``lang, source, term, twin, count`` and ``words`` is ``lang, term, twin, word``.  ``twin``
    is the word where several share the digest, and empty otherwise.
    """
    often = F.sum("docs") >= min_docs
    kept = stored(counted.groupBy("lang", "term").agg(often.alias("often")).filter("often").select("lang", "term"), "kept-terms")
    names = stored(counted.select("lang", "term", "word").join(small_side(kept, FEW_TERMS), ["lang", "term"]).groupBy("lang", "term")
                   .agg(F.min("word").alias("word"), F.max("word").alias("last")), "term-words")
    single = names.filter("word = last").select("lang", "term", F.lit("").alias("twin"), "word")
    counts = (counted.select("lang", "source", "term", "count").join(small_side(single.select("lang", "term"), FEW_TERMS), ["lang", "term"])
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count")).select("lang", "source", "term", F.lit("").alias("twin"), "count"))
    shared = names.filter("word != last").select("lang", "term")
    if shared.isEmpty():
        return counts, single
    twins = counted.join(small_side(shared, FEW_TERMS), ["lang", "term"])
    split = stored(twins.groupBy("lang", "term", F.col("word").alias("twin")).agg(often.alias("often")).filter("often").drop("often"), "split-terms")
    counts_of_twins = (twins.withColumnRenamed("word", "twin").join(small_side(split), ["lang", "term", "twin"])
                       .groupBy("lang", "source", "term", "twin").agg(F.sum("count").alias("count")))
    return counts.unionByName(counts_of_twins), single.unionByName(split.withColumn("word", F.col("twin")))


def share(count: Column | int, total: str, terms: str = "terms") -> Column:
    """``1 + floor(UNITS * (count + ADDED) / (total + ADDED * terms))``, exact at any size."""
    count = F.lit(count) if isinstance(count, int) else count
    above = (count + ADDED).cast("decimal(20,0)") * F.lit(UNITS).cast("decimal(10,0)")
    below = (F.col(total) + ADDED * F.col(terms)).cast("decimal(20,0)")
    return F.when(below > 0, F.lit(1) + F.call_function("div", above, below)).otherwise(F.lit(1)).cast("long")


def distances(profiles: DataFrame) -> DataFrame:
    """``lang, a, b, value``: the sum of the absolute differences of the shares of sources ``a`` and ``b`` over all ``profiles``.

    A profile lists the shares of a term in the sources that have it, and those of absent terms in all.
    Terms are compared as matrices, without a row for each pair of sources.
    """
    schema = "lang string, a int, b int, value long"
    types = arrow_schema(profiles, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs).tolist():
                mine = batch.filter(pa.array(langs == lang))
                absent = np.asarray(mine.column("absent")[0].values)
                held = mine.column("held")
                lengths = np.diff(np.asarray(held.offsets))
                shares = np.tile(absent, (len(mine), 1))
                inside = held.flatten()
                shares[np.repeat(np.arange(len(mine)), lengths), np.asarray(inside.field("at"))] = np.asarray(inside.field("p"))
                apart = np.stack([np.abs(shares - shares[:, [a]]).sum(axis=0) for a in range(len(absent))])
                sums[lang] = sums[lang] + apart if lang in sums else apart
        for lang, apart in sums.items():
            a, b = np.indices(apart.shape, np.int32)
            yield record_batch({"lang": [lang] * apart.size, "a": a.ravel(), "b": b.ravel(), "value": apart.ravel()}, types)

    return profiles.select("lang", "held", "absent").mapInArrow(compare, schema).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of ``docs (text, lang, source)``, NULL read as ''.

    A term is a run of letters and non-ASCII characters, with A-Z in lower case;
    a language keeps those that at least ``min_docs`` of its documents have.  A
    term's share in a group is in billionths, smoothed and never 0.  Part
    ``pair`` has each other source of the language, with the sum of the
    differences of all shares; part ``term`` has the ``top`` terms whose share
    exceeds the language's most, with the excess.  Ranks fall by value, and equal
    values are in the order of their items' bytes.  Groups without kept terms are
    0 from each other, as are groups in a language that keeps none.
    ``digest_bits`` can be lowered to make terms share digests.
    """
    rows = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    counted = stored(count_terms(rows, digest_bits), "term-counts")
    counts, words = kept_terms(counted, min_docs)
    counts, words = stored(counts, "kept-counts"), stored(words, "kept-words")

    of_lang = Window.partitionBy("lang")
    vocabulary = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
              .fillna(0, ["total", "terms"]).withColumn("at", F.row_number().over(of_lang.orderBy("source")) - 1)
              .withColumn("lang_total", F.sum("total").over(of_lang)).withColumn("absent", share(0, "total")))
    groups = stored(groups, "groups")
    few = groups.count() <= 100_000

    scored = counts.join(small_side(groups), ["lang", "source"]).withColumn("p", share(F.col("count"), "total"))
    profiles = stored(scored.groupBy("lang", "term", "twin").agg(
        F.sum("count").alias("count"), F.first("lang_total").alias("lang_total"), F.first("terms").alias("terms"),
        F.collect_list(F.struct("source", "at", "p")).alias("held"))
        .withColumn("q", share(F.col("count"), "lang_total")), "profiles")

    absent = groups.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "absent"))), lambda g: g["absent"]).alias("absent"))
    apart = distances(profiles.join(F.broadcast(absent) if few else absent, "lang"))
    a, b = (groups.select("lang", F.col("source").alias(f"{x}_source"), F.col("at").alias(x)) for x in "ab")
    pairs = (a.join(b, "lang").filter("a != b").join(apart, ["lang", "a", "b"], "left")
             .select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))

    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    more = profiles.select("lang", "term", "twin", "q", F.inline("held")).filter("p > q").select("lang", "source", "term", "twin", (F.col("p") - F.col("q")).alias("value"))
    first = more.withColumn("rank", F.rank().over(falling)).filter(F.col("rank") <= top).drop("rank")
    terms = first.join(words, ["lang", "term", "twin"]).select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms, pairs = (part.withColumn("rank", F.row_number().over(ranked)) for part in (terms, pairs))
    return terms.filter(F.col("rank") <= top).unionByName(pairs)
