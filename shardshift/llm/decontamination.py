"""Find benchmark passages in a corpus through a positional inverted index.

The index has a posting (term, document, position) for every word of every
document.  A benchmark window looks up its rarest terms first: their postings,
moved back by each term's place in the window, are intersected, which leaves
few places where the window can start.  Those are compared word by word with
the documents' own texts.  Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import row_key, small_side, spare_names, stored

#: What lies between words: all ASCII characters but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Places, each with its phrase of some 500 bytes, that are broadcast to the texts.
FEW_PLACES = 200_000

#: Terms of a window whose postings are intersected.
PROBES = 2


def word_list(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for NULL."""
    folded = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    # a gap at either end leaves an empty string there
    bare = F.regexp_replace(F.regexp_replace(folded, f"^{GAPS}", ""), f"{GAPS}$", "")
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAPS))


def evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` reduced to ``columns``, computed once a row even where later steps use them for many."""
    return df.select(F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def build_index(docs: DataFrame) -> DataFrame:
    """Store a posting ``term, key, position`` for every word of ``docs (doc_id, text)``.

    ``term`` is a 32-bit hash of the word, ``key`` is ``row_key()``.
    """
    words = evaluated_once(docs, key=row_key(), words=word_list(F.col("text")))
    postings = words.select("key", F.posexplode("words").alias("position", "word"))
    return stored(postings.select(F.hash("word").alias("term"), "key", "position"), "postings")


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``item_id, phrase``: all runs of ``length`` words of each item; an item of fewer is one phrase."""
    items = evaluated_once(benchmark, item_id=F.col("item_id"), words=word_list(F.col("text"))).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    phrases = F.transform(starts, lambda at: F.slice("words", at, length))
    return items.select("item_id", F.explode(F.array_distinct(phrases)).alias("phrase"))


def candidate_starts(index: DataFrame, phrases: DataFrame, slack: int) -> DataFrame:
    """``key, start, phrase`` for every start from which the rarest terms of a phrase stand in their places, give or take ``slack``."""
    phrases = phrases.select(F.xxhash64("phrase").alias("window"), "phrase")
    terms = phrases.select("window", F.posexplode("phrase").alias("offset", "word")).select("window", "offset", F.hash("word").alias("term"))
    found = index.groupBy("term").count().join(terms.select("term").distinct(), "term", "left_semi")
    # a window that has a term without postings can't occur
    ranked = (terms.join(found, "term", "left").groupBy("window")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))).alias("terms"))
              .filter(F.col("terms")[0]["count"] > 0))
    probes = ranked.select("window", F.least(F.size("terms"), F.lit(PROBES)).alias("probes"),
                           F.posexplode(F.slice("terms", 1, PROBES)).alias("rank", "probe"))
    probes = small_side(stored(probes.select("window", "probes", "rank", "probe.term", "probe.offset"), "probes"))
    moved = index.join(probes, "term").withColumn("start", F.col("position") - F.col("offset"))
    if slack:
        shifts = F.sequence(F.lit(-slack), F.lit(slack))
        moved = moved.withColumn("shift", F.explode(shifts)).withColumn("start", F.col("start") + F.col("shift"))
    met = (moved.groupBy("key", "start", "window").agg(F.max("probes").alias("probes"), F.bit_or(F.expr("shiftleft(1, rank)")).alias("ranks"))
           .filter((F.bit_count("ranks") == F.col("probes")) & (F.col("start") >= -slack)))
    return met.join(phrases, "window").select("key", "start", "phrase")


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """``key, doc_id, n_words, n_hit, item_ids`` for every row of ``docs (doc_id, text)``.

    An item's windows are its runs of ``length`` words, or all its words if it
    has fewer.  With ``slack`` 0 a window occurs where its words stand in a row;
    otherwise where all of them stand within ``slack`` words of their place, in
    any order.  ``n_hit`` counts the document's words that belong to occurrences and
    ``item_ids`` lists the items that have some, sorted as strings.  NULL and
    empty texts have no words, and items without words match nothing.
    """
    windows = stored(benchmark_windows(benchmark, length), "windows")
    candidates = candidate_starts(build_index(docs), windows.select("phrase").distinct(), slack)
    by_text = stored(candidates.groupBy("key").agg(F.collect_list(F.struct("start", "phrase")).alias("places")), "candidates")

    few = (by_text.agg(F.sum(F.size("places"))).first()[0] or 0) <= FEW_PLACES
    texts = docs.select("doc_id", "text")
    words = evaluated_once(texts.join(F.broadcast(by_text) if few else by_text, row_key() == F.col("key"), "left"), doc_id=F.col("doc_id"), key=row_key(),
                           words=word_list(F.col("text")), places=F.coalesce("places", F.array().cast(by_text.schema["places"].dataType)))

    def met_at(place: Column) -> Column:
        """Where each word of the phrase stands within ``slack`` of its place; -1 for one that does not."""
        def nearby(word: Column, offset: Column) -> Column:
            begin = F.greatest(place["start"] + offset - slack, F.lit(0))
            found = F.array_position(F.slice("words", begin + 1, place["start"] + offset + slack - begin + 1), word).cast("int")
            return F.when(found > 0, begin + found - 1).otherwise(-1)

        return F.transform(place["phrase"], nearby)

    def occurs(place: Column) -> Column:
        if slack:
            return ~F.array_contains(met_at(place), -1)
        return F.slice("words", place["start"] + 1, F.size(place["phrase"])) == place["phrase"]

    def covers(place: Column) -> Column:
        return place["at"] if slack else F.sequence(place["start"], place["start"] + F.size(place["phrase"]) - 1)

    found = F.filter("places", occurs)
    if slack:
        found = F.transform(found, lambda p: F.struct(met_at(p).alias("at"), p["phrase"].alias("phrase")))
    compared = evaluated_once(words, doc_id=F.col("doc_id"), key=F.col("key"), n_words=F.size("words").cast("long"), found=found)
    covered = F.flatten(F.transform("found", covers))
    counted = stored(compared.select("doc_id", "key", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                                     F.array_distinct(F.transform("found", lambda p: p["phrase"])).alias("phrases")), "occurrences")
    items = (counted.filter("n_hit > 0").select("key", F.explode("phrases").alias("phrase")).distinct().join(windows, "phrase")
             .groupBy("key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (counted.drop("phrases").join(items, "key", "left")
            .select("key", "doc_id", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def without_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark; columns unchanged."""
    (hit,) = spare_names(docs, "hit_key")
    found = stored(find_passages(docs, benchmark, length).filter("n_hit > 0").select(F.col("key").alias(hit)).distinct(), "contaminated")
    return docs.join(small_side(found), row_key() == F.col(hit), "left_anti")
