"""Group documents whose sets of word shingles are nearly the same.

Two sets whose Jaccard similarity reaches the threshold differ in few members.
Sets are put into bands of nearly equal size, which bounds that number, and the
domain of shingles is cut into more parts than can differ.  Each set signs what
it holds in every subset of parts that must agree for some pair, so two similar
sets always share a signature (the PartEnum scheme).  Sets that share one are
then compared exactly.

Equal sets are one node from the start.  Each node is first compared with the most
typical one behind each of its signatures, which joins most of a dense group in time
that grows with its size.  Two nodes that this leaves apart can only be similar if they
differ from the typical one in much the same way, so nodes are then paired by single
differences, and these pairs compared exactly.  No link is lost and dense groups never
turn into all their pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardshift.llm.components import connected_components
from shardshift.llm.frames import map_arrow, row_key, small_side, spare_names, stored, text_bytes, word_count
from shardshift.llm.hashing import mixed, run_hashes, word_hashes
from shardshift.llm.shared_hashes import named_hashes

#: Each first-level part is cut into this many; the subsets are all that leave one of them out.
SECOND_LEVEL = 3

#: First-level parts beyond those needed, at least and as a share of the members that may differ.
#: A set can leave out as many: those where it holds least, which unlike sets share by chance.
SPARE_PARTS, SPARE_SHARE = 2, 0.1

#: About how many sets tell which changes to a typical set are frequent.
ORDER_SETS = 50


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` lower-case words; a shorter text is one run."""
    hashes = word_hashes(text.lower())
    runs = np.sort(run_hashes(hashes, max(1, min(words, len(hashes)))))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit key of a set."""
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


@cache
def band_ends(percent: int, up_to: int) -> list[int]:
    """Greatest set size of each band; a set similar to one of a band lies in it or in a neighbour."""
    ends = [0]
    while ends[-1] < up_to:
        ends.append((ends[-1] + 1) * 100 // percent)
    return ends


@cache
def part_borders(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set; two sets that are at least ``percent`` percent similar, and differ, share one."""
    n = len(shingles)
    ends = band_ends(percent, 1 << max(n * 2, 1).bit_length())
    band = int(np.searchsorted(ends, n, "left"))
    content = mixed(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(content)])
    out = []
    # a pair's larger set lies in this band or the next
    for level in (band, band + 1) if n else ():
        differ = 2 * ends[level] * (100 - percent) // (100 + percent)
        if not differ:
            continue
        # of so many parts, all but a few have at most one member that differs
        spare = SPARE_PARTS + int(differ * SPARE_SHARE)
        first = differ // 2 + 1 + spare
        at = np.concatenate([[0], np.searchsorted(shingles, part_borders(first * SECOND_LEVEL)), [n]])
        held = np.diff(at).reshape(first, SECOND_LEVEL)
        parts = np.diff(sums[at]).reshape(first, SECOND_LEVEL)
        sizes = held.sum(axis=1, keepdims=True) - held
        found = parts.sum(axis=1, keepdims=True) - parts
        found += mixed(np.arange(found.size, dtype=np.uint64) + np.uint64(level << 40)).reshape(found.shape)
        # at most the spare parts have a subset under this size.  Similar sets agree in one part more, so in one
        # that the set with the greater bound keeps whole; what agrees there has one size and passes both bounds
        least = np.sort(sizes.min(axis=1))[spare]
        out.append(mixed(found[sizes >= least]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, key, n_shingles, node`` of every row; texts without words have no node."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(t, words) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "key": batch.column("key"), "n_shingles": [len(s) for s in sets],
                "node": [node_of(s) if len(s) else None for s in sets]}

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    return map_arrow(rows, step, "doc_id long, key long, n_shingles long, node long")


def signature_members(docs: DataFrame, words: int, percent: int, about: int) -> DataFrame:
    """``signature, node`` for the signatures that several nodes have; of those that the same nodes have, one stands for all."""
    seen: set[int] = set()

    def sign(_: int, text: bytes) -> tuple[int, np.ndarray]:
        shingles = shingle_set(text, words)
        node = node_of(shingles)
        if node in seen:  # this task has signed an equal set
            return node, shingles[:0]
        seen.add(node)
        return node, signatures(shingles, percent)

    found = named_hashes(docs.select(F.lit(0).cast("long").alias("key"), "text"), sign, about)

    members = stored(found.select(F.col("name").alias("signature"), F.col("key").alias("node")).distinct(), "signatures")
    holders = members.groupBy("signature").agg(F.bit_xor(F.xxhash64("node")).alias("all"), F.count(F.lit(1)).alias("n"))
    one = holders.filter("n > 1").groupBy("all", "n").agg(F.min("signature").alias("signature"))
    return members.join(one.select("signature"), "signature", "left_semi")


def shingle_sets(members: DataFrame, docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles``: the sorted set of every node of ``members``."""
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "key")

    def shingles(batch: pa.RecordBatch) -> dict[str, object]:
        return {"node": batch.column("node"), "shingles": [shingle_set(t, words).view(np.int64) for t in text_bytes(batch)]}

    texts = docs.select(row_key().alias("key"), "text").join(small_side(stored(wanted, "wanted")), "key").dropDuplicates(["node"]).select("node", "text")
    return stored(map_arrow(texts, shingles, "node long, shingles array<long>"), "sets")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs (a, b)`` with the sets of both."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    return pairs.join(a, "a").join(b, "b")


def similar(unlike: Column, total: Column, percent: int) -> Column:
    """Whether sets of ``total`` members together, of which ``unlike`` are in one only, are at least ``percent`` percent similar."""
    return unlike * (100 + percent) <= total * (100 - percent)


def typical_members(members: DataFrame) -> DataFrame:
    """``a, b``: each node with the most typical other one behind each of its signatures, that with most signatures."""
    held = members.groupBy("node").agg(F.count(F.lit(1)).alias("held"))
    typical = members.join(held, "node").groupBy("signature").agg(F.max(F.struct("held", "node"))["node"].alias("b"))
    return members.withColumnRenamed("node", "a").join(typical, "signature").filter("a != b").select("a", "b").distinct()


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, n, linked, changes``: how the set ``a``, of ``n`` members, differs from the typical set ``b``.

    ``changes`` holds the members that only one of them has, those of ``a`` first.
    """
    n, changes = F.size("a_set"), F.concat(F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set"))
    found = with_sets(pairs, sets).select("a", "b", n.alias("n"), (n + F.size("b_set")).alias("total"), changes.alias("changes"))
    return stored(found.select("a", "b", "n", similar(F.size("changes"), F.col("total"), percent).alias("linked"), "changes"), "differences")


def frequent_changes(compared: DataFrame) -> DataFrame:
    """``b, frequent``: the changes that many sets have made to the typical set ``b``, rarest first.

    They are told from some ``ORDER_SETS`` sets each, as they only set an order.
    """
    some = compared.filter(F.pmod(F.xxhash64("a"), F.ceil(F.col("others") / ORDER_SETS)) == 0)
    counts = some.select("b", F.explode("changes").alias("change")).groupBy("b", "change").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > ORDER_SETS // 10).groupBy("b").agg(F.array_sort(F.collect_list(F.struct("n", "change")))["change"].alias("frequent"))


def pairs_apart(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``a, b``: nodes in different components that may be similar, judged by how they differ from a typical set.

    Two sets are unlike in the changes that only one of them has made to the typical one.  Unless both
    link with that, similar sets share more than ``percent / (100 + percent)`` of the changes of either,
    and lack no more than their sizes allow.  So among the first changes of each, in one order for all,
    is one that they share, and the number of those bounds how many they share at all.  Frequent changes
    come last, which keeps the number of pairs low.
    """
    # a typical set that links with all others has joined them
    far = compared.groupBy("b").agg(F.bool_and("linked").alias("done"), F.count(F.lit(1)).alias("others")).filter("not done and others > 1")
    unsettled = compared.join(far.drop("done"), "b")
    frequent = F.coalesce("frequent", F.array().cast("array<long>"))
    ordered = F.concat(F.array_except("changes", frequent), F.array_intersect(frequent, "changes"))
    made, may_lack = F.size("changes"), F.floor(F.col("n") * (100 - percent) / percent).cast("int")
    placed = unsettled.join(frequent_changes(unsettled), "b", "left").join(roots.withColumnRenamed("node", "a"), "a", "left").select(
        "a", "b", "n", "linked", F.coalesce("root", "a").alias("part"), made.alias("made"), F.least(made, may_lack + 1).alias("first"),
        F.posexplode(F.slice(ordered, F.lit(1), may_lack + 1)).alias("at", "change"))
    changes = stored(placed, "changes")
    x, y = (changes.select("b", "change", *[F.col(c).alias(f"{side}_{c}") for c in ("a", "n", "linked", "part", "made", "first", "at")]) for side in "xy")
    x = x.withColumn("x_first", F.least("x_first", F.col("x_made") - F.floor(F.col("x_made") * percent / (100 + percent)))).filter("x_at < x_first")
    once = F.col("x_linked") | (F.col("x_a") < F.col("y_a"))
    met = x.join(y.filter("not y_linked"), ["b", "change"]).filter((F.col("x_part") != F.col("y_part")) & once)
    sizes = ["x_n", "y_n", "x_made", "y_made", "x_first", "y_first"]
    # what else they share lies after the last of these, and beyond the first changes of one of them
    beyond = F.greatest(F.col("x_made") - F.col("x_first"), F.col("y_made") - F.col("y_first"))
    shared = F.col("met") + F.least(beyond, F.col("x_made") - F.col("x_last") - 1, F.col("y_made") - F.col("y_last") - 1)
    may_be = similar(F.col("x_made") + F.col("y_made") - 2 * shared, F.col("x_n") + F.col("y_n"), percent)
    pairs = met.groupBy("b", "x_a", "y_a", *sizes).agg(F.count(F.lit(1)).alias("met"), F.max("x_at").alias("x_last"), F.max("y_at").alias("y_last")).filter(may_be)
    return pairs.select(F.least("x_a", "y_a").alias("a"), F.greatest("x_a", "y_a").alias("b")).distinct()


def node_components(docs: DataFrame, nodes: DataFrame, words: int, percent: int, about: int) -> DataFrame:
    """``node, root`` for the nodes that links connect with others; ``nodes`` has a row for each distinct set."""
    members = stored(signature_members(docs, words, percent, about), "members")
    sets = shingle_sets(members, docs, nodes, words)
    compared = differences(typical_members(members), sets, percent)
    roots = connected_components(compared.filter("linked").select("a", "b"))
    apart = with_sets(stored(pairs_apart(compared, roots, percent), "apart"), sets)
    total = F.size("a_set") + F.size("b_set")
    unlike = total - 2 * F.size(F.array_intersect("a_set", "b_set"))
    found = stored(apart.filter(similar(unlike, total, percent)).select("a", "b"), "links")
    return connected_components(roots.toDF("a", "b").union(found)) if found.head(1) else roots


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, key, n_shingles, component_id, group`` for every row of ``docs (doc_id, text)``.

    Words lie between blanks, with A-Z in lower case.  A document's set holds
    its distinct runs of ``words`` words, or all its words as one run if it has
    fewer.  Documents are linked if the sets' Jaccard similarity is at least
    ``percent`` percent, and ``component_id`` is the least ``doc_id`` that links
    reach; ``group`` is a key that they share.  Documents without words are
    linked with nothing, have their own ``doc_id`` and no ``group``.  ``key`` is the row's ``row_key()``; repeated rows are equal sets.
    """
    found = stored(describe(docs, words), "sets-of-documents")
    nodes = stored(found.filter("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.min("doc_id").alias("least")), "nodes")
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    roots = node_components(docs, nodes.drop("least"), words, percent, total * 7 * (100 - percent) // 200)
    placed = nodes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    answer = placed.join(least, "root").select("node", "component_id", F.col("root").alias("group"))
    return found.join(answer, "node", "left").select("doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group the row with the least ``doc_id`` stays, columns unchanged.

    Repeated rows are one; documents without words all stay.
    """
    found = similar_documents(docs, words, percent)
    stays = found.filter("group is not null").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept_key"))
    (kept_key,) = spare_names(docs, "kept_key")
    keys = stays.select(F.col("kept_key").alias(kept_key))
    rows = docs.join(keys, row_key() == keys[kept_key]).dropDuplicates([kept_key]).select(*docs.columns)
    return rows.union(docs.filter(word_count(F.col("text")) == 0))
