"""Mix sources to target weights by repeating or thinning out their documents.

The words of every source are added up, the total is shared out by weight, and
a source's repetition rate is its share over its own size.  Each document is
then taken ``floor(rate)`` times, plus once more with a probability equal to
the fraction.  That last draw is a hash of the document and a seed, so reruns
and retried tasks take the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardshift.llm.frames import row_key, small_side, spare_names, stored, word_count

#: Steps of the uniform draw: a double holds every multiple of 2**-53 below 1.
DRAW_STEPS = 1 << 53


def cycling_weights(source: str = "source", cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point order, NULL last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    return ((F.row_number().over(order) - 1) % cycle + 1).cast("double")


def source_rates(sizes: DataFrame, weight: Column | None = None, max_repeat: float = 3.0) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Targets add up to all sizes and stop at ``max_repeat`` times the source's
    size; what is above is shared out again by weight among the others.  The
    sources that end at their limit are those with the least limit per unit of
    weight, so one pass over the sources in that order finds them.  Rows are
    summed per source before the shuffle, and only one row a source is ordered.
    ``weight`` defaults to ``cycling_weights()``.  A source without words gets
    target 0 and rate 0; NULL is a source of its own.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("weight", cycling_weights() if weight is None else weight)
    per = per.withColumn("limit", max_repeat * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("level", left / open_weight)
    # the share of a unit of weight once every source at its limit is set aside
    full = F.col("limit") < F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(every)
    per = per.withColumn("target", F.when(full, F.col("limit")).otherwise(level * F.col("weight")))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat))))
    return per.select("source", "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """``floor(rate)``, plus one where the seeded draw of ``key`` falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(DRAW_STEPS))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(docs: DataFrame, weight: Column | None = None, max_repeat: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies``.

    ``size`` is the number of words (NULL text: 0).  Repeated rows are drawn
    alike.  A source of few documents can miss its target by about one of them.  ``docs`` needs ``doc_id, text, source``; other columns are ignored.
    """
    sizes = docs.select("doc_id", "source", row_key().alias("key"), word_count(F.col("text")).alias("size"))
    rates = small_side(stored(source_rates(sizes, weight, max_repeat), "source-rates"))
    joined = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    return joined.select("doc_id", "size", "source_size", "target", copies(F.col("rate"), F.col("key"), seed).alias("copies"))


def mix(docs: DataFrame, weight: Column | None = None, max_repeat: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``mixing_plan`` takes it, columns unchanged."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    rates = small_side(stored(source_rates(sizes, weight, max_repeat).select("source", "rate"), "source-rates"))
    source, rate, copy = spare_names(docs, "mix_source", "mix_rate", "mix_copy")
    rates = rates.select(F.col("source").alias(source), F.col("rate").alias(rate))
    taken = docs.join(rates, docs["source"].eqNullSafe(rates[source]))
    times = F.array_repeat(F.lit(0), copies(F.col(rate), row_key(), seed).cast("int"))
    return taken.withColumn(copy, F.explode(times)).select(*[docs[c] for c in docs.columns])
