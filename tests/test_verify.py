"""Comparing tables by digests, on rows made up for these tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardshift.operators import verify

NESTED = "k int, s string, t string, a array<string>, b array<string>, m struct<x: int, y: array<struct<z: int>>>, d double, p map<string, int>"


def row(k=1, s="a", t="b", a=("x",), b=(), m=(1, [(1,)]), d=0.5, p=None):
    return k, s, t, None if a is None else list(a), None if b is None else list(b), m, d, p


LOOK_ALIKES = [row(), row(s=None, t="a"), row(s="a", t=None), row(s="ab", t=""), row(s="", t="ab"), row(a=("x", "y")), row(a=("x",), b=("y",)), row(a=(), b=("x",)),
               row(a=(None, "x")), row(a=("x", None)), row(a=None), row(a=(), b=None), row(m=None), row(m=(None, None)), row(m=(1, None)), row(m=(1, [])), row(m=(1, [None])),
               row(m=(1, [(None,)])), row(m=(None, [(1,)])), row(d=None), row(d=float("nan")), row(p={}), row(p={"x": 1, "y": 2}), row(p={"x": 1, "y": None})]


def test_rows_that_differ_only_in_nulls_or_borders_have_different_hashes(spark):
    df = verify._comparable(spark.createDataFrame(LOOK_ALIKES, NESTED))
    first, second = verify.row_hashes(df)
    hashes = df.select(first.alias("a"), second.alias("b")).collect()
    assert len({h.a for h in hashes}) == len({h.b for h in hashes}) == len(LOOK_ALIKES)


@pytest.mark.parametrize("seed", range(3))
def test_differences_equal_a_plain_count(spark, seed):
    rng = random.Random(seed)
    source = [rng.choice(LOOK_ALIKES[:21]) for _ in range(200)]
    target = source[rng.randint(0, 20):] + [rng.choice(LOOK_ALIKES[:21]) for _ in range(rng.randint(0, 9))]
    a, b = (Counter(map(repr, rows)) for rows in (source, target))
    found = verify.verify_content(*(spark.createDataFrame(rows, NESTED) for rows in (source, target))).first()
    assert tuple(found) == (len(source), len(target), (a - b).total(), (b - a).total(), a == b)


def test_equal_tables_are_verified_without_shuffling_their_rows(spark):
    table = spark.range(20_000).select("id", F.repeat(F.lit("long text "), 50).alias("text"))
    found = verify.verify_content(table, table.orderBy(F.desc("id")))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan and found.first()["ok"]  # only the digests are left to read
    changed = table.withColumn("text", F.when(F.col("id") == 77, "other").otherwise(F.col("text")))
    assert tuple(verify.verify_content(table, changed).first()) == (20_000, 20_000, 1, 1, False)


def test_types_are_brought_together_and_empty_tables_are_equal(spark):
    ints, longs = (spark.createDataFrame([(1,), (None,)], f"k {t}") for t in ("int", "long"))
    assert verify.verify_content(ints, longs).first()["ok"]
    assert tuple(verify.verify_content(ints.limit(0), longs.limit(0)).first()) == (0, 0, 0, 0, True)


def test_slices_show_where_a_copy_differs(spark):
    source = spark.range(100).select("id", (F.col("id") % 3).cast("int").alias("part"))
    target = source.filter("id != 4").union(spark.createDataFrame([(200, 2)], "id long, part int"))
    found = [tuple(r) for r in verify.verify_slices(source, target, F.col("part"), 4).collect()]
    assert found == [(0, 34, 34, 0, 0, True), (1, 33, 32, 1, 0, False), (2, 33, 34, 0, 1, False), (3, 0, 0, 0, 0, True)]
