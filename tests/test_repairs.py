"""Even slices, slice repair, resumed loads, merges and statistics of partitions, on rows made up for these tests."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from shardshift.functions.hashing import md5_slice
from shardshift.functions.ranking import running_sums
from shardshift.operators import layout, slices, stats, transfer, verify
from shardshift.plans.merge import merge_into
from shardshift.session import fresh_database
from shardshift.spec import TableSpec

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "user": "app", "password": "app"}


def test_running_sums_equal_a_plain_loop(spark):
    rows = spark.range(5000).select("id", F.hash("id").alias("h"), (F.col("id") % 7).alias("v"))
    found = running_sums(rows, ["h", "id"], "v", "before").orderBy("h", "id").collect()
    total = 0
    for r in found:
        assert r.before == total
        total += r.v


@pytest.mark.parametrize("seed", range(4))
def test_slices_of_whole_keys_stay_near_the_even_split(spark, seed):
    rng = random.Random(seed)
    sizes = {k or None: rng.choice([1, 2, 5, 40, 40, 300 if seed else 5000]) for k in range(rng.choice([1, 3, 60]))}
    df = spark.createDataFrame([(k,) for k, n in sizes.items() for _ in range(n)], "k int").repartition(5)
    found = slices.even_slices(df, "k", 4).collect()
    assert {r.k: r.rows for r in found} == sizes and {tuple(r) for r in found} == {tuple(r) for r in slices.even_slices(df.orderBy("k"), "k", 4).collect()}
    for i in {r.slice for r in found}:
        mine = [r.rows for r in found if r.slice == i]
        assert 0 <= i < 4 and {r.slice_rows for r in found if r.slice == i} == {sum(mine)}
        assert len(mine) == 1 or sum(mine) <= sum(sizes.values()) / 4 + min(mine)


def test_even_slices_of_no_rows(spark):
    assert slices.even_slices(spark.createDataFrame([], "k int"), "k", 4).count() == 0


def test_repair_copies_only_bad_slices_and_keeps_the_layout(spark):
    db = fresh_database(spark, "t_repair")
    source = spark.range(400).select((F.col("id") % 40).alias("k"), F.concat(F.lit("v"), "id").alias("v"))
    piece = md5_slice(["k"], 4)
    damaged = source.withColumn("v", F.when((piece == 1) & (F.col("k") % 2 == 0), "lost").otherwise(F.col("v"))).filter((piece != 3) | (F.col("k") > 20))
    target = layout.relayout(damaged, f"{db}.copy", TableSpec("copy", hash_cols=("k",), buckets=3))
    actions = {r.slice: r.action for r in transfer.recopy_slices(spark, source, target, ["k"]).collect()}
    assert actions == {0: "kept", 1: "recopied", 2: "kept", 3: "recopied"}
    assert verify.verify_content(source, spark.table(target)).first()["ok"] and verify.verify_layout(spark, target, ["k"], 3).first()["ok"]
    again = transfer.recopy_slices(spark, source, target, ["k"]).collect()
    assert {r.action for r in again} == {"kept"} and len(spark.catalog.listTables(db)) == 1


def test_merge_keeps_buckets_and_changes_nothing_when_repeated(spark):
    db = fresh_database(spark, "t_merge")
    schema = "k int, v string, updated_at int, status string"
    old = spark.createDataFrame([(i, "old", 1, "a") for i in range(20)] + [(None, "no key", 1, "a")], schema)
    new = spark.createDataFrame([(i, "new", 2, "a") for i in range(10, 30)] + [(None, "no key either", 1, "a")], schema)
    target = layout.relayout(old, f"{db}.t", TableSpec("t", hash_cols=("k",), buckets=4, sort_cols=("updated_at",)))
    for _ in range(3):
        merge_into(spark, new, target, ["k"])
        assert {r.k: r.v for r in spark.table(target).collect()} == {i: "old" if i < 10 else "new" for i in range(30)}
        assert spark.table(f"{target}__quarantine").count() == 2
        assert verify.verify_layout(spark, target, ["k"], 4).first()["ok"]


def test_generated_columns_are_computed_and_never_copied(spark):
    db = fresh_database(spark, "t_generated")
    source = spark.createDataFrame([(1, -1, "a"), (None, -1, "b")], "n int, twice int, s string")
    transfer.copy_table(spark, source, f"{db}.copy", ["n"], generated={"twice": "n * 2"})
    assert spark.table(f"{db}.copy").columns == source.columns
    assert {tuple(r) for r in spark.table(f"{db}.copy").collect()} == {(1, 2, "a"), (None, None, "b")}
    with pytest.raises(ValueError):
        transfer.copy_table(spark, source.select("twice"), f"{db}.none", None, generated={"twice": "1"})


def test_statistics_merge_over_partitions_and_read_only_changed_ones(spark):
    db = fresh_database(spark, "t_monthly")
    schema = "n int, d decimal(9,2), s string, at timestamp, month string"
    rows = [(i % 13 if i % 5 else None, i % 7, f"s{i % 3}" if i % 4 else None, None, f"2026-0{i % 3 + 1}") for i in range(100)]

    def frame(some):
        return spark.createDataFrame([(n, None, s, at, m) for n, _, s, at, m in some], schema).withColumn("d", (F.col("n") / 4).cast("decimal(9,2)")).select("n", "d", "s", "at", "month")

    table = f"{db}.t"
    frame(rows).write.partitionBy("month").saveAsTable(table)

    def figures(df, part):
        return {(part, r.column_name): (r.nulls, r.ndv, r.min_value, r.max_value) for r in stats.column_profile(df).collect()}

    def expected():
        stored = spark.table(table)
        out = figures(stored.drop("month"), None)
        for m in [r.month for r in stored.select("month").distinct().collect()]:
            out |= figures(stored.filter(F.col("month") == m).drop("month"), m)
        return out

    def found(changed=None):
        report = stats.refresh_partition_stats(spark, table, "month", changed).collect()
        return {(r.partition, r.column_name): (r.nulls, r.ndv, r.min_value, r.max_value) for r in report}, {r.partition for r in report if r.refreshed}

    assert found() == (expected(), {None, "2026-01", "2026-02", "2026-03"})
    frame([(99, 1, "new", None, "2026-02"), (-5, 1, "s1", None, "2026-04")]).write.insertInto(table)
    assert found(["2026-02", "2026-04"]) == (expected(), {None, "2026-02", "2026-04"})
    # a change that nobody reports stays unseen: the other months are not read
    before = found([])[0]
    frame([(1000, 1, "unseen", None, "2026-01")]).write.insertInto(table)
    assert found([]) == (before, set()) and found(["2026-01"])[0] == expected()


def test_partition_statistics_read_pieces_of_files_not_whole_buckets(spark, capsys):
    table = f"{fresh_database(spark, 'buckets')}.ledger"
    rows = spark.range(100).selectExpr("id", "concat('s', id % 7) as status", "concat('2026-0', 1 + id % 3) as month")
    rows.write.format("parquet").partitionBy("month").bucketBy(2, "id").saveAsTable(table)
    stored = spark.table(table)
    fields = [f for f in stored.schema.fields if f.name != "month"]
    stats.partition_values(stored, "month", fields).explain()
    stats.partition_figures(stored, "month", fields).explain()
    plans = capsys.readouterr().out
    assert "Bucketed: false" in plans and "Bucketed: true" not in plans
    # a line a column, which is what the values are, would keep the buckets together
    stored.selectExpr("inline(array(struct(status as value), struct(string(id) as value)))").distinct().explain()
    assert "Bucketed: true" in capsys.readouterr().out
