"""Bucketed layouts: one file set per bucket, correct placement, pruning and exchange-free joins."""

import os

import pytest

from pyspark.sql import functions as F

from shardshift.functions.hashing import file_bucket_id
from shardshift.operators import layout, transfer, verify
from shardshift.session import fresh_database
from shardshift.spec import TableSpec


def _files(spark, table):
    loc = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r["col_name"] == "Location"][0]
    path = loc["data_type"].replace("file:", "")
    out = []
    for root, _, names in os.walk(path):
        out += [n for n in names if n.endswith(".parquet")]
    return out


def _scan_rows(df) -> int:
    """Rows the file scan produced in the last run of ``df`` (after bucket pruning)."""
    def walk(p):
        if p.nodeName() == "AdaptiveSparkPlan":
            p = p.executedPlan()
        if p.nodeName().endswith("QueryStage"):
            p = p.plan()
        if p.nodeName().startswith("WholeStageCodegen"):
            yield from walk(p.child())
            return
        yield p
        it = p.children().iterator()
        while it.hasNext():
            yield from walk(it.next())
    for node in walk(df._jdf.queryExecution().executedPlan()):
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
    raise AssertionError("no scan in plan")


def test_relayout_places_every_row_and_replaces_bucket_count(spark):
    db = fresh_database(spark, "t_layout")
    # a key holding a third of the rows, and NULL keys
    df = spark.range(3000).select(F.col("id").alias("e"),
                                  F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
                                  .otherwise(F.col("id") % 50).alias("t"))
    spec = TableSpec("x", hash_cols=("t",), buckets=8, sort_cols=("e",))
    table = layout.relayout(df, f"{db}.x", spec)
    files = _files(spark, table)
    bucket_ids = {int(f.split("_")[-1].split(".")[0]) for f in files}
    assert bucket_ids <= set(range(8))
    r = verify.verify_layout(spark, table, ["t"], 8).first()
    assert r["ok"] and r["rows"] == 3000 and r["misplaced"] == 0
    assert verify.verify_content(df, spark.table(table)).first()["ok"]
    layout.relayout(df, table, TableSpec("x", hash_cols=("t",), buckets=4))
    assert verify.verify_layout(spark, table, ["t"], 4).first()["ok"]
    assert not verify.verify_layout(spark, table, ["t"], 8).first()["ok"]


def test_bucket_balance_matches_stored_buckets(spark, sf001):
    from shardshift.jobs import ledger
    from shardshift.jobs.writes import relayout_ledger
    predicted = {r["bucket"]: r["rows"] for r in ledger.bucket_balance(spark, sf001).collect()}
    stored = relayout_ledger(spark, sf001).select(file_bucket_id(F.col("_metadata.file_name")).alias("b"))
    actual = {r["b"]: r["count"] for r in stored.groupBy("b").count().collect()}
    assert {b: n for b, n in predicted.items() if n} == actual
    assert sum(predicted.values()) == spark.read.parquet(f"{sf001}/ledger_entries.parquet").count()


def test_size_report_over_catalog_and_frames(spark):
    db = fresh_database(spark, "t_size")
    spark.range(3).write.saveAsTable(f"{db}.small")
    spark.sql(f"ANALYZE TABLE {db}.small COMPUTE STATISTICS")
    rep = {r["table_name"]: r for r in transfer.size_report(
        spark, {"small": f"{db}.small", "empty": spark.range(0)}, analyze=True).collect()}
    assert (rep["small"]["rows"], rep["small"]["method"], rep["small"]["will_analyze"]) == (3, "insert", True)
    assert (rep["empty"]["rows"], rep["empty"]["method"], rep["empty"]["had_stats"]) == (0, "skip", False)


def test_unbucketed_or_missing_table_fails(spark):
    db = fresh_database(spark, "t_layout2")
    spark.range(5).write.saveAsTable(f"{db}.plain")
    assert verify.verify_layout(spark, f"{db}.plain", ["id"], 4).first()["ok"] is False
    assert verify.verify_layout(spark, f"{db}.missing", ["id"], 4).first()["ok"] is False


def test_bucketed_tables_join_without_exchange_and_lookup_prunes(spark):
    db = fresh_database(spark, "t_layout3")
    a = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spec = TableSpec("a", key=("k",), buckets=4)
    layout.relayout(a, f"{db}.a", spec)
    layout.relayout(a.withColumnRenamed("v", "w"), f"{db}.b", TableSpec("b", key=("k",), buckets=4))
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.a").join(spark.table(f"{db}.b"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
    hit = layout.point_lookup(spark, f"{db}.a", ["k"], [17])
    assert hit.collect()[0]["v"] == 34
    bucket_rows = spark.table(f"{db}.a").filter(
        F.pmod(F.hash("k"), F.lit(4)) == F.pmod(F.hash(F.lit(17).cast("bigint")), F.lit(4))).count()
    assert _scan_rows(hit) == bucket_rows < 2000


def test_index_build_skip_and_lookup(spark):
    db = fresh_database(spark, "t_index")
    base = spark.createDataFrame([(1, 10, 100), (1, 10, 100), (2, None, 100), (None, 11, 100), (3, 12, 200)],
                                 "tenant_id int, entry_id int, account_id int")
    idx = f"{db}.base__by_account"
    assert layout.build_index(spark, base, idx, ["account_id"], ["tenant_id", "entry_id"]) == "built"
    assert layout.build_index(spark, base, idx, ["account_id"], ["tenant_id", "entry_id"]) == "skipped"
    assert spark.table(idx).count() == 5
    got = layout.lookup_by_index(spark, base, idx, ["account_id"], ["tenant_id", "entry_id"], [100])
    assert sorted(got.collect(), key=str) == sorted(base.filter("account_id = 100").collect(), key=str)


def test_copy_paths_and_empty_source(spark):
    db = fresh_database(spark, "t_copy")
    empty = spark.createDataFrame([], "k bigint, v string")
    r = transfer.copy_table(spark, empty, f"{db}.e", ["k"])
    assert r == {"rows": 0, "method": "skip", "copied": 0}
    assert spark.table(f"{db}.e").schema == empty.schema
    src = spark.range(500).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    assert transfer.copy_table(spark, src, f"{db}.i", ["k"])["method"] == "insert"
    c = transfer.copy_table(spark, src, f"{db}.c", ["k"], n=4, threshold=100)
    assert c == {"rows": 500, "method": "copy", "copied": 500}
    assert verify.verify_content(src, spark.table(f"{db}.c")).first()["ok"]
    repeated = src.unionByName(src.limit(50)).unionByName(spark.createDataFrame([(None, None)], "k bigint, v string"))
    nk = transfer.copy_table(spark, repeated, f"{db}.nk", None, n=3, threshold=100)
    assert nk == {"rows": 551, "method": "copy", "copied": 551}
    assert verify.verify_content(repeated, spark.table(f"{db}.nk")).first()["ok"]
    spark.range(7).select(F.col("id").alias("k"), F.lit("old").alias("v")).write.saveAsTable(f"{db}.t")
    assert transfer.reload_table(spark, src, f"{db}.t") == 500
    assert verify.verify_content(src, spark.table(f"{db}.t")).first()["ok"]


def test_verify_index_finds_missing_stale_and_unbucketed_entries(spark):
    db = fresh_database(spark, "t_vindex")
    rows = [(1, 10, 100), (1, 10, 100), (2, None, 101), (None, 11, 102), (3, 12, 103), (3, 12, 104)]
    table = spark.createDataFrame(rows, "account_id int, tenant_id int, entry_id int")
    args = (["account_id"], ["tenant_id", "entry_id"])

    def check(index_rows, name, **kw):
        src = spark.createDataFrame(index_rows, table.schema)
        layout.build_index(spark, src, f"{db}.{name}", *args, buckets=3, **kw)
        return verify.verify_index(spark, table, f"{db}.{name}", *args).first().asDict()

    good = check(rows, "good")
    assert good == {"table_rows": 6, "index_rows": 6, "missing_rows": 0, "extra_rows": 0, "misplaced": 0,
                    "ok": True}
    missing = check(rows[1:], "one_short")
    assert (missing["missing_rows"], missing["extra_rows"], missing["ok"]) == (1, 0, False)
    stale = check(rows + [(9, 19, 999)], "stale")
    assert (stale["missing_rows"], stale["extra_rows"], stale["ok"]) == (0, 1, False)
    table.write.format("parquet").bucketBy(3, "entry_id").saveAsTable(f"{db}.wrong_cols")
    wrong = verify.verify_index(spark, table, f"{db}.wrong_cols", *args).first()
    assert wrong["missing_rows"] == 0 and wrong["misplaced"] == 0 and not wrong["ok"]
    absent = verify.verify_index(spark, table, f"{db}.absent", *args).first()
    assert absent["index_rows"] == 0 and absent["missing_rows"] == 6 and absent["misplaced"] is None
    assert not absent["ok"]


def test_relayout_partitioned_keeps_partitions_and_refuses_bad_specs(spark):
    db = fresh_database(spark, "t_relp")
    rows = [(i, i % 3, f"2026-0{1 + i % 2}") for i in range(40)] + [(40, None, "2026-01"), (41, 1, None)]
    df = spark.createDataFrame(rows, "id int, t int, month string")
    spec = TableSpec("p", key=("t", "id"), buckets=3, partition_by=("month",))
    table = layout.relayout_partitioned(df, f"{db}.p", spec)
    assert verify.table_layout(spark, table)["partition_cols"] == ["month"]
    got = {r["month"]: r["rows"] for r in layout.rows_per_partition(spark, table, "month").collect()}
    assert got == {"2026-01": 21, "2026-02": 20, None: 1}
    assert verify.verify_copy(spark, df, spark.table(table), content=True).first()["ok"]
    with pytest.raises(ValueError):
        layout.relayout_partitioned(df, f"{db}.q", TableSpec("q", key=("id",), buckets=2))
    with pytest.raises(ValueError):
        layout.relayout_partitioned(df, f"{db}.q", TableSpec("q", key=("id",), buckets=2, partition_by=("day",)))


def test_verify_copy_counts_then_content(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    swapped = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    counts = verify.verify_copy(spark, src, swapped).first().asDict()
    assert counts == {"source_rows": 3, "target_rows": 3, "ok": True}
    content = verify.verify_copy(spark, src, swapped, content=True).first()
    assert (content["missing_rows"], content["extra_rows"], content["ok"]) == (1, 1, False)


def test_partitioned_relayout_writes_one_file_for_each_bucket_of_a_partition(spark):
    db = fresh_database(spark, "t_parts")
    df = spark.range(0, 4000, 1, 16).select(F.col("id").alias("e"), (F.col("id") % 97).alias("t"), (F.col("id") % 5).cast("string").alias("m"))
    spec = TableSpec("x", hash_cols=("t",), buckets=4, sort_cols=("e",), partition_by=("m",))
    table = layout.relayout_partitioned(df, f"{db}.x", spec)
    assert len(_files(spark, table)) == 5 * 4
    assert verify.verify_layout(spark, table, ["t"], 4).first()["ok"]


def test_column_profile_copies_no_rows(spark):
    from shardshift.operators.stats import column_profile
    df = spark.createDataFrame([(1, "b"), (1, None), (None, "a")], "n long, s string")
    profile = column_profile(df)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, profile.collect())) == [("n", 1, 1, "1", "1"), ("s", 1, 2, "a", "b")]


def test_index_lookup_reads_only_buckets_with_a_match(spark):
    db = fresh_database(spark, "t_prune")
    rows = spark.range(4000).select(F.col("id").alias("tenant_id"), (F.col("id") % 1000).alias("entry_id"),
                                    F.when(F.col("id") % 2000 == 5, 7).otherwise(F.col("id") + 100).alias("account_id"))
    table = layout.relayout(rows, f"{db}.led", TableSpec("led", hash_cols=("tenant_id",), buckets=16, sort_cols=("entry_id",)))
    args = (["account_id"], ["tenant_id", "entry_id"])
    layout.build_index(spark, table, f"{db}.by_account", *args, buckets=4)
    assert verify.verify_index(spark, table, f"{db}.by_account", *args).first()["ok"]

    found = layout.lookup_by_index(spark, table, f"{db}.by_account", *args, [7])
    assert sorted(r.tenant_id for r in found.collect()) == [5, 2005]
    bucket = F.pmod(F.hash("tenant_id"), F.lit(16))
    matches = [r[0] for r in rows.filter("account_id = 7").select(bucket).distinct().collect()]
    assert _scan_rows(found) == rows.filter(bucket.isin(matches)).count() < 1000
    assert layout.lookup_by_index(spark, table, f"{db}.by_account", *args, [3]).count() == 0

    # with another bucket count the index's buckets are out of date: rows are still found, and the check tells
    layout.relayout(rows, table, TableSpec("led", hash_cols=("tenant_id",), buckets=5))
    assert layout.lookup_by_index(spark, table, f"{db}.by_account", *args, [7]).count() == 2
    assert not verify.verify_index(spark, table, f"{db}.by_account", *args).first()["ok"]
