"""Operators on small inputs built here, including NULLs, repeats and edge sizes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shardshift.functions.hashing import md5_slice
from shardshift.functions.naming import backup_name, backup_name_col
from shardshift.functions.rules import check, ledger_rules, not_null
from shardshift.operators import constraints as con
from shardshift.operators import slices, stats, transfer, verify, versions
from shardshift.spec import TableSpec


def test_backup_name_rule(spark):
    assert backup_name("a" * 49) == "a" * 49 + "_colocated_bak"
    assert len(backup_name("a" * 49).encode()) == 63
    assert backup_name("a" * 50) == "a" * 40 + "_f6c45839_colocated_bak"
    long_utf8 = "té" * 30
    name = backup_name(long_utf8)
    assert len(name.encode()) <= 63 and name.endswith("_colocated_bak")
    names = ["a" * 49, "a" * 50, long_utf8, "Orders", "x y", "é" * 25]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(backup_name_col(F.col("n"))).collect()]
    assert got == [backup_name(n) for n in names]


@pytest.mark.parametrize("rows,method", [(0, "skip"), (1, "insert"), (99_999, "insert"), (100_000, "copy"),
                                         (100_001, "copy")])
def test_copy_method_threshold(rows, method):
    assert transfer.copy_method(rows) == method


def test_even_split(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    b = slices.slice_balance(df, "k", 4).collect()
    assert [r["expected_rows"] for r in b] == [25, 25, 25, 25]
    assert sum(r["rows"] for r in b) == 100
    b3 = slices.slice_balance(spark.range(10).withColumnRenamed("id", "k"), "k", 3).collect()
    assert [r["expected_rows"] for r in b3] == [4, 3, 3]


def test_slices_disjoint_complete_and_null_key(spark):
    df = spark.createDataFrame([(i if i % 7 else None,) for i in range(500)], "k bigint")
    tagged = slices.hash_slice(df, "k", 4).collect()
    assert len(tagged) == 500 and all(0 <= r["slice"] < 4 for r in tagged)
    assert all(r["slice"] == 0 for r in tagged if r["k"] is None)
    parts = [slices.hash_slice(df, "k", 4, only=i).count() for i in range(4)]
    assert sum(parts) == 500
    assert slices.hash_slice(df, "k", 1, only=0).count() == 500
    import hashlib
    for r in tagged:
        if r["k"] is not None:
            assert r["slice"] == int(hashlib.md5(str(r["k"]).encode()).hexdigest()[:4], 16) % 4


def test_unique_semantics(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None), (3, "c")], "t int, c string")
    u = {(r["t"], r["c"], r["rows"]) for r in con.check_unique(df, ["t", "c"]).collect()}
    assert u == {(1, "a", 2)}
    pk = {(r["t"], r["c"], r["rows"]) for r in con.check_unique(df, ["t", "c"], primary=True).collect()}
    assert pk == {(1, "a", 2), (None, "b", 2), (2, None, 1)}


def test_rules_null_check_passes(spark):
    df = spark.createDataFrame([(1, None), (-1, "x"), (None, "posted")], "line_no int, status string")
    out = {r["rule"]: r["violations"] for r in con.check_rows(
        df, [not_null("status"), check("pos", F.col("line_no") > 0)]).collect()}
    assert out == {"not_null_status": 1, "pos": 1}


def test_foreign_key_null_passes(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 99)], "id int, p int")
    parent = spark.createDataFrame([(10,), (10,)], "p int")
    assert sorted(r["id"] for r in con.check_foreign_key(child, ["p"], parent).collect()) == [3, 4]
    flagged = {r["id"]: r["_has_parent"] for r in con.with_parent_flag(child, ["p"], parent).collect()}
    assert flagged == {1: True, 2: None, 3: False, 4: False}


def test_ledger_currency_rule(spark):
    df = spark.createDataFrame([("USD",), ("usd",), (" USD",), ("USD ",), (None,)], "currency string")
    rule = [r for r in ledger_rules() if r.name == "check_currency"][0]
    assert df.filter(rule.broken).count() == 3


def test_content_diff_counts_multiplicity(spark):
    src = spark.createDataFrame([(1, ["a"], None), (1, ["a"], None), (2, [], "x")], "k int, t array<string>, s string")
    tgt = spark.createDataFrame([(1, ["a"], None), (3, None, "y")], "k int, t array<string>, s string")
    r = verify.verify_content(src, tgt).first()
    assert (r["source_rows"], r["target_rows"], r["missing_rows"], r["extra_rows"], r["ok"]) == (3, 2, 2, 1, False)
    assert r["source_rows"] - r["missing_rows"] == r["target_rows"] - r["extra_rows"]


def test_latest_version_and_upsert(spark):
    schema = "tenant_id int, entry_id int, v string, updated_at string, status string"
    rows = [(1, 1, "old", None, "posted"), (1, 1, "new", "2026-01-02 00:00:00", "posted"),
            (1, 2, "a", "2026-01-01 00:00:00", None), (1, 2, "b", "2026-01-01 00:00:00", "void"),
            (None, 3, "nullkey", None, None), (1, 4, "dup", None, None), (1, 4, "dup", None, None)]
    df = spark.createDataFrame(rows, schema).withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    got = {(r["entry_id"]): (r["v"], r["versions"]) for r in versions.latest_version(df, ["tenant_id", "entry_id"]).collect()}
    assert got == {1: ("new", 2), 2: ("b", 2), 4: ("dup", 1)}
    target = spark.createDataFrame([(1, 1, "t", None, None), (1, 9, "only_t", None, None)], schema) \
        .withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    merged, quarantined = versions.upsert(df, target, ["tenant_id", "entry_id"])
    m = {r["entry_id"]: r["v"] for r in merged.collect()}
    assert m == {1: "new", 2: "b", 4: "dup", 9: "only_t"}
    assert quarantined.count() == 1
    again, _ = versions.upsert(df, merged, ["tenant_id", "entry_id"])
    assert {r["entry_id"]: r["v"] for r in again.collect()} == m


def test_dedupe_keeps_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)], "k int, v string")
    got = {(r["k"], r["v"], r["copies"]) for r in versions.dedupe_exact(df).collect()}
    assert got == {(1, "a", 2), (1, "b", 1), (None, None, 2)}


def test_top_keys_ties_and_null(spark):
    df = spark.createDataFrame([(k,) for k in [5, 5, 3, 3, None, None, None, 7]], "k int")
    top = [(r["rank"], r["k"], r["rows"]) for r in slices.top_keys(df, "k", 2).orderBy("rank").collect()]
    assert top == [(1, 3, 2), (2, 5, 2)]
    assert slices.top_keys(df, "k", 2).first()["share"] == pytest.approx(2 / 8)


def test_spec_validation():
    with pytest.raises(ValueError):
        TableSpec("t", key=("a",), buckets=0)
    with pytest.raises(ValueError):
        TableSpec("t")
    s = TableSpec("t", key=("a", "b"), buckets=3)
    assert s.layout_key == ("a",) and s.order_cols == ("b",) and s.slice_key == ("a", "b")
    g = TableSpec("t", key=("r1", "r2", "x"), hash_cols=("r1", "r2"))
    assert g.layout_key == ("r1", "r2") and g.order_cols == ("x",)


def test_md5_slice_composite_and_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 2)], "a int, b int")
    s = [r[0] for r in df.select(md5_slice(["a", "b"], 4)).collect()]
    assert s[1] == 0 and 0 <= s[0] < 4


def test_approximations_within_bounds(spark, sf001):
    from shardshift.sources.files import read_table
    led = read_table(spark, sf001, "ledger_entries")
    exact = {r["column_name"]: r["ndv"] for r in stats.column_profile(led).collect()}
    approx = {r["column_name"]: r["ndv_approx"] for r in stats.approx_profile(led).collect()}
    for c, n in exact.items():
        assert (approx[c] == 0) if n == 0 else abs(approx[c] - n) <= 0.05 * n, c
    total = led.filter(F.col("entry_id").isNotNull()).count()
    ids = sorted(r[0] for r in led.filter(F.col("entry_id").isNotNull()).select("entry_id").collect())
    import bisect
    prev = None
    for r in stats.split_points(led, "entry_id", 8).orderBy("split").collect():
        frac = bisect.bisect_right(ids, r["value"]) / total
        assert abs(frac - r["split"] / 8) <= 0.01
        assert prev is None or r["value"] >= prev
        prev = r["value"]
    n = led.count()
    true = {r["tenant_id"]: r["count"] for r in led.groupBy("tenant_id").count().collect() if r["tenant_id"] is not None}
    hot = {r["tenant_id"]: r["est_rows"] for r in stats.hot_keys(led, "tenant_id", 0.02).collect()}
    for t, c in true.items():
        if c >= 0.025 * n:
            assert t in hot
        if c < 0.015 * n:
            assert t not in hot
    for t, est in hot.items():
        assert abs(est - true[t]) <= 0.005 * n


def test_approx_profile_odd_values(spark, odd):
    import datetime as dt
    from shardshift.sources.files import read_table
    rows = [("", "A", None, dt.datetime(2024, 1, 1), 1.5), (" ", "a", None, dt.datetime(2024, 1, 1, 0, 0, 1), -0.5),
            ("x", "a ", None, None, 0.0), ("", None, None, dt.datetime(2024, 1, 1), -0.0),
            ("y", "A", None, None, float("nan")), ("z", "A", None, None, float("nan"))]
    df = spark.createDataFrame(rows, "s string, t string, n bigint, ts timestamp, d double")
    got = {r["column_name"]: r["ndv_approx"] for r in stats.approx_profile(df).collect()}
    exact = {r["column_name"]: r["ndv"] for r in stats.column_profile(df).collect()}
    assert got == {"s": 5.0, "t": 3.0, "n": 0.0, "ts": 2.0, "d": 4.0}
    assert got == {c: float(n) for c, n in exact.items()}
    led = read_table(spark, odd, "ledger_entries")
    exact = {r["column_name"]: r["ndv"] for r in stats.column_profile(led).collect()}
    approx = {r["column_name"]: r["ndv_approx"] for r in stats.approx_profile(led).collect()}
    for c, n in exact.items():
        assert (approx[c] == 0) if n == 0 else abs(approx[c] - n) <= 0.05 * n, c


def test_hot_keys_survive_many_partitions(spark):
    # one key holds a third of the rows, spread over 16 partitions among many distinct keys
    df = spark.range(0, 30_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    hot = {r["k"]: r["est_rows"] for r in stats.hot_keys(df, "k", 0.02).collect()}
    assert hot == {-1: 10_000}


def test_hot_keys_exact_for_large_ids_beside_nulls_and_nan(spark):
    big = 2**60 + 1  # above 2**53, where a double cannot hold every integer
    ids = [(big,)] * 40 + [(None,)] * 30 + [(2**60 + 3 + i,) for i in range(30)]
    hot = {r["k"]: r["est_rows"] for r in stats.hot_keys(
        spark.createDataFrame(ids, "k bigint").repartition(3), "k", 0.3).collect()}
    assert hot == {big: 40}
    floats = [(float("nan"),)] * 35 + [(None,)] * 35 + [(0.5 * i,) for i in range(30)]
    hot = list(stats.hot_keys(spark.createDataFrame(floats, "k double").repartition(3), "k", 0.3).collect())
    assert len(hot) == 1 and hot[0]["k"] != hot[0]["k"] and hot[0]["est_rows"] == 35


def test_refresh_stats_respects_flags(spark):
    from shardshift.session import fresh_database
    db = fresh_database(spark, "t_stats")
    spark.createDataFrame([(1, Decimal("1.50"), "b"), (2, None, "a")], "k int, d decimal(18,2), s string") \
        .write.saveAsTable(f"{db}.t")
    assert stats.refresh_stats(spark, f"{db}.t", had_stats=False).count() == 0
    assert stats.refresh_stats(spark, f"{db}.t", had_stats=True, option=False).count() == 0
    rep = {r["column_name"]: r for r in stats.refresh_stats(spark, f"{db}.t", had_stats=True).collect()}
    assert rep["d"]["min_value"] == "1.50" and rep["d"]["nulls"] == 1 and rep["s"]["min_value"] == "a"
    assert stats.has_statistics(spark, f"{db}.t")


def test_slice_plan_methods_and_even_split(spark):
    rows = [("a", 100_003, 4), ("b", 99_999, 4), ("c", 0, 4), ("d", -1, 4), ("e", None, 4), ("f", 100_000, 0),
            ("g", 100_000, 1), ("h", 250_000, None), ("i", 2**60 + 7, 4)]
    got = slices.slice_plan(spark.createDataFrame(rows, "t string, est bigint, n int"), "est", "n").collect()
    by = {}
    for r in got:
        by.setdefault(r["t"], []).append((r["method"], r["slice"], r["expected_rows"]))
    assert sorted(by["a"]) == [("copy", 0, 25_001), ("copy", 1, 25_001), ("copy", 2, 25_001), ("copy", 3, 25_000)]
    assert by["b"] == [("insert", 0, 99_999)]
    assert by["c"] == [("skip", 0, 0)]
    for t in ("d", "e", "f", "h"):
        assert by[t] == [(None, None, None)], t
    assert by["g"] == [("copy", 0, 100_000)]
    assert sorted(by["i"]) == [("copy", s, 2**58 + (2 if s < 3 else 1)) for s in range(4)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_copy_plan_by_slice_covers_eligible_targets(spark, dataset):
    import duckdb
    from shardshift.jobs import catalog as catalog_jobs
    from shardshift.jobs import plan
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{dataset}"
    est = dict(duckdb.connect().execute(
        f"SELECT rel_id, row_estimate FROM read_parquet('{data_dir}/relations.parquet')").fetchall())
    target = ("batch_id", "db_name", "schema_name", "rel_name")
    eligible = {tuple(r[c] for c in target): r["source_rel_id"]
                for r in catalog_jobs.eligibility_check(spark, data_dir).collect() if r["eligible"]}
    groups = {}
    for r in plan.copy_plan_by_slice(spark, data_dir).collect():
        groups.setdefault(tuple(r[c] for c in target), []).append(r)
    assert set(groups) == set(eligible)
    for key, rs in groups.items():
        first = rs[0]
        assert first["source_rel_id"] == eligible[key] and first["row_estimate"] == est.get(eligible[key])
        e, n = first["row_estimate"], first["slices"]
        parts = sorted((r["slice"], r["expected_rows"]) for r in rs)
        if e is None or e < 0 or n is None or n < 1:
            assert [(r["method"], r["slice"], r["expected_rows"]) for r in rs] == [(None, None, None)]
        elif e == 0:
            assert [(r["method"], r["slice"], r["expected_rows"]) for r in rs] == [("skip", 0, 0)]
        elif e < 100_000:
            assert [(r["method"], r["slice"], r["expected_rows"]) for r in rs] == [("insert", 0, e)]
        else:
            assert {r["method"] for r in rs} == {"copy"} and [s for s, _ in parts] == list(range(n))
            sizes = [x for _, x in parts]
            assert sum(sizes) == e and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


def test_slice_plan_random_tables_match_arithmetic(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        est = rnd.choice([None, -1, 0, rnd.randint(1, 99_999), 100_000, rnd.randint(100_001, 10**9)])
        n = rnd.choice([None, 0, 1, 2, 3, 4, 7, 16])
        rows.append((i, est, n))
    got = {}
    for r in slices.slice_plan(spark.createDataFrame(rows, "t int, est bigint, n int"), "est", "n").collect():
        got.setdefault(r["t"], []).append((r["method"], r["slice"], r["expected_rows"]))
    for t, est, n in rows:
        if est is None or est < 0 or n is None or n < 1:
            want = [(None, None, None)]
        elif est == 0:
            want = [("skip", 0, 0)]
        elif est < 100_000:
            want = [("insert", 0, est)]
        else:
            want = [("copy", s, est // n + (1 if s < est % n else 0)) for s in range(n)]
        assert sorted(got[t], key=lambda x: (x[1] is None, x[1])) == want, (t, est, n)


def test_a_bare_folder_lies_in_the_default_store(spark):
    from shardshift.session import new_folder, with_scheme

    assert new_folder(spark, "x").startswith("file:/")
    assert with_scheme(spark, "/shared/state/") == "file:/shared/state"
    settings = spark._jsc.hadoopConfiguration()
    settings.set("fs.viewfs.mounttable.cluster.link./shared", "file:///tmp")
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert with_scheme(spark, "/shared/state") == "viewfs://cluster/shared/state"
        assert with_scheme(spark, "file:///own") == "file:/own"
    finally:
        settings.set("fs.defaultFS", before)
