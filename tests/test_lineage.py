"""Dependency ordering against a brute-force implementation of its definition."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from shardshift.jobs import catalog, plan
from shardshift.operators import catalog as objects
from shardshift.operators import lineage
from tests.conftest import data_root


def brute_order(nodes, parents):
    """level, create_pos per node by the definition: (level, greatest parent position, id), parents first."""
    level, pos = {}, {}
    remaining = set(nodes)
    n = 0
    while True:
        ready = [v for v in remaining if all(p in pos for p in parents.get(v, ()))]
        if not ready:
            break
        lv = len({level[x] for x in level}) if level else 0
        keyed = sorted(ready, key=lambda v: (max((pos[p] for p in parents.get(v, ())), default=0), v))
        for v in keyed:
            n += 1
            level[v] = max((level[p] + 1 for p in parents.get(v, ())), default=0)
            pos[v] = n
        remaining -= set(ready)
        del lv
    return level, pos, n


def spark_order(spark, group_nodes, edges):
    nodes = spark.createDataFrame([(g, v) for g, vs in group_nodes.items() for v in vs], "group bigint, id bigint")
    pe = spark.createDataFrame([(g, c, p) for g, c, p in edges] or [], "group bigint, child bigint, parent bigint")
    return {(r["group"], r["id"]): (r["level"], r["create_pos"], r["drop_pos"])
            for r in lineage.dependency_order(nodes, pe).collect()}


def test_tie_rule_follows_parent_position(spark):
    # roots 1 and 2, 4 reads 1, 3 reads 2: order 1, 2, 4, 3
    got = spark_order(spark, {7: [1, 2, 3, 4]}, [(7, 4, 1), (7, 3, 2)])
    assert [v for (_, v), _ in sorted(got.items(), key=lambda kv: kv[1][1])] == [1, 2, 4, 3]
    assert got[(7, 4)] == (1, 3, 2)


def test_chain_parent_first_and_cycle(spark):
    got = spark_order(spark, {1: [1, 2, 3], 2: [1, 2], 3: [10, 20]},
                      [(1, 3, 2), (1, 2, 1), (2, 1, 2), (2, 2, 1), (3, 10, 20)])
    assert [got[(1, v)][1] for v in (1, 2, 3)] == [1, 2, 3]
    assert got[(2, 1)] == (None, None, None) and got[(2, 2)] == (None, None, None)
    assert got[(3, 20)][1] == 1 and got[(3, 10)][1] == 2


def test_downstream_of_cycle_is_unplaced(spark):
    got = spark_order(spark, {1: [1, 2, 3, 4]}, [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 9)])
    assert got[(1, 3)][0] is None
    assert got[(1, 4)] == (0, 1, 1)


def test_diamond_levels(spark):
    got = spark_order(spark, {1: [1, 2, 3, 4]}, [(1, 2, 1), (1, 3, 1), (1, 4, 2), (1, 4, 3)])
    assert got[(1, 4)][0] == 2 and got[(1, 4)][1] == 4


@pytest.mark.parametrize("seed", [3, 11])
def test_random_graphs_match_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    group_nodes, edges = {}, []
    for g in range(1, 5):
        nodes = rnd.sample(range(1, 200), 30)
        group_nodes[g] = nodes
        for i, child in enumerate(nodes):
            for parent in rnd.sample(nodes[:i] or [child], min(i, rnd.randint(0, 3))):
                edges.append((g, child, parent))
        edges.append((g, nodes[5], 999))  # a parent outside the set is ignored
        edges.append((g, nodes[7], nodes[7]))  # a self edge blocks its node, as a cycle does
        if g % 2:
            edges.append((g, nodes[10], nodes[20]))  # may close a cycle
        edges.append((g, nodes[3], nodes[1]))  # repeated edges count once
        edges.append((g, nodes[3], nodes[1]))
    got = spark_order(spark, group_nodes, edges)
    for g, nodes in group_nodes.items():
        parents = defaultdict(set)
        for gg, c, p in edges:
            if gg == g and p in nodes:
                parents[c].add(p)
        level, pos, n = brute_order(nodes, parents)
        for v in nodes:
            assert got[(g, v)] == (level.get(v), pos.get(v), None if v not in pos else n + 1 - pos[v]), (g, v)


def _snapshot(data_dir):
    con = duckdb.connect()
    return {t: con.execute(f"SELECT * FROM read_parquet('{data_dir}/{t}.parquet')").fetchdf()
            for t in ("relations", "view_deps", "fk_constraints")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_view_and_table_order_match_brute_force(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    snap = _snapshot(data_dir)
    views = catalog.dependent_views(spark, data_dir).collect()
    vd = snap["view_deps"]
    edges = {(int(a), int(b)) for a, b, t in zip(vd.view_id, vd.ref_id, vd.dep_type) if t == "n" and a != b}
    members = defaultdict(set)
    for r in views:
        members[r["batch_id"]].add(r["view_id"])
    got = {(r["batch_id"], r["view_id"]): (r["level"], r["create_pos"], r["drop_pos"])
           for r in catalog.view_create_order(spark, data_dir).collect()}
    assert set(got) == {(b, v) for b, vs in members.items() for v in vs}
    for b, vs in members.items():
        parents = {v: {p for (c, p) in edges if c == v and p in vs} for v in vs}
        level, pos, n = brute_order(vs, parents)
        for v in vs:
            exp = (level.get(v), pos.get(v), None if v not in pos else n + 1 - pos[v])
            assert got[(b, v)] == exp, (b, v)
    fk = snap["fk_constraints"]
    fk_edges = {(int(c), int(p)) for c, p in zip(fk.child_id, fk.parent_id) if c != p}
    seeds = defaultdict(set)
    for r in catalog.eligibility_check(spark, data_dir).collect():
        if r["eligible"]:
            seeds[r["batch_id"]].add(r["source_rel_id"])
    tables = {(r["batch_id"], r["rel_id"]): (r["level"], r["create_pos"], r["drop_pos"])
              for r in catalog.table_fk_order(spark, data_dir).collect()}
    assert set(tables) == {(b, v) for b, vs in seeds.items() for v in vs}
    for b, vs in seeds.items():
        parents = {v: {p for (c, p) in fk_edges if c == v and p in vs} for v in vs}
        level, pos, n = brute_order(vs, parents)
        for v in vs:
            assert tables[(b, v)] == (level.get(v), pos.get(v), None if v not in pos else n + 1 - pos[v])
    cycles = {(r["batch_id"], r["rel_id"], r["kind"]) for r in catalog.dependency_cycles(spark, data_dir).collect()}
    expected = {(b, v, "view") for (b, v), x in got.items() if x[0] is None}
    expected |= {(b, v, "table") for (b, v), x in tables.items() if x[0] is None}
    assert cycles == expected
    plan_rows = plan.plan_migration(spark, data_dir).collect()
    for r in plan_rows:
        if r["create_pos"] is not None:
            assert any(tables[(r["batch_id"], s)][1] == r["create_pos"] for s in seeds[r["batch_id"]])


def test_positions_are_exact_for_many_rows(spark):
    from pyspark.sql import functions as F

    from shardshift.functions.ranking import positions

    rows = spark.range(60_000).select((F.col("id") % 2).alias("g"), F.hash("id").alias("h"), "id")
    found = positions(rows, ["g"], ["h", "id"], partitions=8)
    expected = "row_number() over (partition by g order by h, id)"
    assert found.withColumn("want", F.expr(expected)).filter("pos != want").count() == 0
    assert found.count() == 60_000


def test_long_chains_take_few_checkpoints(spark, monkeypatch):
    written = []
    monkeypatch.setattr(lineage, "checkpoint", lambda df, keep=lineage.checkpoint: written.append(1) or keep(df))
    n = 65
    chain = [(1, i + 1, i) for i in range(n)] + [(1, 1000 + i, i) for i in range(0, n, 9)] + [(1, 7, 3), (1, 64, 2)]
    got = spark_order(spark, {1: [*range(n + 1), *range(1000, 1000 + n, 9)]}, chain)
    parents = defaultdict(set)
    for _, child, parent in chain:
        parents[child].add(parent)
    level, pos, count = brute_order([v for _, v in got], parents)
    assert {v: p[:2] for (_, v), p in got.items()} == {v: (level[v], pos[v]) for v in pos}
    assert len(written) < n / 3
    written.clear()
    ids = spark.range(n + 1)
    edges = spark.createDataFrame([(c, p) for _, c, p in chain if c < 1000] + [(0, 20)], "child long, parent long")
    found = lineage.dependents(spark.createDataFrame([(5, 0), (6, 60)], "group long, id long"), edges, ids)
    steps = {(r["group"], r["id"]): r["step"] for r in found.collect()}
    # 3 leads to 7 and 2 to 64; 20 leads back to 0
    expected = {i: min(i, i - 3 if i >= 7 else i) for i in range(1, n + 1)} | {64: 3, 65: 4, 0: 18}
    assert {i: s for (g, i), s in steps.items() if g == 5} == expected
    assert {i: s for (g, i), s in steps.items() if g == 6} == {61: 1, 62: 2, 63: 3, 64: 4, 65: 5}
    assert len(written) < n / 5


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_completed_and_scheduled_batches_match_a_plain_search(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    con = duckdb.connect()
    fks = {(int(c), int(p)) for c, p in con.execute(f"SELECT child_id, parent_id FROM read_parquet('{data_dir}/fk_constraints.parquet')").fetchall() if c != p}
    kinds = dict(con.execute(f"SELECT rel_id, kind IN ('table', 'partition') AND coalesce(colocated, false) FROM read_parquet('{data_dir}/relations.parquet')").fetchall())
    first_at = dict(con.execute(f"SELECT batch_id, min(requested_at) FROM read_parquet('{data_dir}/migration_requests.parquet') GROUP BY 1").fetchall())
    seeds, views = defaultdict(set), defaultdict(set)
    for r in catalog.eligibility_check(spark, data_dir).collect():
        if r["eligible"]:
            seeds[r["batch_id"]].add(r["source_rel_id"])
    for r in catalog.dependent_views(spark, data_dir).collect():
        views[r["batch_id"]].add(r["view_id"])

    expected = set()
    for b, own in seeds.items():
        reached, step, last = set(own), 0, set(own)
        while last:
            step += 1
            last = {c for c, p in fks if p in last} - reached
            reached |= last
            expected |= {(b, i, step, kinds.get(i, False)) for i in last}
    assert {tuple(r) for r in catalog.complete_batches(spark, data_dir).collect()} == expected

    order = sorted(first_at, key=lambda b: (first_at[b], b))
    waves = {}
    for n, b in enumerate(order):
        waits = sorted(a for a in order[:n] if seeds[a] & seeds[b] or views[a] & views[b]
                       or any((c in seeds[a] and p in seeds[b]) or (c in seeds[b] and p in seeds[a]) for c, p in fks))
        waves[b] = (1 + max((waves[a][0] for a in waits), default=0), waits)
    found = {r["batch_id"]: (r["wave"], r["waits_for"]) for r in catalog.schedule_batches(spark, data_dir).collect()}
    assert found == waves


def test_catalog_tables_are_joined_by_shuffles(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    relations = table("relations", [(1, "app", "public", "orders", "table", True, 1, True), (2, "app", "public", "v_orders", "view", None, None, False)],
                      "rel_id long, db_name string, schema_name string, rel_name string, kind string, colocated boolean, tablets int, has_stats boolean")
    requests = table("requests", [(7, "app", "public", "orders", 4, True, True, 2)],
                     "batch_id long, db_name string, schema_name string, rel_name string, shards int, analyze boolean, execute boolean, copy_workers int")
    deps = table("deps", [(2, 1, "n")], "view_id long, ref_id long, dep_type string")
    seeds = objects.seeds(requests, relations)
    above = seeds.join(lineage.view_edges(deps), F.col("id") == F.col("parent")).select("batch_id", "child")
    planned = above._jdf.queryExecution().executedPlan().toString()
    assert planned.count("SortMergeJoin") == 3 and "Broadcast" not in planned
    assert [tuple(r) for r in above.collect()] == [(7, 2)]
