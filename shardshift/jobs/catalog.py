"""Jobs over a catalog snapshot and its migration requests (dry-run reports; nothing is changed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.operators import catalog as cat
from shardshift.operators import lineage
from shardshift.sources.files import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def key_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key, hash group, slice key and layout key of every table."""
    return cat.key_shape(_t(spark, data_dir, "relations"), _t(spark, data_dir, "rel_columns"))


def copyable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns a copy must move per table, in ordinal order."""
    return cat.copyable_columns(_t(spark, data_dir, "relations"), _t(spark, data_dir, "rel_columns"))


def generated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored generated columns the new table must recompute."""
    return cat.generated_columns(_t(spark, data_dir, "relations"), _t(spark, data_dir, "rel_columns"))


def backup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic backup name of every table and whether it already exists."""
    return cat.backup_names(_t(spark, data_dir, "relations"))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names matched to catalog objects, repeats counted once."""
    return cat.resolve_requests(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def migration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and next action of every requested table."""
    return cat.migration_status(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def batch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rolled-up state per request batch."""
    return cat.batch_state(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def eligibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate, resume, skip or stop, per requested table."""
    return cat.eligibility_check(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def analyze_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each eligible table gets its statistics refreshed after the copy."""
    return cat.analyze_plan(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated tables whose shard count differs from the request."""
    return cat.layout_drift(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def indexes_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary indexes to rebuild after each table's load."""
    return cat.indexes_to_rebuild(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per kind and layout in every database."""
    return cat.catalog_summary(_t(spark, data_dir, "relations"))


def duplicate_relation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table names used in several schemas of one database."""
    return cat.duplicate_relation_names(_t(spark, data_dir, "relations"))


def partition_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitioned tables, their partitions and layout disagreements."""
    return cat.partition_families(_t(spark, data_dir, "relations"))


def orphan_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backups with no table of the original name beside them."""
    return cat.orphan_backups(_t(spark, data_dir, "relations"))


def backup_schema_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each rebuilt table keep its backup's columns and types?"""
    return cat.backup_schema_match(_t(spark, data_dir, "relations"), _t(spark, data_dir, "rel_columns"))


def dangling_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency rows naming objects missing from the catalog."""
    return lineage.dangling(_t(spark, data_dir, "view_deps"), _t(spark, data_dir, "relations"))


def _views(relations: DataFrame) -> DataFrame:
    return relations.filter(F.col("kind") == "view").select(F.col("rel_id").alias("id"))


def _batch_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = cat.seeds(_t(spark, data_dir, "migration_requests"), _t(spark, data_dir, "relations"))
    return s.select(F.col("batch_id").alias("group"), "id")


def seed_view_sets(spark: SparkSession, data_dir: str, seed_ids: DataFrame) -> DataFrame:
    """(seed, id, step): views depending on each seed object through views only.

    A batch's dependent set is the union of its seeds' sets, so each seed is
    explored once however many batches name it.
    """
    relations = _t(spark, data_dir, "relations")
    edges = lineage.view_edges(_t(spark, data_dir, "view_deps"))
    roots = seed_ids.select("id").distinct().select(F.col("id").alias("group"), "id")
    return lineage.dependents(roots, edges, _views(relations)).withColumnRenamed("group", "seed")


def batch_view_sets(seeds: DataFrame, per_seed: DataFrame) -> DataFrame:
    """(group, id): the union of the seeds' dependent sets per group."""
    joined = seeds.select("group", F.col("id").alias("seed")).join(per_seed, "seed")
    return joined.select("group", "id").distinct()


def dependent_view_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(group, id): views depending on each batch's tables through views only."""
    s = _batch_seeds(spark, data_dir)
    return batch_view_sets(s, seed_view_sets(spark, data_dir, s))


def dependent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views depending on a batch's tables, with their parents inside the set."""
    edges = lineage.view_edges(_t(spark, data_dir, "view_deps"))
    members = dependent_view_sets(spark, data_dir)
    out = lineage.parents_within(members, edges)
    return out.select(F.col("group").alias("batch_id"), F.col("id").alias("view_id"), "depends_on")


def _view_order(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = lineage.view_edges(_t(spark, data_dir, "view_deps"))
    members = dependent_view_sets(spark, data_dir)
    pe = members.join(edges, members.id == edges.child).select("group", "child", "parent")
    return lineage.dependency_order(members, pe)


def view_create_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation order of each batch's dependent views; drop order is the reverse."""
    o = _view_order(spark, data_dir)
    return o.select(F.col("group").alias("batch_id"), F.col("id").alias("view_id"), "level", "create_pos", "drop_pos")


def table_order(spark: SparkSession, data_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    s = seeds if seeds is not None else _batch_seeds(spark, data_dir)
    edges = lineage.fk_edges(_t(spark, data_dir, "fk_constraints"))
    pe = s.join(edges, s.id == edges.child).select("group", "child", "parent")
    return lineage.dependency_order(s, pe)


def table_fk_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents-first copy order of each batch's tables by foreign keys."""
    o = table_order(spark, data_dir)
    return o.select(F.col("group").alias("batch_id"), F.col("id").alias("rel_id"), "level", "create_pos", "drop_pos")


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and tables a batch cannot order because of a dependency cycle."""
    v = _view_order(spark, data_dir).filter(F.col("level").isNull()).select("group", "id", F.lit("view").alias("kind"))
    t = table_order(spark, data_dir).filter(F.col("level").isNull()).select("group", "id", F.lit("table").alias("kind"))
    return v.unionByName(t).select(F.col("group").alias("batch_id"), F.col("id").alias("rel_id"), "kind")


def blockers(spark: SparkSession, data_dir: str, seeds: DataFrame, members: DataFrame) -> DataFrame:
    """Inbound foreign keys and materialized views for seeds(group, id) and their dependent views."""
    relations = _t(spark, data_dir, "relations")
    fks = _t(spark, data_dir, "fk_constraints")
    inbound = fks.join(seeds.select("group", F.col("id").alias("parent_id")), "parent_id")
    inbound = inbound.join(seeds.select("group", F.col("id").alias("child_id")), ["group", "child_id"], "left_anti")
    inbound = inbound.select("group", F.lit("inbound_fk").alias("reason"), F.col("child_id").alias("id"),
                             F.col("parent_id").alias("target"))
    edges = lineage.view_edges(_t(spark, data_dir, "view_deps"))
    matviews = relations.filter(F.col("kind") == "matview").select(F.col("rel_id").alias("child"))
    mv_edges = edges.join(matviews, "child", "left_semi")
    reached = seeds.select("group", "id").unionByName(members.select("group", "id"))
    mv = reached.join(mv_edges, reached.id == mv_edges.parent).select(
        "group", F.lit("matview").alias("reason"), F.col("child").alias("id"), F.col("parent").alias("target"))
    out = inbound.unionByName(mv).distinct()
    return out.select(F.col("group").alias("batch_id"), "reason", "id", "target")


def migration_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound foreign keys and materialized views that stop a batch."""
    s = _batch_seeds(spark, data_dir)
    members = batch_view_sets(s, seed_view_sets(spark, data_dir, s))
    return blockers(spark, data_dir, s, members)


def complete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that must join a batch so that no foreign key enters from outside, and whether they can."""
    seeds = _batch_seeds(spark, data_dir)
    edges = lineage.fk_edges(_t(spark, data_dir, "fk_constraints"))
    found = lineage.dependents(seeds, edges, edges.select(F.col("child").alias("id")).distinct())
    added = found.join(seeds, ["group", "id"], "left_anti")
    movable = (_t(spark, data_dir, "relations").filter(F.col("kind").isin("table", "partition") & F.col("colocated"))
               .select(F.col("rel_id").alias("id"), F.lit(True).alias("can_join")))
    return added.join(movable, "id", "left").select(F.col("group").alias("batch_id"), F.col("id").alias("rel_id"), F.col("step").cast("int").alias("hops"),
                                                    F.coalesce("can_join", F.lit(False)).alias("can_join"))


def schedule_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which batches can run at the same time, and which wait for earlier ones that replace the same tables or views.

    Batches also conflict when a foreign key leads from a table of one to a
    table of the other.  A batch runs one wave after the last one it waits for.
    """
    requests = _t(spark, data_dir, "migration_requests")
    batches = requests.groupBy("batch_id").agg(F.min("requested_at").alias("first_at"))
    seeds = _batch_seeds(spark, data_dir)
    views = batch_view_sets(seeds, seed_view_sets(spark, data_dir, seeds))
    touched = seeds.select("group", "id").unionByName(views).distinct()
    keys = lineage.fk_edges(_t(spark, data_dir, "fk_constraints"))
    one, other = (df.select(F.col("group").alias(name), F.col("id").alias(key)) for df, name, key in ((touched, "a", "id"), (touched, "b", "id")))
    child, parent = seeds.select(F.col("group").alias("a"), F.col("id").alias("child")), seeds.select(F.col("group").alias("b"), F.col("id").alias("parent"))
    met = one.join(other, "id").select("a", "b").unionByName(keys.join(child, "child").join(parent, "parent").select("a", "b"))
    met = met.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    a, b = (batches.select(F.col("batch_id").alias(x), F.struct("first_at", "batch_id").alias(f"{x}_order")) for x in "ab")
    later = F.col("a_order") > F.col("b_order")
    waits = met.join(a, "a").join(b, "b").select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("child"), F.when(later, F.col("b")).otherwise(F.col("a")).alias("parent"))
    all_of_them = F.lit(0).cast("bigint").alias("group")
    order = lineage.dependency_order(batches.select(all_of_them, F.col("batch_id").alias("id")), waits.select(all_of_them, "child", "parent"))
    lists = waits.groupBy(F.col("child").alias("id")).agg(F.sort_array(F.collect_list("parent")).alias("waits_for"))
    return order.join(lists, "id", "left").select(F.col("id").alias("batch_id"), (F.col("level") + 1).alias("wave"),
                                                  F.coalesce("waits_for", F.array().cast("array<bigint>")).alias("waits_for"))


def dependents_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: views depending on it through chains of views, and the longest chain."""
    relations = _t(spark, data_dir, "relations")
    edges = lineage.view_edges(_t(spark, data_dir, "view_deps"))
    roots = cat.data_relations(relations).select(F.col("rel_id").alias("id"))
    out = lineage.reach_counts(roots, edges, _views(relations))
    return out.select(F.col("id").alias("rel_id"), "views", "depth")
