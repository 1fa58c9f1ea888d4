"""Operators over a catalog snapshot: keys, columns, backups, request targets and states.

The snapshot is a set of tables (``relations``, ``rel_columns``,
``migration_requests`` ...) exported from the database being migrated.  All
per-object lists are built with ``collect_list`` grouped by object, so a list
is bounded by one object's columns, partitions or indexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardshift.functions.naming import BACKUP_SUFFIX, backup_name_col, request_target
from shardshift.operators.transfer import DEFAULT_SLICES

DATA_KINDS = ("table", "partitioned", "partition")
MIGRATABLE_KINDS = ("table", "partition")
ERROR_STATES = ("corrupt", "missing", "not_a_table", "unknown")
TARGET = ["batch_id", "db_name", "schema_name", "rel_name"]


def _sorted_field(structs: Column, field: str) -> Column:
    return F.transform(F.array_sort(structs), lambda x: x[field])


def data_relations(relations: DataFrame) -> DataFrame:
    return relations.filter(F.col("kind").isin(*DATA_KINDS))


def key_shape(relations: DataFrame, rel_columns: DataFrame) -> DataFrame:
    """Per data relation: key columns, hash columns, slice key and layout key."""
    keys = (rel_columns.filter(~F.col("is_dropped") & F.col("key_pos").isNotNull())
            .groupBy("rel_id")
            .agg(F.collect_list(F.struct("key_pos", "col_name", "key_order")).alias("_k")))
    keys = keys.select(
        "rel_id",
        _sorted_field(F.col("_k"), "col_name").alias("key_cols"),
        _sorted_field(F.filter("_k", lambda x: x["key_order"] == "HASH"), "col_name").alias("hash_cols"),
    )
    rels = data_relations(relations).select("rel_id")
    out = rels.join(keys, "rel_id", "left")
    empty = F.array().cast("array<string>")
    key_cols = F.coalesce("key_cols", empty)
    hash_cols = F.coalesce("hash_cols", empty)
    return out.select(
        "rel_id",
        key_cols.alias("key_cols"),
        hash_cols.alias("hash_cols"),
        F.when(F.size(hash_cols) > 0, hash_cols).otherwise(key_cols).alias("slice_key"),
        F.when(F.size(hash_cols) > 0, hash_cols)
         .when(F.size(key_cols) > 0, F.slice(key_cols, 1, 1)).otherwise(empty).alias("layout_key"),
        (F.size(key_cols) > 0).alias("has_key"),
    )


def copyable_columns(relations: DataFrame, rel_columns: DataFrame) -> DataFrame:
    """Per data relation: stored columns in ordinal order, without dropped and generated ones."""
    cols = (rel_columns.filter(~F.col("is_dropped") & (F.col("generated") == ""))
            .groupBy("rel_id").agg(F.collect_list(F.struct("attnum", "col_name")).alias("_c")))
    cols = cols.select("rel_id", _sorted_field(F.col("_c"), "col_name").alias("columns"))
    out = data_relations(relations).select("rel_id").join(cols, "rel_id", "left")
    columns = F.coalesce("columns", F.array().cast("array<string>"))
    return out.select("rel_id", columns.alias("columns"), F.size(columns).cast("int").alias("n_columns"),
                      (F.size(columns) > 0).alias("copyable"))


def generated_columns(relations: DataFrame, rel_columns: DataFrame) -> DataFrame:
    """Stored generated columns per data relation, with their expressions (NULLs kept)."""
    gen = (rel_columns.filter(~F.col("is_dropped") & (F.col("generated") == "s"))
           .groupBy("rel_id").agg(F.collect_list(F.struct("attnum", "col_name", "default_expr")).alias("_g")))
    gen = gen.join(data_relations(relations).select("rel_id"), "rel_id", "left_semi")
    return gen.select("rel_id", _sorted_field(F.col("_g"), "col_name").alias("columns"),
                      _sorted_field(F.col("_g"), "default_expr").alias("expressions"))


def _names(relations: DataFrame, prefix: str) -> DataFrame:
    """All objects by name, to be joined by shuffles: compressed files look small enough to broadcast long after their rows are not."""
    return relations.hint("merge").select(
        F.col("db_name").alias(f"{prefix}db"), F.col("schema_name").alias(f"{prefix}schema"),
        F.col("rel_name").alias(f"{prefix}name"), F.col("rel_id").alias(f"{prefix}id"),
        F.col("kind").alias(f"{prefix}kind"), F.col("colocated").alias(f"{prefix}colocated"),
        F.col("tablets").alias(f"{prefix}tablets"), F.col("has_stats").alias(f"{prefix}has_stats"))


def backup_names(relations: DataFrame) -> DataFrame:
    """Per table or partitioned table that is not itself a backup: its backup name and presence."""
    rels = relations.filter(F.col("kind").isin("table", "partitioned") & ~F.col("rel_name").endswith(BACKUP_SUFFIX))
    named = rels.select("rel_id", "db_name", "schema_name", "rel_name",
                        backup_name_col(F.col("rel_name")).alias("backup_name"))
    others = _names(relations, "b_").select("b_db", "b_schema", "b_name").distinct().withColumn("_hit", F.lit(True))
    cond = ((named.db_name == others.b_db) & (named.schema_name == others.b_schema)
            & (named.backup_name == others.b_name))
    out = named.join(others, cond, "left")
    return out.select("rel_id", "rel_name", "backup_name",
                      F.octet_length("backup_name").cast("int").alias("backup_bytes"),
                      F.coalesce("_hit", F.lit(False)).alias("backup_exists"))


def request_targets(requests: DataFrame) -> DataFrame:
    """Distinct (batch, target) with the request rows behind it and their options."""
    t = requests.select("batch_id", *request_target(F.col("db_name"), F.col("schema_name"), F.col("rel_name")),
                        "shards", "analyze", "execute", "copy_workers")
    return t.groupBy(*TARGET).agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.max(F.coalesce("shards", F.lit(1))).cast("int").alias("requested_shards"),
        F.max(F.coalesce("copy_workers", F.lit(DEFAULT_SLICES))).cast("int").alias("requested_workers"),
        F.bool_and("analyze").alias("option_on"),
        F.bool_or("execute").alias("execute"),
    )


def with_objects(targets: DataFrame, relations: DataFrame) -> DataFrame:
    """Attach the matching object T and the object B carrying T's backup name beside it."""
    t = _names(relations, "t_")
    b = _names(relations, "b_")
    cond_t = ((targets.db_name == t.t_db) & (targets.schema_name == t.t_schema) & (targets.rel_name == t.t_name))
    out = targets.join(t, cond_t, "left")
    out = out.withColumn("_bname", backup_name_col(F.col("rel_name")))
    cond_b = ((out.db_name == b.b_db) & (out.schema_name == b.b_schema) & (out._bname == b.b_name))
    return out.join(b, cond_b, "left")


def state_col() -> Column:
    t = F.col("t_id").isNotNull()
    b = F.col("b_id").isNotNull()
    return (F.when(t & ~F.col("t_kind").isin(*MIGRATABLE_KINDS), F.lit("not_a_table"))
            .when(t & b, F.lit("phase1_done"))
            .when(t & (F.col("t_colocated") == F.lit(True)), F.lit("ready"))
            .when(t & (F.col("t_colocated") == F.lit(False)), F.lit("complete"))
            .when(t, F.lit("unknown"))
            .when(b, F.lit("corrupt"))
            .otherwise(F.lit("missing")))


def action_col(state: Column) -> Column:
    return (F.when(state == "ready", F.lit("migrate")).when(state == "phase1_done", F.lit("reload_from_backup"))
            .when(state == "complete", F.lit("skip")).otherwise(F.lit("error")))


def resolve_requests(requests: DataFrame, relations: DataFrame) -> DataFrame:
    targets = request_targets(requests)
    t = _names(relations, "t_")
    cond = ((targets.db_name == t.t_db) & (targets.schema_name == t.t_schema) & (targets.rel_name == t.t_name))
    out = targets.join(t, cond, "left")
    return out.select(*TARGET, "requests", F.col("t_id").alias("rel_id"), F.col("t_kind").alias("kind"),
                      F.col("t_id").isNotNull().alias("found"))


def target_states(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Every (batch, target) with its objects, state and action (reported, never raised)."""
    out = with_objects(request_targets(requests), relations)
    return out.withColumn("state", state_col()).withColumn("action", action_col(F.col("state")))


def migration_status(requests: DataFrame, relations: DataFrame) -> DataFrame:
    return target_states(requests, relations).select(*TARGET, "state", "action")


def batch_state(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """One state per batch: errors dominate, one shared state stands, phase1_done absorbs complete."""
    st = target_states(requests, relations)
    per = st.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("targets"),
                                     F.sort_array(F.collect_set("state")).alias("states"))
    states = F.col("states")
    has_error = F.exists(states, lambda s: s.isin(*ERROR_STATES))
    rolled = (F.when(has_error, F.lit("error"))
              .when(F.size(states) == 1, states[0])
              .when(states == F.array(F.lit("complete"), F.lit("phase1_done")), F.lit("phase1_done"))
              .otherwise(F.lit("error")))
    return per.select("batch_id", "targets", "states", rolled.alias("batch_state"))


def eligibility(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Per (batch, target): why a run would migrate, resume, skip or stop, and the rows' source."""
    st = target_states(requests, relations)
    t = F.col("t_id").isNotNull()
    reason = (F.when(~t, F.lit("not_found"))
              .when(~F.col("t_kind").isin(*MIGRATABLE_KINDS), F.lit("not_a_table"))
              .when(F.col("t_colocated") == F.lit(True), F.lit("colocated"))
              .when((F.col("t_colocated") == F.lit(False)) & F.col("b_id").isNotNull(), F.lit("resume"))
              .when(F.col("t_colocated") == F.lit(False), F.lit("already_uncolocated"))
              .otherwise(F.lit("unknown_colocation")))
    out = st.withColumn("reason", reason)
    source = (F.when(F.col("reason") == "colocated", F.col("t_id"))
              .when(F.col("reason") == "resume", F.col("b_id")))
    source_stats = (F.when(F.col("reason") == "colocated", F.col("t_has_stats"))
                    .when(F.col("reason") == "resume", F.col("b_has_stats")))
    return out.select(*TARGET, "reason", F.col("reason").isin("colocated", "resume").alias("eligible"),
                      source.alias("source_rel_id"), source_stats.alias("source_has_stats"),
                      "option_on", "requests", "requested_shards", "requested_workers", "state", "action",
                      F.col("t_id").alias("rel_id"), F.col("t_has_stats").alias("has_stats"),
                      F.col("t_tablets").alias("tablets"), F.col("b_id").alias("backup_rel_id"))


def eligibility_check(requests: DataFrame, relations: DataFrame) -> DataFrame:
    return eligibility(requests, relations).select(*TARGET, "reason", "eligible", "source_rel_id")


def seeds(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """(batch_id, id): the objects whose rows each batch copies."""
    e = eligibility(requests, relations).filter("eligible")
    return e.select("batch_id", F.col("source_rel_id").alias("id")).distinct()


def analyze_plan(requests: DataFrame, relations: DataFrame) -> DataFrame:
    e = eligibility(requests, relations).filter("eligible")
    had = F.coalesce(F.col("source_has_stats"), F.lit(False))
    return e.select(*TARGET, had.alias("had_stats"), F.col("option_on"), (had & F.col("option_on")).alias("will_analyze"))


def layout_drift(requests: DataFrame, relations: DataFrame) -> DataFrame:
    e = eligibility(requests, relations).filter(F.col("state") == "complete")
    drift = F.col("tablets").isNull() | (F.col("tablets") != F.col("requested_shards"))
    return e.select(*TARGET, "requested_shards", F.col("tablets").cast("int"), drift.alias("drift"))


def indexes_to_rebuild(requests: DataFrame, relations: DataFrame) -> DataFrame:
    s = seeds(requests, relations)
    idx = (relations.filter(F.col("kind") == "index").groupBy(F.col("parent_id").alias("id"))
           .agg(F.sort_array(F.collect_list("rel_id")).alias("indexes")))
    out = s.join(idx, "id", "left")
    indexes = F.coalesce("indexes", F.array().cast("array<bigint>"))
    return out.select("batch_id", F.col("id").alias("rel_id"), indexes.alias("indexes"),
                      F.size(indexes).cast("int").alias("n_indexes"))


def catalog_summary(relations: DataFrame) -> DataFrame:
    k = F.col("kind")
    data = k.isin("table", "partition")
    return relations.groupBy("db_name").agg(
        F.count_if(k == "table").alias("tables"),
        F.count_if(k == "partitioned").alias("partitioned"),
        F.count_if(k == "partition").alias("partitions"),
        F.count_if(k == "index").alias("indexes"),
        F.count_if(k == "view").alias("views"),
        F.count_if(k == "matview").alias("matviews"),
        F.count_if(data & (F.col("colocated") == F.lit(True))).alias("colocated_tables"),
        F.count_if(data & (F.col("colocated") == F.lit(False))).alias("sharded_tables"),
        F.count_if((k == "table") & F.col("rel_name").endswith(BACKUP_SUFFIX)).alias("backups"),
    )


def duplicate_relation_names(relations: DataFrame) -> DataFrame:
    rels = data_relations(relations)
    per = rels.groupBy("db_name", "rel_name").agg(F.sort_array(F.collect_set("schema_name")).alias("schemas"),
                                                  F.count(F.lit(1)).cast("long").alias("objects"))
    return per.filter(F.size("schemas") >= 2)


def partition_families(relations: DataFrame) -> DataFrame:
    parents = relations.filter(F.col("kind") == "partitioned").select(
        F.col("rel_id").alias("parent_id"), F.col("colocated").alias("_pc"))
    parts = relations.filter(F.col("kind") == "partition").select(
        F.col("parent_id"), F.col("rel_id").alias("_id"), F.col("colocated").alias("_c"))
    joined = parents.join(parts, "parent_id", "left")
    per = joined.groupBy("parent_id").agg(
        F.sort_array(F.collect_list("_id")).alias("partitions"),
        F.bool_or(F.col("_id").isNotNull() & ~F.col("_c").eqNullSafe(F.col("_pc"))).alias("mixed_layout"))
    return per.select("parent_id", "partitions", F.size("partitions").cast("int").alias("n_partitions"),
                      F.coalesce("mixed_layout", F.lit(False)).alias("mixed_layout"))


def orphan_backups(relations: DataFrame) -> DataFrame:
    """Backup tables with no data relation beside them whose backup name they carry."""
    backups = relations.filter((F.col("kind") == "table") & F.col("rel_name").endswith(BACKUP_SUFFIX))
    owners = data_relations(relations).select(
        F.col("db_name").alias("o_db"), F.col("schema_name").alias("o_schema"),
        backup_name_col(F.col("rel_name")).alias("o_bname"))
    cond = ((backups.db_name == owners.o_db) & (backups.schema_name == owners.o_schema)
            & (backups.rel_name == owners.o_bname))
    return backups.join(owners, cond, "left_anti").select("rel_id", "db_name", "schema_name", "rel_name")


def backup_schema_match(relations: DataFrame, rel_columns: DataFrame) -> DataFrame:
    """For each table standing beside its backup: did the rebuilt table keep columns and types?"""
    t = relations.filter(F.col("kind").isin("table", "partitioned")).select(
        "db_name", "schema_name", "rel_name", F.col("rel_id").alias("target_id"),
        backup_name_col(F.col("rel_name")).alias("_bname"))
    b = relations.filter(F.col("kind") == "table").select(
        F.col("db_name").alias("_bdb"), F.col("schema_name").alias("_bschema"),
        F.col("rel_name").alias("_bn"), F.col("rel_id").alias("backup_id"))
    pairs = t.join(b, (t.db_name == b._bdb) & (t.schema_name == b._bschema) & (t._bname == b._bn))
    pairs = pairs.select("db_name", "schema_name", "rel_name", "target_id", "backup_id")
    live = rel_columns.filter(~F.col("is_dropped")).select("rel_id", "attnum", "col_name", "type_name")
    lists = live.groupBy("rel_id").agg(F.collect_list(F.struct("attnum", "col_name", "type_name")).alias("_c"))
    lists = lists.select("rel_id", F.transform(F.array_sort("_c"),
                                               lambda x: F.struct(x["col_name"], x["type_name"])).alias("cols"))
    tl = lists.select(F.col("rel_id").alias("target_id"), F.col("cols").alias("t_cols"))
    bl = lists.select(F.col("rel_id").alias("backup_id"), F.col("cols").alias("b_cols"))
    with_lists = pairs.join(tl, "target_id", "left").join(bl, "backup_id", "left")
    empty = F.array().cast("array<struct<col_name:string,type_name:string>>")
    with_lists = with_lists.withColumn("t_cols", F.coalesce("t_cols", empty)).withColumn("b_cols", F.coalesce("b_cols", empty))
    tc = live.select(F.col("rel_id").alias("target_id"), F.col("col_name"), F.col("type_name").alias("_tt"))
    bc = live.select(F.col("rel_id").alias("backup_id"), F.col("col_name"), F.col("type_name").alias("_bt"))
    pt = pairs.select("target_id", "backup_id").join(tc, "target_id")
    pb = pairs.select("target_id", "backup_id").join(bc, "backup_id")
    cmp = pt.join(pb, ["target_id", "backup_id", "col_name"], "full")
    diff = cmp.filter(F.col("_tt").isNull() | F.col("_bt").isNull() | ~F.col("_tt").eqNullSafe(F.col("_bt")))
    diffs = diff.groupBy("target_id", "backup_id").agg(F.sort_array(F.collect_set("col_name")).alias("differing"))
    out = with_lists.join(diffs, ["target_id", "backup_id"], "left")
    return out.select("db_name", "schema_name", "rel_name", "target_id", "backup_id",
                      (F.col("t_cols") == F.col("b_cols")).alias("same_columns"),
                      F.coalesce("differing", F.array().cast("array<string>")).alias("differing"))
