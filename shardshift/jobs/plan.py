"""Whole-batch planning and rollback over the catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.jobs import catalog as catalog_jobs
from shardshift.operators import catalog as cat
from shardshift.operators.slices import slice_plan
from shardshift.plans.snapshot import apply_rollback, rollback_actions
from shardshift.session import checkpoint, fresh_database
from shardshift.sources.files import read_table


def plan_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of every batch: state, eligibility, blockers, copy order and statistics, per target."""
    requests = read_table(spark, data_dir, "migration_requests")
    relations = read_table(spark, data_dir, "relations")
    elig = cat.eligibility(requests, relations)
    seeds = elig.filter("eligible").select(F.col("batch_id").alias("group"), F.col("source_rel_id").alias("id")).distinct()
    seeds = checkpoint(seeds)
    per_seed = catalog_jobs.seed_view_sets(spark, data_dir, seeds)
    members = catalog_jobs.batch_view_sets(seeds, per_seed)
    blocked = catalog_jobs.blockers(spark, data_dir, seeds, members).select("batch_id").distinct() \
        .withColumn("blocked", F.lit(True))
    order = catalog_jobs.table_order(spark, data_dir, seeds).select(
        F.col("group").alias("batch_id"), F.col("id").alias("source_rel_id"), "create_pos")
    sizes = per_seed.groupBy(F.col("seed").alias("source_rel_id")).agg(F.count(F.lit(1)).cast("long").alias("_views"))
    out = elig.join(blocked, "batch_id", "left").join(order, ["batch_id", "source_rel_id"], "left") \
        .join(sizes, "source_rel_id", "left")
    will = F.when(F.col("rel_id").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("has_stats"), F.lit(False)) & F.col("option_on"))
    views = F.when(F.col("eligible"), F.coalesce("_views", F.lit(0))).cast("long")
    return out.select(*cat.TARGET, "rel_id", "state", "action", F.coalesce("blocked", F.lit(False)).alias("blocked"),
                      F.when(F.col("eligible"), F.col("create_pos")).cast("int").alias("create_pos"),
                      views.alias("dependent_views"), will.alias("will_analyze"))


def copy_plan_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible target of each batch: its copy method and the rows each copy slice should get.

    Rows come from the catalog estimate of the object whose rows are copied
    (the table, or its backup when resuming), slices from the greatest number
    of copy workers its requests ask for (4 when unset), so slices can be sized
    before any data is read.  A never-analyzed object gets one row with NULL
    method, slice and rows: it must be counted first.
    """
    requests = read_table(spark, data_dir, "migration_requests")
    relations = read_table(spark, data_dir, "relations")
    elig = cat.eligibility(requests, relations).filter("eligible")
    est = relations.select(F.col("rel_id").alias("source_rel_id"), "row_estimate")
    tables = elig.join(est, "source_rel_id", "left").select(
        *cat.TARGET, "source_rel_id", "row_estimate", F.col("requested_workers").alias("slices"))
    return slice_plan(tables, "row_estimate", "slices")


def rollback_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore every in-flight requested table in a new version of the catalog snapshot.

    The rolled-back snapshot is written as ``relations`` in a fresh database;
    the returned report lists what was restored and what was dropped.
    """
    requests = read_table(spark, data_dir, "migration_requests")
    relations = read_table(spark, data_dir, "relations")
    actions = rollback_actions(requests, relations)
    db = fresh_database(spark, "rollback")
    actions.write.format("parquet").saveAsTable(f"{db}.rollback_actions")
    stored = spark.table(f"{db}.rollback_actions")
    apply_rollback(relations, stored).write.format("parquet").saveAsTable(f"{db}.relations")
    return stored
