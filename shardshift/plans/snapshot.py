"""Rollback over a catalog snapshot.

A snapshot is data, so a rollback is a new version of the ``relations``
table: for every in-flight target (its backup stands beside it) the object
carrying the target's name is dropped first, then the backup takes the name.
Targets without a backup (ready or complete) stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.operators.catalog import request_targets, with_objects


def rollback_actions(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Per in-flight (batch, target): the backup to restore and the object to drop."""
    objs = with_objects(request_targets(requests), relations).filter(F.col("b_id").isNotNull())
    return objs.select("batch_id", "db_name", "schema_name", F.col("rel_name").alias("restored_name"),
                       F.col("b_id").alias("backup_rel_id"), F.col("t_id").alias("dropped_rel_id"))


def apply_rollback(relations: DataFrame, actions: DataFrame) -> DataFrame:
    """The snapshot after the rollback: dropped objects removed, backups renamed."""
    dropped = actions.filter(F.col("dropped_rel_id").isNotNull()).select(F.col("dropped_rel_id").alias("rel_id")).distinct()
    renames = actions.select(F.col("backup_rel_id").alias("rel_id"), F.col("restored_name")).distinct()
    kept = relations.join(dropped, "rel_id", "left_anti")
    out = kept.join(renames, "rel_id", "left")
    return out.withColumn("rel_name", F.coalesce(F.col("restored_name"), F.col("rel_name"))).select(*relations.columns)
