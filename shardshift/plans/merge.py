"""Merging a source into an existing target table by key (an upsert without a table format).

The merged rows are written to a stage table, counted, and swapped in under
the target's name; the old target is kept until the swap succeeded and then
dropped.  A bucketed target keeps its buckets.  Rows with a NULL key part cannot be merged and go to
``<target>__quarantine``.  Running the merge again changes nothing: keys in
the source take the same latest version, and target-only keys stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shardshift.operators.layout import repair_partitions, replace_table, write_like
from shardshift.operators.versions import upsert


def merge_into(spark: SparkSession, source: DataFrame, target: str, key: Sequence[str],
               order: Sequence[str] = ("updated_at", "status")) -> str:
    """Upsert ``source`` into ``target`` by ``key``; returns the target name."""
    stage, old, quarantine = f"{target}__merge", f"{target}__premerge", f"{target}__quarantine"
    if not spark.catalog.tableExists(target) and spark.catalog.tableExists(old):
        # an earlier merge stopped between its two renames
        spark.sql(f"ALTER TABLE {old} RENAME TO {target}")
        repair_partitions(spark, target)
    current = spark.table(target)
    merged, quarantined = upsert(source.select(*current.columns), current, key, order)
    for t in (stage, old):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    sent = Observation("merged")
    write_like(spark, merged.observe(sent, F.count(F.lit(1)).alias("rows")), stage, target)
    if spark.table(stage).count() != sent.get["rows"]:
        raise RuntimeError(f"{stage} does not hold all merged rows; {target} was not changed")
    if spark.catalog.tableExists(quarantine):
        # rows that an earlier run of the same merge set aside are there already
        quarantined = quarantined.exceptAll(spark.table(quarantine))
    quarantined.write.mode("append").format("parquet").saveAsTable(quarantine)
    replace_table(spark, stage, target, old)
    return target
