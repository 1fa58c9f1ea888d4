"""Proving that views return the same rows after their tables are rewritten.

Each view's rows are captured into a snapshot table before the change and
compared afterwards as multisets (see ``verify_content``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.operators.verify import verify_content


def capture_views(spark: SparkSession, views: Sequence[str], database: str) -> dict[str, str]:
    """Write every view's current rows to ``<database>.<view>__before``."""
    snaps = {}
    for v in views:
        snap = f"{database}.{v.split('.')[-1]}__before"
        spark.table(v).write.format("parquet").saveAsTable(snap)
        snaps[v] = snap
    return snaps


def compare_views(spark: SparkSession, snapshots: dict[str, str]) -> DataFrame:
    """One row per view: rows before and after, and whether the multisets are equal."""
    out = None
    for view, snap in snapshots.items():
        spark.catalog.refreshTable(view)
        diff = verify_content(spark.table(snap), spark.table(view))
        row = diff.select(F.lit(view.split(".")[-1]).alias("view_name"), F.col("source_rows").alias("rows_before"),
                          F.col("target_rows").alias("rows_after"), F.col("ok").alias("same"))
        out = row if out is None else out.unionByName(row)
    return out
