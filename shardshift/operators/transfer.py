"""Copying tables: skip, single insert or parallel sliced copy, and full reloads.

The copy method follows the row count taken just before copying: an empty
source only creates an empty target with the same schema; below the
threshold the rows go in one write task; from the threshold on the rows are
tagged with their key-hash slice and written in parallel, one shuffle on the
slice with AQE splitting any oversized slice.  The target is read back and
counted, so the report states what is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.functions.hashing import slice_expr
from shardshift.operators.layout import replace_table, with_generated, write_like
from shardshift.operators.verify import verify_slices
from shardshift.session import checkpoint

COPY_THRESHOLD = 100_000
DEFAULT_SLICES = 4


def copy_method(rows: int, threshold: int = COPY_THRESHOLD) -> str:
    if rows == 0:
        return "skip"
    if rows < threshold:
        return "insert"
    return "copy"


def copy_method_col(rows, threshold: int = COPY_THRESHOLD):
    return (F.when(rows == 0, F.lit("skip")).when(rows < threshold, F.lit("insert")).otherwise(F.lit("copy")))


def create_empty(spark: SparkSession, source: DataFrame, target: str) -> None:
    """An empty table with the source's schema."""
    spark.createDataFrame([], source.schema).write.format("parquet").saveAsTable(target)


def copy_table(spark: SparkSession, source: DataFrame, target: str, key: Sequence[str] | None,
               n: int = DEFAULT_SLICES, threshold: int = COPY_THRESHOLD, hasher: str = "md5",
               generated: dict[str, str] | None = None) -> dict:
    """Copy every row of ``source`` into the new table ``target``; returns the report row.

    ``key`` is the slice key; without one the parallel copy falls back to
    round-robin slices.  ``generated`` columns are not copied but computed from
    their expressions.
    """
    if n < 1:
        raise ValueError("the slice count must be at least 1")
    source = with_generated(source, generated or {})
    rows = source.count()
    method = copy_method(rows, threshold)
    if method == "skip":
        create_empty(spark, source, target)
    elif method == "insert":
        source.repartition(1).write.format("parquet").saveAsTable(target)
    else:
        if key:
            tagged = source.withColumn("_slice", slice_expr(list(key), n, hasher))
            sliced = tagged.hint("rebalance", n, "_slice").drop("_slice")
        else:
            sliced = source.hint("rebalance", n)
        sliced.write.format("parquet").saveAsTable(target)
    copied = spark.table(target).count()
    return {"rows": rows, "method": method, "copied": copied}


def reload_table(spark: SparkSession, source: DataFrame, target: str) -> int:
    """Replace the rows of an existing ``target`` with ``source``; name and schema stay.

    The insert is by column name and overwrites, so a retry never appends to
    a partial load.  Returns the stored row count.
    """
    if not spark.catalog.tableExists(target):
        raise ValueError(f"{target} does not exist; use copy_table for a new target")
    target_cols = spark.table(target).columns
    missing = [c for c in target_cols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    source.select(*target_cols).write.insertInto(target, overwrite=True)
    spark.catalog.refreshTable(target)
    return spark.table(target).count()


def size_report(spark: SparkSession, tables: dict[str, DataFrame | str], analyze: bool = True,
                threshold: int = COPY_THRESHOLD) -> DataFrame:
    """Dry run over named tables: ``table_name, rows, method, had_stats, will_analyze``.

    Counts are exact (one aggregate per table, unioned into one job); a
    catalog table reports whether it has statistics, a DataFrame does not.
    Nothing is written.
    """
    from shardshift.operators.stats import has_statistics
    parts = []
    for name, source in tables.items():
        df = spark.table(source) if isinstance(source, str) else source
        had = has_statistics(spark, source) if isinstance(source, str) else False
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(had).alias("had_stats")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", copy_method_col(F.col("rows"), threshold).alias("method"),
                      "had_stats", (F.col("had_stats") & F.lit(analyze)).alias("will_analyze"))


def recopy_slices(spark: SparkSession, source: DataFrame, target: str, key: Sequence[str], n: int = DEFAULT_SLICES) -> DataFrame:
    """Repair a copy: find the slices of ``target`` that differ from ``source`` and copy only those again.

    The good slices' rows and the fresh copies go into a stage table, which is
    compared with the source before it takes the target's name; a failure
    leaves the target as it was.  One row per slice: ``slice, source_rows,
    target_rows_before, target_rows_after, action, missing_after, extra_after``.
    """
    run = uuid.uuid4().hex[:8]
    stage, old = f"{target}__repair_{run}", f"{target}__damaged_{run}"
    piece = slice_expr(list(key), n)
    before = checkpoint(verify_slices(source, spark.table(target), piece, n))
    bad = [r["slice"] for r in before.filter(~F.col("ok")).select("slice").collect()]
    after = before
    if bad:
        kept = spark.table(target)
        repaired = kept.filter(~piece.isin(bad)).unionByName(source.select(*kept.columns).filter(piece.isin(bad)))
        write_like(spark, repaired, stage, target)
        after = checkpoint(verify_slices(source, spark.table(stage), piece, n))
        if not after.filter(~F.col("ok")).isEmpty():
            spark.sql(f"DROP TABLE {stage}")
            raise RuntimeError(f"the repaired rows of {target} differ from the source; it was not changed")
        replace_table(spark, stage, target, old)
    then = after.select("slice", F.col("target_rows").alias("target_rows_after"), F.col("missing_rows").alias("missing_after"), F.col("extra_rows").alias("extra_after"))
    action = F.when(F.col("slice").isin(bad), "recopied").otherwise("kept")
    return before.join(then, "slice").select("slice", "source_rows", F.col("target_rows").alias("target_rows_before"), "target_rows_after",
                                             action.alias("action"), "missing_after", "extra_after")
