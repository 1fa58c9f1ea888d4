"""Hash-bucketed layouts, secondary indexes and bucket-pruned lookups.

``relayout`` writes a table bucketed on its layout key and sorted by the rest
of the key.  The rows are shuffled once with ``REBALANCE(n, layout key)``: the
shuffle's hash partitioning equals the bucket function, so each reducer holds
exactly one bucket and writes one file for it, while AQE splits any reducer
larger than the advisory size (a tenant holding a third of the rows becomes
many right-sized tasks, each still writing only its bucket) and coalesces
small ones.  Bucket files are then read with bucket pruning on equality
filters, and two tables bucketed alike join without an exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.functions.hashing import bucket_of, file_bucket_id
from shardshift.operators.verify import TABLE_BUCKET, table_layout
from shardshift.sources.files import scan_copyable
from shardshift.spec import TableSpec

#: Property of an index: the layout of the table whose buckets it names.
INDEXED_LAYOUT = "shardshift.indexed_layout"


def with_generated(df: DataFrame, generated: dict[str, str]) -> DataFrame:
    """``df`` with its stored generated columns computed afresh from its ordinary ones, in the same column order.

    What ``df`` holds in a generated column is never read.  Fails when no ordinary column is left to copy.
    """
    if not generated:
        return df
    copied = scan_copyable(df, generated)
    computed = copied.withColumns({name: F.expr(expr) for name, expr in generated.items()})
    return computed.select(*df.columns, *[name for name in generated if name not in df.columns])


def rebalanced(df: DataFrame, buckets: int, cols: Sequence[str]) -> DataFrame:
    """Shuffle so that each reducer holds one bucket; AQE splits and merges reducers by size."""
    return df.hint("rebalance", buckets, *cols)


def relayout(df: DataFrame, table: str, spec: TableSpec, mode: str = "overwrite",
             properties: dict[str, str] | None = None) -> str:
    """Write ``df`` as ``table`` bucketed on ``spec.layout_key`` into ``spec.buckets`` buckets.

    Rows are sorted by ``spec.order_cols`` inside each bucket file.  With
    ``spec.partition_by`` the table is also partitioned; each partition keeps
    the same bucket layout.  An earlier table of that name is replaced, bucket
    count included.  Returns the table name.
    """
    data = with_generated(df, spec.generated)
    cols = data.columns
    ordered = [c for c in cols if c not in spec.partition_by] + list(spec.partition_by)
    data = data.select(*[F.col(f"`{c}`") for c in ordered])
    if spec.partition_by:
        # rows of one file meet in one reducer, so files grow in number with the data, not with the tasks
        bucket = F.pmod(F.hash(*spec.layout_key), F.lit(spec.buckets))
        shuffled = data.withColumn("_bucket", bucket).hint("rebalance", *spec.partition_by, "_bucket").drop("_bucket")
    else:
        shuffled = rebalanced(data, spec.buckets, spec.layout_key)
    writer = shuffled.write.mode(mode).format("parquet").bucketBy(spec.buckets, *spec.layout_key)
    if spec.order_cols:
        writer = writer.sortBy(*spec.order_cols)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.saveAsTable(table)
    if properties:
        set_properties(df.sparkSession, table, properties)
    return table


def relayout_partitioned(df: DataFrame, table: str, spec: TableSpec, mode: str = "overwrite",
                         properties: dict[str, str] | None = None) -> str:
    """``relayout`` of a partitioned table: the partitioning is kept and every partition gets the bucket layout.

    Refuses a spec without partition columns, or naming columns the data
    lacks, instead of writing an unpartitioned table.
    """
    if not spec.partition_by:
        raise ValueError(f"{table}: the spec names no partition columns")
    missing = [c for c in spec.partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: partition columns {missing} are not in the data")
    return relayout(df, table, spec, mode, properties)


def write_like(spark: SparkSession, df: DataFrame, table: str, model: str) -> str:
    """Write ``df`` as the new ``table`` with the buckets, sort order and partitions of the table ``model``."""
    layout = table_layout(spark, model)
    if layout["buckets"]:
        return relayout(df, table, TableSpec(table, hash_cols=tuple(layout["hash_cols"]), buckets=layout["buckets"],
                                             sort_cols=tuple(layout["sort_cols"]), partition_by=tuple(layout["partition_cols"])))
    df.write.format("parquet").partitionBy(*layout["partition_cols"]).saveAsTable(table)
    return table


def replace_table(spark: SparkSession, new: str, table: str, old: str) -> None:
    """Give ``new`` the name of ``table``, which is called ``old`` meanwhile and dropped at the end."""
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    repair_partitions(spark, table)
    spark.sql(f"DROP TABLE {old}")


def set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if not properties:
        return
    kv = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kv})")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Re-point a partitioned table's partitions at its current folder (needed after a rename)."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def rows_per_partition(spark: SparkSession, table: str, partition_col: str) -> DataFrame:
    return spark.table(table).groupBy(partition_col).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def index_table_name(table: str, index: str) -> str:
    return f"{table}__{index}"


def build_index(spark: SparkSession, source: DataFrame | str, index_table: str, cols: Sequence[str],
                key: Sequence[str], buckets: int = 8, unique: bool = False) -> str:
    """Build a secondary access path ``cols -> key`` as a side table, unless it exists.

    The side table holds one row per source row, bucketed and sorted on
    ``cols``, so an equality lookup reads one bucket.  For a bucketed catalog
    table each entry also names the bucket of the table that holds its row.
    ``unique`` first checks that ``cols`` hold no repeated non-NULL value.
    Returns ``built`` or ``skipped``.
    """
    if spark.catalog.tableExists(index_table):
        return "skipped"
    df = spark.table(source) if isinstance(source, str) else source
    if unique:
        from shardshift.operators.constraints import check_unique
        if check_unique(df, cols).limit(1).count() > 0:
            raise ValueError(f"cannot build unique index {index_table}: repeated values in {list(cols)}")
    side = df.select(*cols, *[k for k in key if k not in cols])
    stored = table_layout(spark, source) if isinstance(source, str) else None
    if stored and stored["buckets"]:
        side = df.select(*side.columns, bucket_of(stored["hash_cols"], stored["buckets"]).alias(TABLE_BUCKET))
    (rebalanced(side, buckets, cols).write.format("parquet").bucketBy(buckets, *cols).sortBy(*cols)
     .saveAsTable(index_table))
    if stored and stored["buckets"]:
        set_properties(spark, index_table, {INDEXED_LAYOUT: _layout_text(stored)})
    return "built"


def _layout_text(layout: dict) -> str:
    return ",".join([str(layout["buckets"]), *layout["hash_cols"]])


def _equals(cols: Sequence[str], values: Sequence[object]) -> Column:
    cond = F.lit(True)
    for c, v in zip(cols, values):
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def only_buckets(spark: SparkSession, table: str, buckets: Sequence[int]) -> DataFrame:
    """The rows of a bucketed table that lie in ``buckets``; files of other buckets are not opened."""
    return spark.table(table).filter(file_bucket_id(F.col("_metadata.file_name")).isin(list(buckets)))


def lookup_by_index(spark: SparkSession, table: DataFrame | str, index_table: str, cols: Sequence[str],
                    key: Sequence[str], values: Sequence[object]) -> DataFrame:
    """Rows of ``table`` whose ``cols`` equal ``values``, found through the index.

    The index read is bucket-pruned to one bucket.  If the index knows the
    buckets of ``table``, only those with a match are read; an index from before
    the table got another layout doesn't count on them.  Its keys select the
    rows by a NULL-safe semi join (repeats of a row are kept, never
    multiplied), and the row itself must match too.
    """
    entries = spark.table(index_table).filter(_equals(cols, values))
    base = spark.table(table) if isinstance(table, str) else table
    if isinstance(table, str) and TABLE_BUCKET in entries.columns:
        stored = table_layout(spark, table)
        if table_properties(spark, index_table).get(INDEXED_LAYOUT) == _layout_text(stored):
            # no more values than the table has buckets
            base = only_buckets(spark, table, [r[0] for r in entries.select(TABLE_BUCKET).distinct().collect()])
    hits = entries.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        e = base[k].eqNullSafe(hits[f"_k_{k}"])
        cond = e if cond is None else cond & e
    return base.join(hits, cond, "left_semi").filter(_equals(cols, values))


def point_lookup(spark: SparkSession, table: str, cols: Sequence[str], values: Sequence[object]) -> DataFrame:
    """Equality lookup on a bucketed table; Spark prunes the scan to the matching bucket."""
    return spark.table(table).filter(_equals(cols, values))
