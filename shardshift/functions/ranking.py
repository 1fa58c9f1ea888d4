"""Dense 1-based positions within groups, computed without one task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends a whole group
to one task.  Here the rows are range-partitioned and sorted on (g, o), every
row gets an id whose high bits name its partition, and each group's run of
rows inside a partition is offset by the sizes of the same group's runs in
earlier partitions.  The run table holds at most partitions + groups rows.

The rows with their ids are checkpointed once and both sides are read from
there: Spark samples the range bounds anew for each evaluation, so computing the
ids twice would not give the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardshift.session import checkpoint


def running_sums(df: DataFrame, order_cols: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row by ``order_cols``, which must order them totally.

    Each task adds up one range of the rows; only one sum a range is ordered in one task.
    """
    ordered = checkpoint(df.repartitionByRange(*order_cols).withColumn("__rs_part", F.spark_partition_id()))
    ranges = ordered.groupBy("__rs_part").agg(F.sum(value).alias("__rs_sum"))
    earlier = Window.orderBy("__rs_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("__rs_part", F.coalesce(F.sum("__rs_sum").over(earlier), F.lit(0)).alias("__rs_offset"))
    within = Window.partitionBy("__rs_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    summed = ordered.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(ranges, "__rs_part").withColumn(name, F.col(name) + F.col("__rs_offset")).drop("__rs_part", "__rs_offset")


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
              name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order_cols``.

    ``order_cols`` must order the rows of a group totally (end with a unique id).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("__rk_id", F.monotonically_increasing_id())
    tagged = checkpoint(tagged)
    tagged = tagged.withColumn("__rk_part", F.shiftright(F.col("__rk_id"), 33))
    runs = tagged.groupBy("__rk_part", *group_cols).agg(
        F.min("__rk_id").alias("__rk_first"), F.count(F.lit(1)).alias("__rk_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("__rk_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__rk_offset", F.coalesce(F.sum("__rk_n").over(before), F.lit(0)))
    out = tagged.join(runs, on=["__rk_part", *group_cols], how="inner")
    out = out.withColumn(name, (F.col("__rk_id") - F.col("__rk_first") + F.col("__rk_offset") + 1).cast("int"))
    return out.drop("__rk_id", "__rk_part", "__rk_first", "__rk_n", "__rk_offset")
