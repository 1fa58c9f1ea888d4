"""Copy slices: tagging, balance against an even split, skew and hot keys.

Slice counts are computed with one partial aggregation on the slice id, so
even a key holding a third of the rows collapses map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardshift.functions.hashing import slice_expr
from shardshift.functions.ranking import running_sums
from shardshift.operators.transfer import COPY_THRESHOLD, copy_method_col


def hash_slice(df: DataFrame, key: str | Sequence[str], n: int, only: int | None = None,
               hasher: str = "md5", name: str = "slice") -> DataFrame:
    """Tag each row with its slice, or keep only slice ``only``.  ``n = 1`` keeps every row."""
    tagged = df.withColumn(name, slice_expr(key, n, hasher))
    if only is None:
        return tagged
    if not 0 <= only < n:
        raise ValueError(f"slice {only} is outside 0..{n - 1}")
    return tagged.filter(F.col(name) == only).drop(name)


def slice_counts(df: DataFrame, key: str | Sequence[str], n: int, hasher: str = "md5") -> DataFrame:
    """Rows per slice 0..n-1, empty slices included: (slice, rows)."""
    spark = df.sparkSession
    counts = df.select(slice_expr(key, n, hasher).alias("slice")).groupBy("slice").agg(
        F.count(F.lit(1)).alias("rows"))
    all_slices = spark.range(n).select(F.col("id").cast("int").alias("slice"))
    return all_slices.join(counts, "slice", "left").select(
        "slice", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def slice_balance(df: DataFrame, key: str | Sequence[str], n: int, hasher: str = "md5") -> DataFrame:
    """Actual rows per slice against an even split: ``total div n``, plus 1 for the first ``total mod n``."""
    counts = slice_counts(df, key, n, hasher)
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))  # n rows only
    counts = counts.withColumn("_total", total.cast("long"))
    even = F.expr(f"_total div {int(n)}") + F.when(F.col("slice") < F.col("_total") % n, 1).otherwise(0)
    return counts.select("slice", "rows", even.cast("long").alias("expected_rows")).orderBy("slice")


def even_slices(df: DataFrame, key: str, n: int) -> DataFrame:
    """Assign whole key values to ``n`` slices of about equal size: ``(key, rows, slice, slice_rows)``.

    Values are lined up from the largest to the smallest and cut where another
    ``n``-th of all rows is reached.  A slice with several values therefore
    exceeds the even split by less than the rows of its smallest one; only a
    value that is larger itself fills more.  NULL is a value.  Rows are counted by
    value before the shuffle, and the running sums are added up range by range.
    """
    if n < 1:
        raise ValueError("the slice count must be at least 1")
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    lined_up = running_sums(per_key.withColumn("_falling", -F.col("rows")), ["_falling", key], "rows", "_before")
    total = lined_up.select(F.sum("rows")).scalar()
    placed = lined_up.withColumn("slice", F.floor(F.col("_before").cast("decimal(20,0)") * n / total).cast("int"))
    sizes = placed.groupBy("slice").agg(F.sum("rows").alias("slice_rows"))
    return placed.join(sizes, "slice").select(key, "rows", "slice", "slice_rows")


def slice_skew(df: DataFrame, key: str | Sequence[str], counts_n: Sequence[int], table_name: str,
               hasher: str = "md5") -> DataFrame:
    """For each slice count: fullest and emptiest slice against an even split.

    All slice counts are answered from one scan: rows are tagged with one slice
    id per ``n``, exploded, and counted with a partial aggregation.
    """
    spark = df.sparkSession
    tags = F.array(*[F.struct(F.lit(n).alias("n"), slice_expr(key, n, hasher).alias("slice")) for n in counts_n])
    counts = (df.select(F.explode(tags).alias("t")).select("t.n", "t.slice")
              .groupBy("n", "slice").agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.createDataFrame([(n, s) for n in counts_n for s in range(n)], "n int, slice int")
    full = grid.join(counts, ["n", "slice"], "left").fillna(0, subset=["rows"])
    out = full.groupBy("n").agg(
        F.max("rows").cast("long").alias("max_rows"),
        F.min("rows").cast("long").alias("min_rows"),
        (F.sum("rows") / F.col("n")).alias("even_rows"),
    )
    out = out.withColumn("skew", F.when(F.col("even_rows") > 0, F.col("max_rows") / F.col("even_rows")))
    return out.select(F.lit(table_name).alias("table_name"), F.col("n").cast("int"), "max_rows",
                      "min_rows", F.col("even_rows").cast("double"), F.col("skew").cast("double"))


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` key values with most rows (ties to the smaller value) and their share of all rows.

    NULL is not a key value but counts in the total.  The per-key counts are a
    partial aggregation; the top-k is Spark's ``TakeOrderedAndProject``, which
    keeps only ``k`` rows per task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = per_key.select(F.sum("rows")).scalar()
    top = per_key.filter(F.col(key).isNotNull()).orderBy(F.desc("rows"), F.asc(key)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(key))))
    return ranked.select(
        F.col("rank").cast("int"), F.col(key), F.col("rows").cast("long"),
        (F.col("rows") / total).cast("double").alias("share"))


def slice_plan(tables: DataFrame, rows_col: str, slices_col: str, threshold: int = COPY_THRESHOLD) -> DataFrame:
    """Per table row: the copy method and the rows each copy slice should receive.

    ``rows_col`` is a row count or estimate, ``slices_col`` the requested slice
    count.  ``copy`` spreads the rows evenly over the slices (``rows div n``,
    plus one for the first ``rows mod n``); ``insert`` puts every row in one
    slice; ``skip`` has one empty slice.  A table whose rows are unknown (NULL
    or negative) or with fewer than one slice keeps one row with NULL method,
    slice and rows.  Adds ``method``, ``slice`` and ``expected_rows``.
    """
    rows = F.col(rows_col)
    n = F.col(slices_col)
    known = rows.isNotNull() & (rows >= 0) & n.isNotNull() & (n >= 1)
    method = F.when(known, copy_method_col(rows, threshold))
    count = F.when(method == "copy", n).otherwise(F.lit(1))
    ids = F.when(known, F.sequence(F.lit(0), count - 1)).otherwise(F.array(F.lit(None).cast("int")))
    out = tables.withColumn("method", method).withColumn("slice", F.explode(ids))
    s = F.col("slice")
    even = F.expr(f"`{rows_col}` div `{slices_col}`") + F.when(s < rows % n, F.lit(1)).otherwise(F.lit(0))
    expected = (F.when(F.col("method") == "copy", even).when(F.col("method") == "insert", rows)
                .when(F.col("method") == "skip", F.lit(0)))
    return out.withColumn("slice", s.cast("int")).withColumn("expected_rows", expected.cast("long"))
