"""Column statistics: catalog refresh, exact profiles and cheap approximations.

``refresh_stats`` re-runs ``ANALYZE TABLE`` only when the original table had
statistics and the option is on, then reports exact per-column figures from
one aggregate.  The approximate operators scale to tables too large for an
exact pass: HyperLogLog distinct counts, Greenwald-Khanna split points,
and a heavy-hitter sketch for hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardshift.functions.text import value_text
from shardshift.session import session_time_zone

PROFILE_SCHEMA = "column_name string, nulls bigint, ndv bigint, min_value string, max_value string"


def scalar_columns(df: DataFrame) -> list[T.StructField]:
    complex_types = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)
    return [f for f in df.schema.fields if not isinstance(f.dataType, complex_types)]


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact NULL count, distinct count, minimum and maximum (as text) per scalar column.

    Each column is read by itself and counted by value, from which its figures
    follow; several distinct counts in one pass would copy every row for each.
    """
    spark = df.sparkSession
    tz = session_time_zone(spark)
    report = spark.createDataFrame([], PROFILE_SCHEMA)
    for f in scalar_columns(df):
        if columns is None or f.name in columns:
            values = df.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            figures = values.agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
                                 F.count("value").alias("ndv"), F.min("value").alias("least"), F.max("value").alias("most"))
            report = report.union(figures.select(F.lit(f.name), "nulls", "ndv", value_text(F.col("least"), f.dataType, tz),
                                                 value_text(F.col("most"), f.dataType, tz)))
    return report


def has_statistics(spark: SparkSession, table: str) -> bool:
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return bool(info.get("Statistics"))


def refresh_stats(spark: SparkSession, table: str, had_stats: bool | None = None, option: bool = True) -> DataFrame:
    """Recompute catalog column statistics when the source had them and the option is on.

    ``had_stats=None`` asks the catalog.  Returns the per-column report, or no
    rows when nothing was refreshed.
    """
    if had_stats is None:
        had_stats = has_statistics(spark, table)
    if not (had_stats and option):
        return spark.createDataFrame([], PROFILE_SCHEMA)
    df = spark.table(table)
    names = [f.name for f in scalar_columns(df)]
    cols = ", ".join(f"`{n}`" for n in names)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {cols}")
    return column_profile(spark.table(table), names)


def partition_figures(df: DataFrame, partition: str, fields: Sequence[T.StructField]) -> DataFrame:
    """Per partition its ``rows``, and ``nulls_i, min_i, max_i`` of each of the ``fields``.

    The ends of texts are looked for among the different ones, as Spark sorts what it
    takes the least text of: a task would hold all the rows it reads.
    """
    part = F.col(f"`{partition}`")
    texts = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    sums = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        sums += [F.count_if(c.isNull()).alias(f"nulls_{i}"), *([] if i in texts else [F.min(c).alias(f"min_{i}"), F.max(c).alias(f"max_{i}")])]
    found = df.groupBy(part.alias("_part")).agg(*sums)
    for i in texts:
        different = df.select(part.alias("_of"), F.col(f"`{fields[i].name}`").alias("value")).distinct()
        ends = different.groupBy("_of").agg(F.min("value").alias(f"min_{i}"), F.max("value").alias(f"max_{i}"))
        found = found.join(ends, F.col("_part").eqNullSafe(F.col("_of")), "left").drop("_of")
    figures = [f"{x}_{i}" for i in range(len(fields)) for x in ("nulls", "min", "max")]
    return found.select("rows", *figures, F.col("_part").alias(partition))


def partition_values(df: DataFrame, partition: str, fields: Sequence[T.StructField]) -> DataFrame:
    """``column_name, value`` and the partition: the different values of each of the ``fields`` as text, NULL left out.

    Each column is read by itself, so that a task holds the values of one column in one piece
    of a file.  Were rows turned into a line a column, Spark would read each bucket of a table in one task.
    """
    tz = session_time_zone(df.sparkSession)
    found = None
    for f in fields:
        value = value_text(F.col(f"`{f.name}`"), f.dataType, tz)
        own = df.select(F.lit(f.name).alias("column_name"), value.alias("value"), F.col(f"`{partition}`").alias(partition)).filter("value is not null").distinct()
        found = own if found is None else found.union(own)
    return found


def refresh_partition_stats(spark: SparkSession, table: str, partition: str, changed: Sequence[object] | None = None) -> DataFrame:
    """Column statistics of a partitioned table, per partition and in total, reading only partitions that ``changed``.

    Beside the table lie two summaries, partitioned alike: ``<table>__figures``
    with each column's number of NULLs, minimum and maximum, and
    ``<table>__values`` with each column's different values.  Both merge over partitions, so
    the total is exact.  The summaries of changed partitions are replaced; with ``None``, or
    without summaries yet, all partitions are read.  Returns ``partition,
    column_name, rows, nulls, ndv, min_value, max_value, refreshed``; the row of
    the whole table has a NULL partition.
    """
    figures, values = f"{table}__figures", f"{table}__values"
    fresh = not spark.catalog.tableExists(figures) or not spark.catalog.tableExists(values)
    part = F.col(f"`{partition}`")
    read = spark.table(table)
    every = fresh or changed is None
    if not every:
        read = read.filter(part.isin(list(changed)))
    fields = [f for f in scalar_columns(read) if f.name != partition]
    tz = session_time_zone(spark)
    for name, summary in ((figures, partition_figures(read, partition, fields)), (values, partition_values(read, partition, fields))):
        summary = summary.select(*[c for c in summary.columns if c != partition], partition)
        if every:
            summary.write.mode("overwrite").format("parquet").partitionBy(partition).saveAsTable(name)
        else:
            _replace_partitions(spark, summary, name)

    stored = spark.table(figures)
    merged = [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    for i in range(len(fields)):
        merged += [F.coalesce(F.sum(f"nulls_{i}"), F.lit(0)).alias(f"nulls_{i}"), F.min(f"min_{i}").alias(f"min_{i}"), F.max(f"max_{i}").alias(f"max_{i}")]
    whole = stored.agg(*merged).withColumn(partition, F.lit(None).cast(stored.schema[partition].dataType))
    lines = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"nulls_{i}").alias("nulls"), value_text(F.col(f"min_{i}"), f.dataType, tz).alias("min_value"),
                      value_text(F.col(f"max_{i}"), f.dataType, tz).alias("max_value")) for i, f in enumerate(fields)]
    report = stored.unionByName(whole).select(part.alias("partition"), "rows", F.inline(F.array(*lines)))
    known = spark.table(values)
    # most values are in one partition only: dealt out at once, no task gathers those of the files it reads
    dealt = known.select("column_name", "value").repartition("column_name", "value")
    ndv = known.groupBy(part.alias("partition"), "column_name").agg(F.count(F.lit(1)).alias("ndv")).unionByName(
        dealt.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("ndv"))
        .withColumn("partition", F.lit(None).cast(stored.schema[partition].dataType)))
    r, d = report.alias("r"), ndv.alias("d")
    met = r.join(d, F.col("r.partition").eqNullSafe(F.col("d.partition")) & (F.col("r.column_name") == F.col("d.column_name")), "left")
    refreshed = F.lit(every or len(changed) > 0) if every or not changed else F.col("r.partition").isNull() | F.col("r.partition").isin(list(changed))
    return met.select("r.partition", "r.column_name", "rows", "nulls", F.coalesce("ndv", F.lit(0)).alias("ndv"), "min_value", "max_value",
                      refreshed.alias("refreshed"))


def _replace_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Overwrite only those partitions of ``table`` that ``df`` has rows for."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(table)


def _bound(text: str | None, dtype: T.DataType) -> Column:
    """A bound kept as text, as a value of the column's type; NULL if it is none.  Timestamps are in UTC."""
    if isinstance(dtype, T.StringType):
        return F.lit(text).cast("string")
    bare = F.btrim(F.lit(text).cast("string"), F.lit(" \t\n\r"))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(F.concat(bare, F.lit("Z")))
    kind = "decimal(38,9)" if isinstance(dtype, T.NumericType) and not isinstance(dtype, (T.FloatType, T.DoubleType)) else dtype.simpleString()
    return bare.try_cast(kind)


def stats_drift(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Fresh statistics of each scalar column of ``df`` beside the last ones kept of it.

    ``kept`` has a row for each column and collection (``stat_id, column_name,
    collected_at, null_frac, n_distinct, min_value, max_value``), a few rows a
    column; the latest one counts.  ``outside_rows`` counts the values below its
    minimum or above its maximum.
    """
    fields = scalar_columns(df)
    last = kept.filter(F.col("column_name").isin([f.name for f in fields])).groupBy("column_name").agg(F.max_by(
        F.struct("null_frac", "n_distinct", "min_value", "max_value"), F.struct("collected_at", "stat_id")).alias("old")).select("column_name", "old.*")
    old = {r["column_name"]: r for r in last.collect()}  # a row a column
    outside = []
    for i, f in enumerate(fields):
        value, bounds = F.col(f"`{f.name}`"), old.get(f.name)
        low, high = (_bound(bounds[b] if bounds else None, f.dataType) for b in ("min_value", "max_value"))
        outside.append(F.count_if((value < low) | (value > high)).alias(f"o{i}"))
    lines = [F.struct(F.lit(f.name).alias("column_name"), F.col("rows"), F.col(f"o{i}").alias("outside_rows")) for i, f in enumerate(fields)]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *outside).select(F.inline(F.array(*lines)))
    fresh = counted.join(column_profile(df), "column_name").join(last, "column_name", "left")
    return fresh.select("column_name", F.col("null_frac").alias("old_null_frac"), F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("new_null_frac"),
                        F.col("n_distinct").alias("old_n_distinct"), F.col("ndv").alias("new_n_distinct"), "outside_rows")


def _sketch_input(c, dtype):
    """An injective long or string image of a value, in a type the HLL sketch takes.

    The sketch skips empty strings, so text carries a one-character prefix.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are one value to Spark's distinct count; their texts differ
        c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return F.concat(F.lit("v"), c.cast("string"))


def approx_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts of every scalar column.

    Each column keeps one DataSketches HLL sketch of ``2**lg_config_k``
    buckets per partition (about 0.8% standard error at the default), merged
    after a single-row shuffle.  The sketch is one compact aggregation buffer,
    so planning cost stays flat however many columns the table has.
    """
    fields = scalar_columns(df)
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(F.col(f"`{f.name}`"), f.dataType),
                                                          lg_config_k)).alias(f"a{i}")
                   for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("double").alias("ndv_approx"))
                     for i, f in enumerate(fields)])
    return agg.select(F.inline(rows))


def split_points(df: DataFrame, col: str, ranges: int, accuracy: int = 20_000) -> DataFrame:
    """Values splitting ``col`` into ``ranges`` equal-count ranges: ``(split, value)`` for 1..ranges-1."""
    qs = [k / ranges for k in range(1, ranges)]
    agg = df.filter(F.col(col).isNotNull()).agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return agg.select(F.posexplode("_v").alias("_i", "value")).select(
        (F.col("_i") + 1).cast("int").alias("split"), F.col("value").cast("long").alias("value"))


_NAN = float("nan")


def _heavy_hitters(capacity: int, key: str):
    """Per partition, a Misra-Gries summary of ``capacity`` counters over Arrow batches.

    Any key holding more than 1/(capacity+1) of a partition's rows survives.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            vc = pdf[key].value_counts(dropna=False)
            for k, v in vc.items():
                k = _NAN if k != k else k  # every NaN is one value, as in Spark
                counts[k] = counts.get(k, 0) + int(v)
            if len(counts) > capacity:
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        # Arrow would turn a NaN key into NULL, so NaN travels as a flag
        nan = [k is _NAN for k in counts]
        keys = [None if n else k for k, n in zip(counts, nan)]
        yield pd.DataFrame({key: keys, "_nan": nan, "_c": list(counts.values())}, columns=[key, "_nan", "_c"])
    return run


def hot_keys(df: DataFrame, key: str, min_share: float, capacity: int = 200) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows (NULLs count in the total).

    Candidates come from per-partition heavy-hitter summaries, whose counts add
    up to a key's true count less at most ``1/(capacity+1)`` of all rows.  Only
    keys whose sum allows the share stay: a few over ``1/min_share`` of them at
    any size, which are broadcast to count them exactly in one more scan.
    """
    capacity = max(capacity, math.ceil(4 / min_share))
    key_type = df.schema[key].dataType.simpleString()
    # NULL keys stay out of the summaries: a batch holding one would turn 64-bit ids into doubles
    keys = df.select(key).filter(F.col(key).isNotNull())
    cand = keys.mapInPandas(_heavy_hitters(capacity, key), f"{key} {key_type}, _nan boolean, _c long")
    value = F.col(key)
    if isinstance(df.schema[key].dataType, (T.FloatType, T.DoubleType)):
        value = F.when(F.col("_nan"), F.lit(float("nan")).cast(key_type)).otherwise(value)
    total = df.count()
    least = (min_share - 1 / (capacity + 1)) * total
    cand = (cand.select(value.alias(key), "_c").filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_c").alias("_c"))
            .filter(F.col("_c") >= least).select(key))
    counted = df.select(key).join(F.broadcast(cand), key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("est_rows"))
    return counted.filter(F.col("est_rows") >= F.lit(min_share) * total)
