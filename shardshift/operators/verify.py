"""Copy verification: counts, row multisets, per-slice and per-key differences, layout.

Every row is reduced to a 128-bit hash of its values (NULL equal to NULL,
arrays and structs by value, maps as sorted entries).  Hashes add up in any
order, so both sides are first compared by digest: the rows fall into parts by
their hash, and each part keeps its row count and the sum of its hashes.  Equal
tables are proven equal by these few rows.  Only rows of parts whose digests
differ are then compared one by one, and only their hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardshift.functions.hashing import bucket_of, file_bucket_id
from shardshift.session import checkpoint


#: Column of an index that names the bucket of the table where the row lies.
TABLE_BUCKET = "table_bucket"

#: Parts that rows are dealt into by their hash; a changed row makes two of them differ.
DIGEST_PARTS = 1024


def _comparable(df: DataFrame) -> DataFrame:
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        out.append(c.alias(f.name))
    return df.select(*out)


def _null_marks(value: Column, dtype: T.DataType) -> list[Column]:
    """What a hash of ``value`` leaves out: which of its parts are NULL, and how long its arrays are."""
    marks = [value.isNull()]
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            marks += _null_marks(value[f.name], f.dataType)
    elif isinstance(dtype, T.ArrayType):
        marks += [F.size(value), F.transform(value, lambda x: F.struct(*_null_marks(x, dtype.elementType)))]
    return marks


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row of ``df``, whose maps are entry arrays already."""
    values = [F.col(f"`{f.name}`") for f in df.schema.fields]
    marks = [m for f, v in zip(df.schema.fields, values) for m in _null_marks(v, f.dataType)]
    first = F.xxhash64(*values, *marks)
    return first, F.xxhash64(F.lit(1), *reversed(marks), *reversed(values))


def count_rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def verify_counts(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows, target_rows, ok`` (exact counts, repeats counted)."""
    row = spark.range(1).select(count_rows(source).alias("source_rows"), count_rows(target).alias("target_rows"))
    return row.withColumn("ok", F.col("source_rows") == F.col("target_rows"))


def hashed_rows(source: DataFrame, target: DataFrame, cols: Sequence[str] | None = None,
                group: Sequence[Column] = ()) -> DataFrame:
    """``(*group, _h1, _h2, _part, _s, _t)`` for every row of both sides; ``_s`` and ``_t`` name its side by a 1.

    ``group`` holds expressions over the row's columns, such as a slice id.
    Types that differ between the sides are brought together first.
    """
    cols = list(cols or source.columns)
    both = _comparable(source.select(*cols)).withColumn("_s", F.lit(1)).unionByName(
        _comparable(target.select(*cols)).withColumn("_s", F.lit(0)))
    first, second = row_hashes(both.drop("_s"))
    return both.select(*group, first.alias("_h1"), second.alias("_h2"), F.pmod(first, F.lit(DIGEST_PARTS)).cast("int").alias("_part"),
                       "_s", (F.lit(1) - F.col("_s")).alias("_t"))


def _multiplicities(rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    return rows.groupBy(*group, "_h1", "_h2").agg(F.sum("_s").cast("long").alias("src_n"), F.sum("_t").cast("long").alias("tgt_n"))


def verify_content(source: DataFrame, target: DataFrame, group: Sequence[Column] = ()) -> DataFrame:
    """``source_rows, target_rows, missing_rows, extra_rows, ok`` as multisets.

    One row, or one for each value of the ``group`` expressions.  The digests of
    all parts are computed when this is called; the rows of the parts that
    differ are compared when the result is read.
    """
    rows = hashed_rows(source, target, group=group)
    names = rows.columns[:len(group)]
    sign = F.col("_s") - F.col("_t")
    digests = rows.groupBy(*names, "_part").agg(
        F.sum("_s").cast("long").alias("source_rows"), F.sum("_t").cast("long").alias("target_rows"),
        *[F.sum(sign * F.col(h).cast("decimal(20,0)")).alias(h) for h in ("_h1", "_h2")])
    digests = checkpoint(digests)
    differs = (F.col("source_rows") != F.col("target_rows")) | (F.col("_h1") != 0) | (F.col("_h2") != 0)
    apart = [r["_part"] for r in digests.filter(differs).select("_part").distinct().collect()]
    n = _multiplicities(rows.filter(F.col("_part").isin(apart)), names)
    differences = n.filter("src_n != tgt_n").select(
        *names, F.lit(0).cast("long").alias("source_rows"), F.lit(0).cast("long").alias("target_rows"),
        F.greatest(F.col("src_n") - F.col("tgt_n"), F.lit(0)).alias("missing_rows"),
        F.greatest(F.col("tgt_n") - F.col("src_n"), F.lit(0)).alias("extra_rows"))
    none = F.lit(0).cast("long")
    counted = digests.select(*names, "source_rows", "target_rows", none.alias("missing_rows"), none.alias("extra_rows"))
    every = counted.unionByName(differences) if apart else counted
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("source_rows", "target_rows", "missing_rows", "extra_rows")]
    return every.groupBy(*names).agg(*sums).withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def verify_copy(spark: SparkSession, source: DataFrame, target: DataFrame, content: bool = False) -> DataFrame:
    """Exact row counts of a copy must match; with ``content`` the rows are also compared as multisets.

    Without ``content``: ``source_rows, target_rows, ok``.  With it:
    ``source_rows, target_rows, missing_rows, extra_rows, ok``.
    """
    return verify_content(source, target) if content else verify_counts(spark, source, target)


def verify_slices(source: DataFrame, target: DataFrame, slice_col: Column, n: int) -> DataFrame:
    """Per slice 0..n-1: counts and multiset differences, so only bad slices are recopied."""
    per = verify_content(source, target, [slice_col.alias("slice")]).drop("ok")
    grid = source.sparkSession.range(n).select(F.col("id").cast("int").alias("slice"))
    out = grid.join(per, "slice", "left").fillna(0)
    return out.withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).orderBy("slice")


def _key_not_null(key: Sequence[str]) -> Column:
    c = F.lit(True)
    for k in key:
        c = c & F.col(k).isNotNull()
    return c


def changed_rows_by_key(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys on both sides whose row multisets differ: ``(*key, source_rows, target_rows)``.

    Keys travel with the hashes of their rows.  Both aggregations are partial,
    so a key with many rows is reduced map-side.
    """
    key = list(key)
    s = source.filter(_key_not_null(key))
    t = target.filter(_key_not_null(key))
    m = _multiplicities(hashed_rows(s, t, group=[F.col(k) for k in key]), key)
    per_key = m.groupBy(*key).agg(
        F.sum("src_n").cast("long").alias("source_rows"),
        F.sum("tgt_n").cast("long").alias("target_rows"),
        F.max((F.col("src_n") != F.col("tgt_n")).cast("int")).alias("_differs"),
    )
    return per_key.filter((F.col("source_rows") > 0) & (F.col("target_rows") > 0) & (F.col("_differs") == 1)) \
        .drop("_differs")


def column_differences(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per column outside ``key``: keys on both sides whose values differ: ``(column_name, compared, differing, source_null, target_null)``.

    Both sides have at most one row a key.  NULL equals NULL, maps compare by
    their entries.  All columns are counted in one aggregation.
    """
    cols = [c for c in source.columns if c not in key]
    a, b = (_comparable(df.select(*key, *cols)).toDF(*key, *[f"{side}{i}" for i in range(len(cols))]) for df, side in ((source, "a"), (target, "b")))
    counts = [F.count(F.lit(1)).alias("compared")]
    for i in range(len(cols)):
        x, y = F.col(f"a{i}"), F.col(f"b{i}")
        counts += [F.count_if(~x.eqNullSafe(y)).alias(f"d{i}"), F.count_if(x.isNull() & y.isNotNull()).alias(f"s{i}"), F.count_if(x.isNotNull() & y.isNull()).alias(f"t{i}")]
    lines = [F.struct(F.lit(c).alias("column_name"), F.col("compared"), F.col(f"d{i}").alias("differing"), F.col(f"s{i}").alias("source_null"),
                      F.col(f"t{i}").alias("target_null")) for i, c in enumerate(cols)]
    return a.join(b, list(key)).agg(*counts).select(F.inline(F.array(*lines)))


def missing_keys(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys on one side only: ``(*key, side, rows)`` with side ``missing`` or ``extra``."""
    key = list(key)
    s = source.filter(_key_not_null(key)).select(*key, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.filter(_key_not_null(key)).select(*key, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per = s.unionByName(t).groupBy(*key).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    one_side = per.filter((F.col("s") == 0) | (F.col("t") == 0))
    return one_side.select(
        *key,
        F.when(F.col("t") == 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        F.greatest("s", "t").cast("long").alias("rows"),
    )


def table_layout(spark: SparkSession, table: str) -> dict | None:
    """Bucket count, bucket and sort columns of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    def cols(text: str | None) -> list[str]:
        if not text:
            return []
        return [c.strip().strip("`") for c in text.strip("[]").split(",") if c.strip()]
    buckets = info.get("Num Buckets")
    return {
        "buckets": int(buckets) if buckets not in (None, "", "-1") else None,
        "hash_cols": cols(info.get("Bucket Columns")),
        "sort_cols": cols(info.get("Sort Columns")),
        "partition_cols": [r.name for r in spark.catalog.listColumns(table) if r.isPartition],
        "properties": info.get("Table Properties"),
    }


def misplaced_rows(spark: SparkSession, table: str, hash_cols: Sequence[str], buckets: int) -> DataFrame:
    """One row ``rows, misplaced``: stored rows whose file's bucket differs from their hash."""
    stored = spark.table(table).select(*hash_cols, F.col("_metadata.file_name").alias("_file"))
    wrong = file_bucket_id(F.col("_file")) != bucket_of(list(hash_cols), buckets)
    return stored.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                      F.count_if(F.coalesce(wrong, F.lit(True))).cast("long").alias("misplaced"))


def verify_layout(spark: SparkSession, table: str, hash_cols: Sequence[str], buckets: int) -> DataFrame:
    """One row ``buckets, hash_cols, rows, misplaced, ok``; a missing or unbucketed table fails."""
    layout = table_layout(spark, table)
    schema = "buckets int, hash_cols array<string>, rows bigint, misplaced bigint, ok boolean"
    if layout is None or layout["buckets"] is None:
        recorded = [] if layout is None else layout["hash_cols"]
        rows = None if layout is None else count_rows(spark.table(table))
        base = spark.createDataFrame([(None, recorded, None, None, False)], schema)
        if rows is not None:
            base = base.withColumn("rows", rows.cast("long"))
        return base
    counts = misplaced_rows(spark, table, layout["hash_cols"], layout["buckets"])
    matches = layout["buckets"] == buckets and [c.lower() for c in layout["hash_cols"]] == [c.lower() for c in hash_cols]
    return counts.select(
        F.lit(layout["buckets"]).cast("int").alias("buckets"),
        F.array(*[F.lit(c) for c in layout["hash_cols"]]).cast("array<string>").alias("hash_cols"),
        "rows", "misplaced",
        (F.lit(matches) & (F.col("misplaced") == 0)).alias("ok"),
    )


def verify_index(spark: SparkSession, table: DataFrame | str, index_table: str, cols: Sequence[str],
                 key: Sequence[str]) -> DataFrame:
    """One row ``table_rows, index_rows, missing_rows, extra_rows, misplaced, ok`` for a secondary index.

    The index must hold the table's ``(cols, key)`` projection as a multiset
    (one entry per table row, no stale entry) and be bucketed on ``cols`` with
    every entry in the bucket its values hash to, since a lookup reads only
    that bucket.  An index that names the buckets of the table must name the right one
    in every entry.  A missing or unbucketed index fails with NULL ``misplaced``.
    """
    df = spark.table(table) if isinstance(table, str) else table
    index = spark.table(index_table) if spark.catalog.tableExists(index_table) else df.select(*cols, *key).limit(0)
    proj = [*cols, *key]
    if TABLE_BUCKET in index.columns:
        stored = table_layout(spark, table) if isinstance(table, str) else None
        bucket = bucket_of(stored["hash_cols"], stored["buckets"]) if stored and stored["buckets"] else F.lit(None).cast("int")
        df = df.withColumn(TABLE_BUCKET, bucket)
        proj.append(TABLE_BUCKET)
    diff = verify_content(df.select(*proj), index.select(*proj))
    layout = table_layout(spark, index_table)
    bucketed = layout is not None and layout["buckets"] is not None
    misplaced = None
    if bucketed:
        misplaced = misplaced_rows(spark, index_table, layout["hash_cols"], layout["buckets"]).first()["misplaced"]
    on_cols = bucketed and [c.lower() for c in layout["hash_cols"]] == [c.lower() for c in cols]
    return diff.select(
        F.col("source_rows").alias("table_rows"), F.col("target_rows").alias("index_rows"), "missing_rows",
        "extra_rows", F.lit(misplaced).cast("long").alias("misplaced"),
        (F.col("ok") & F.lit(bool(on_cols and misplaced == 0))).alias("ok"))
