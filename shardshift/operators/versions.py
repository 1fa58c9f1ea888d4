"""Row versions: exact duplicates, the latest version per key, and keyed upserts.

Every step is a partial aggregation, so a hot key or a row repeated many
times is reduced map-side before it is shuffled; the choice of a latest version is a ``max`` over a struct whose
leading fields are the ordering, so no per-key sort or window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(key: Sequence[str]) -> Column:
    c = F.lit(True)
    for k in key:
        c = c & F.col(k).isNotNull()
    return c


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with ``copies``."""
    cols = df.columns
    return df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("copies"))


def _latest_struct(cols: Sequence[str], order: Sequence[str], lead: Sequence[Column] = ()) -> Column:
    rest = [c for c in cols if c not in order]
    fields = [*lead, *[F.col(c).alias(f"_o_{c}") for c in order], *[F.col(c).alias(f"_v_{c}") for c in rest]]
    return F.struct(*fields)


def _unpack(struct_col: str, cols: Sequence[str], order: Sequence[str]) -> list[Column]:
    return [F.col(f"{struct_col}._o_{c}" if c in order else f"{struct_col}._v_{c}").alias(c) for c in cols]


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("updated_at", "status"),
                   versions_col: str | None = "versions") -> DataFrame:
    """One row per non-NULL key: the row greatest in ``order`` (NULL lowest), unchanged.

    ``versions`` counts the key's distinct rows.  Exact copies collapse first,
    then each key keeps its greatest version; both steps aggregate partially
    before their shuffle, so a key holding many rows is reduced map-side.
    """
    key = list(key)
    cols = df.columns
    live = df.filter(_not_null(key))
    distinct_rows = live.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.lit(1).alias("_one"))
    best = distinct_rows.groupBy(*key).agg(
        F.max(_latest_struct(cols, order)).alias("_best"),
        F.count(F.lit(1)).cast("long").alias("_versions"),
    )
    out = best.select(*_unpack("_best", cols, order), F.col("_versions"))
    if versions_col:
        return out.withColumnRenamed("_versions", versions_col)
    return out.drop("_versions")


def upsert(source: DataFrame, target: DataFrame, key: Sequence[str],
           order: Sequence[str] = ("updated_at", "status")) -> tuple[DataFrame, DataFrame]:
    """Merge ``source`` into ``target`` by key: ``(merged, quarantined)``.

    A key present in the source takes its latest source version; a key only
    in the target keeps its latest target version.  Rows with a NULL key part
    on either side are returned separately with their ``side``.
    """
    key = list(key)
    cols = source.columns
    tgt = target.select(*cols)
    both = source.withColumn("_prio", F.lit(1)).unionByName(tgt.withColumn("_prio", F.lit(0)))
    live = both.filter(_not_null(key))
    merged = live.groupBy(*key).agg(F.max(_latest_struct(cols, order, lead=[F.col("_prio")])).alias("_best"))
    merged = merged.select(*_unpack("_best", cols, order))
    quarantined = both.filter(~_not_null(key)).withColumn(
        "side", F.when(F.col("_prio") == 1, F.lit("source")).otherwise(F.lit("target"))).drop("_prio")
    return merged, quarantined
