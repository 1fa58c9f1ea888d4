"""Slice and bucket assignment as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def md5_slice(key: str | Sequence[str], n: int) -> Column:
    """Slice of a key value: the first 4 hex digits of MD5 of its decimal text, mod ``n``.

    A NULL key (any NULL part) goes to slice 0.  Composite keys hash their
    parts joined by ``,``.
    """
    if n < 1:
        raise ValueError("the slice count must be at least 1")
    cols = _cols(key)
    if n == 1:
        return F.lit(0)
    text = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    value = F.conv(F.substring(F.md5(text), 1, 4), 16, 10).cast("int") % F.lit(n)
    return F.when(any_null, F.lit(0)).otherwise(value).cast("int")


def spark_slice(key: str | Sequence[str], n: int) -> Column:
    """Slice by Spark's own Murmur3 hash, the same function bucketing uses."""
    if n < 1:
        raise ValueError("the slice count must be at least 1")
    return F.pmod(F.hash(*[F.col(c) for c in _cols(key)]), F.lit(n)).cast("int")


def bucket_of(key: str | Sequence[str], buckets: int) -> Column:
    """The bucket a bucketed table stores a row in."""
    return spark_slice(key, buckets)


def slice_expr(key: str | Sequence[str], n: int, hasher: str = "md5") -> Column:
    if hasher == "md5":
        return md5_slice(key, n)
    if hasher == "spark":
        return spark_slice(key, n)
    raise ValueError(f"unknown hasher {hasher!r}; use 'md5' or 'spark'")


def file_bucket_id(file_name: Column) -> Column:
    """Bucket id encoded in a bucketed data file's name (``part-..._00003.c000.parquet``)."""
    return F.regexp_extract(file_name, r"_(\d+)(?:\.c\d+)?\.[^_]*$", 1).cast("int")
