"""Small DataFrame and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardshift.session import new_folder

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"

#: Texts can be long: the usual ten thousand of a batch take up to a hundred megabytes outside the heap, in every task.
BATCH_SETTING, ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters in ``text``; NULL counts as no text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def row_key(row_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text, so rows that share an id (or have none) stay apart."""
    return F.xxhash64(F.col(row_id), F.col(text))


def spare_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names close to ``wanted`` that ``df`` does not use yet, whatever their case."""
    used = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder below the shared checkpoint folder and read it back.

    The rows are then computed once, whoever reads them and whatever executor is lost.
    Python steps get them ``ARROW_ROWS`` at a time meanwhile.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, ARROW_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a stored table for a broadcast join if it is proven to hold at most ``max_rows`` short rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread(df: DataFrame, rows_per_task: int = 1) -> DataFrame:
    """Deal the short rows of a stored table, each of which stands for much work, out to many tasks."""
    rows = df.count()
    least = min(rows, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(max(1, least, -(-rows // rows_per_task)))


def map_arrow(df: DataFrame, step: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``step`` to ``df``, a thousand rows at a time; it returns the columns of ``schema`` by name."""
    types = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield record_batch(step(batch.slice(at, 1000)), types)

    return df.mapInArrow(run, schema)


def arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that tasks write to themselves; a bare path is a mounted one."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path or scheme).lstrip("/")
    return fs.FileSystem.from_uri(uri)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column, NULL as no bytes.  ``bytes.split()`` splits on exactly ``BLANKS``."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]
