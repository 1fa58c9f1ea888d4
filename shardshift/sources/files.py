"""File sources with declared schemas, and the copyable-column scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("tenant_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
    ])),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
LEDGER_KEY = ("tenant_id", "entry_id")

COPY_PROGRESS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rel_id", T.LongType()),
    T.StructField("slice", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("tuples_done", T.LongType()),
    T.StructField("bytes_done", T.LongType()),
])

PHASE_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rel_id", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("message", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with ``schema`` the types are declared, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder.

    The stream source needs a folder or a glob; wrapping the last component in
    ``{}`` makes a one-alternative glob that matches the file itself.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def scan_copyable(df: DataFrame, generated: Iterable[str] = ()) -> DataFrame:
    """The stored columns a copy must move, in ordinal order: all but generated ones."""
    skip = set(generated)
    cols = [c for c in df.columns if c not in skip]
    if not cols:
        raise ValueError("no copyable columns are left once generated columns are removed")
    return df.select(*cols)
