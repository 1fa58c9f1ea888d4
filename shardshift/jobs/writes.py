"""Jobs that write tables: copies, re-layouts, an index and a validated file ingest.

Every job writes into a fresh database below ``spark.checkpoint.dir`` and
returns what it reads back from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.functions.rules import ingest_rules
from shardshift.functions.text import utc_text
from shardshift.operators import layout, transfer, verify
from shardshift.operators.constraints import split_by_rules
from shardshift.session import fresh_database, session_time_zone
from shardshift.sources.files import LEDGER_SCHEMA, read_table
from shardshift.spec import TableSpec

LEDGER_LAYOUT = TableSpec("ledger_entries", hash_cols=("tenant_id",), buckets=8, sort_cols=("entry_id",))
COPY_KEYS = {"tenants": ["tenant_id"], "accounts": ["account_id"], "ledger_entries": ["tenant_id"]}
ACCOUNT_INDEX = "by_account"


def copy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three data tables, each by the method its exact row count selects."""
    db = fresh_database(spark, "copy")
    report = []
    for name, key in COPY_KEYS.items():
        r = transfer.copy_table(spark, read_table(spark, data_dir, name), f"{db}.{name}", key, n=4,
                                threshold=transfer.COPY_THRESHOLD)
        report.append((name, r["rows"], r["method"], r["copied"]))
    return spark.createDataFrame(report, "table_name string, rows bigint, method string, copied bigint")


def relayout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rewritten in 8 buckets on tenant_id, sorted by entry_id, read back."""
    db = fresh_database(spark, "relayout")
    table = layout.relayout(read_table(spark, data_dir, "ledger_entries"), f"{db}.ledger_entries", LEDGER_LAYOUT)
    return spark.table(table)


def month_col(spark: SparkSession):
    return utc_text(F.col("created_at"), "yyyy-MM", session_time_zone(spark))


def relayout_partitioned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger partitioned by UTC month, 4 buckets on tenant_id per partition; rows per month.

    The table is renamed once after the write, as a publish does, and its
    partitions are repaired, so the counts are read through the final name.
    """
    db = fresh_database(spark, "partitioned")
    spec = TableSpec("ledger_entries", hash_cols=("tenant_id",), buckets=4, sort_cols=("entry_id",),
                     partition_by=("month",))
    led = read_table(spark, data_dir, "ledger_entries").withColumn("month", month_col(spark))
    staged = layout.relayout_partitioned(led, f"{db}.ledger_entries__stage", spec)
    final = f"{db}.ledger_entries"
    spark.sql(f"ALTER TABLE {staged} RENAME TO {final}")
    layout.repair_partitions(spark, final)
    return layout.rows_per_partition(spark, final, "month")


def _indexed_ledger(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    db = fresh_database(spark, "index")
    led = layout.relayout(read_table(spark, data_dir, "ledger_entries"), f"{db}.ledger_entries", LEDGER_LAYOUT)
    index = layout.index_table_name(f"{db}.ledger_entries", ACCOUNT_INDEX)
    for _ in range(2):  # the second call finds the index and skips
        layout.build_index(spark, led, index, ["account_id"], ["tenant_id", "entry_id"], buckets=8)
    return led, index


def build_account_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account_id -> (tenant_id, entry_id) index of the ledger, read back."""
    _, index = _indexed_ledger(spark, data_dir)
    return spark.table(index).select("account_id", "tenant_id", "entry_id")


def lookup_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger rows of account 100001, found through the account index of the bucketed ledger."""
    led, index = _indexed_ledger(spark, data_dir)
    return layout.lookup_by_index(spark, led, index, ["account_id"], ["tenant_id", "entry_id"], [100001])


def verify_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account index read back against the ledger: every row once, nothing stale, each in its bucket."""
    led, index = _indexed_ledger(spark, data_dir)
    return verify.verify_index(spark, led, index, ["account_id"], ["tenant_id", "entry_id"])


def ingest_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger files validated on the way in: failing rows to a quarantine, the rest bucketed."""
    db = fresh_database(spark, "ingest")
    raw = spark.read.schema(LEDGER_SCHEMA).parquet(f"{data_dir.rstrip('/')}/ledger_entries.parquet")
    clean, rejected = split_by_rules(raw, ingest_rules())
    rejected.write.format("parquet").saveAsTable(f"{db}.ledger_quarantine")
    table = layout.relayout(clean, f"{db}.ledger_entries", LEDGER_LAYOUT)
    return spark.table(table)
