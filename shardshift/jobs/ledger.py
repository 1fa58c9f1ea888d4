"""Read-only jobs over the tenants / accounts / ledger tables and a partial copy of the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.functions.hashing import md5_slice
from shardshift.functions.rules import ledger_rules
from shardshift.operators import constraints as con
from shardshift.operators import slices, stats, verify, versions
from shardshift.operators.transfer import size_report as transfer_size_report
from shardshift.sources.files import LEDGER_KEY, read_table

SLICES = 4
DATA_TABLES = ("tenants", "accounts", "ledger_entries")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: exact row count and copy method of each data table."""
    tables = {name: _t(spark, data_dir, name) for name in ("tenants", "accounts", "ledger_entries", "ledger_loaded")}
    return transfer_size_report(spark, tables).select("table_name", "rows", "method")


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bucket if the ledger were stored in 8 buckets on tenant_id, against an even split.

    Uses the bucket function a bucketed write applies, so it shows, before any
    rewrite, how a hot tenant fills one bucket and whether the count suits it.
    """
    out = slices.slice_balance(_t(spark, data_dir, "ledger_entries"), "tenant_id", 8, hasher="spark")
    return out.withColumnRenamed("slice", "bucket")


def slice_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its copy slice on tenant_id (4 slices)."""
    led = _t(spark, data_dir, "ledger_entries")
    return slices.hash_slice(led, "tenant_id", SLICES).select("entry_id", "tenant_id", "slice")


def slice_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per slice against an even split."""
    return slices.slice_balance(_t(spark, data_dir, "ledger_entries"), "tenant_id", SLICES)


def plan_even_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of four copy workers moves which tenant, so that all move about as many ledger rows."""
    return slices.even_slices(_t(spark, data_dir, "ledger_entries"), "tenant_id", SLICES)


def slice_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fullest and emptiest slice for 4, 8 and 16 slices of accounts and ledger."""
    a = slices.slice_skew(_t(spark, data_dir, "accounts"), "account_id", [4, 8, 16], "accounts")
    led = slices.slice_skew(_t(spark, data_dir, "ledger_entries"), "tenant_id", [4, 8, 16], "ledger_entries")
    return a.unionByName(led)


def hot_keys_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tenants with most ledger rows."""
    return slices.top_keys(_t(spark, data_dir, "ledger_entries"), "tenant_id", 10)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants holding at least 2% of ledger rows, from a heavy-hitter sketch."""
    return stats.hot_keys(_t(spark, data_dir, "ledger_entries"), "tenant_id", 0.02)


def copy_one_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one copy worker moves: slice 2 of 4 on tenant_id."""
    return slices.hash_slice(_t(spark, data_dir, "ledger_entries"), "tenant_id", SLICES, only=2)


def check_unique_entry_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations of the ledger: repeated keys and keys with a NULL part."""
    return con.check_unique(_t(spark, data_dir, "ledger_entries"), LEDGER_KEY, primary=True)


def check_unique_account_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """UNIQUE (tenant_id, account_code) violations of accounts."""
    return con.check_unique(_t(spark, data_dir, "accounts"), ["tenant_id", "account_code"])


def check_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and CHECK violation counts of the ledger, one per rule."""
    return con.check_rows(_t(spark, data_dir, "ledger_entries"), ledger_rules())


def check_ledger_account_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose account does not exist."""
    led = _t(spark, data_dir, "ledger_entries")
    bad = con.check_foreign_key(led, ["account_id"], _t(spark, data_dir, "accounts"))
    return bad.select("entry_id", "tenant_id", "account_id")


def check_account_tenant_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose tenant does not exist."""
    acc = _t(spark, data_dir, "accounts")
    return con.check_foreign_key(acc, ["tenant_id"], _t(spark, data_dir, "tenants")).select("account_id", "tenant_id")


def _violating_rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared constraint of the data tables with its violation count."""
    ten = _t(spark, data_dir, "tenants")
    acc = _t(spark, data_dir, "accounts")
    led = _t(spark, data_dir, "ledger_entries")
    checks: list[tuple[str, str, Column]] = [
        ("tenants", "pk", con.unique_violations(ten, ["tenant_id"], primary=True)),
        ("accounts", "pk", con.unique_violations(acc, ["account_id"], primary=True)),
        ("accounts", "unique", con.unique_violations(acc, ["tenant_id", "account_code"])),
        ("accounts", "fk_tenant", _violating_rows(con.check_foreign_key(acc, ["tenant_id"], ten))),
        ("ledger_entries", "pk", con.unique_violations(led, LEDGER_KEY, primary=True)),
        ("ledger_entries", "fk_account", _violating_rows(con.check_foreign_key(led, ["account_id"], acc))),
    ]
    rules = ledger_rules()
    rule_counts = led.agg(*[F.count_if(r.broken).alias(r.name) for r in rules])
    rows = [F.struct(F.lit(t).alias("table_name"), F.lit(n).alias("constraint_name"),
                     c.cast("long").alias("violations")) for t, n, c in checks]
    rows += [F.struct(F.lit("ledger_entries").alias("table_name"), F.lit(r.name).alias("constraint_name"),
                      F.col(r.name).cast("long").alias("violations")) for r in rules]
    out = rule_counts.select(F.inline(F.array(*rows)))
    return out.withColumn("ok", F.col("violations") == 0)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows breaking a rule or the account foreign key, with the rules they break."""
    led = _t(spark, data_dir, "ledger_entries")
    acc = _t(spark, data_dir, "accounts")
    return con.quarantine(led, ledger_rules(), fk=(["account_id"], acc, ["account_id"]), fk_rule="fk_account")


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated ledger rows collapsed, with their number of copies."""
    return versions.dedupe_exact(_t(spark, data_dir, "ledger_entries"))


def latest_entry_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every ledger key."""
    return versions.latest_version(_t(spark, data_dir, "ledger_entries"), LEDGER_KEY)


def verify_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of the ledger and its partial copy."""
    return verify.verify_copy(spark, _t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_loaded"))


def verify_copy_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra rows of the partial copy, as multisets."""
    return verify.verify_copy(spark, _t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_loaded"),
                              content=True)


def slice_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy verified slice by slice."""
    return verify.verify_slices(_t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_loaded"),
                                md5_slice("tenant_id", SLICES), SLICES)


def changed_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on both sides whose rows differ."""
    return verify.changed_rows_by_key(_t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_loaded"),
                                      LEDGER_KEY)


def column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger column, the keys whose latest version differs between the ledger and its copy."""
    source, target = (versions.latest_version(_t(spark, data_dir, name), LEDGER_KEY, versions_col=None) for name in ("ledger_entries", "ledger_loaded"))
    return verify.column_differences(source, target, LEDGER_KEY)


def column_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh statistics of the ledger's columns beside the last ones kept of the original."""
    return stats.stats_drift(_t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_stats"))


def missing_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the copy lacks, and keys only the copy has."""
    return verify.missing_keys(_t(spark, data_dir, "ledger_entries"), _t(spark, data_dir, "ledger_loaded"), LEDGER_KEY)


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exact amount total per account."""
    led = _t(spark, data_dir, "ledger_entries").filter(F.col("account_id").isNotNull())
    per = led.groupBy("account_id").agg(F.count(F.lit(1)).cast("long").alias("entries"),
                                        F.sum("amount").alias("total_amount"))
    acc = _t(spark, data_dir, "accounts").select("account_id", "tenant_id")
    out = acc.join(per, "account_id", "left")
    return out.select("account_id", "tenant_id", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
                      F.col("total_amount").cast("decimal(28,2)"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every scalar ledger column."""
    return stats.approx_profile(_t(spark, data_dir, "ledger_entries"))


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id boundaries splitting the ledger into eight equal ranges."""
    return stats.split_points(_t(spark, data_dir, "ledger_entries"), "entry_id", 8)
