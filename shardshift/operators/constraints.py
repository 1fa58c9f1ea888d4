"""Constraint checks as Spark jobs: UNIQUE / PRIMARY KEY, NOT NULL and CHECK, foreign keys.

Parquet tables in Spark's catalog do not enforce these, so a migration checks
them before it publishes a table.  Every check is one scan: grouping checks
use partial aggregation (a hot key collapses map-side), row rules share one
aggregate, and foreign keys are anti joins that AQE broadcasts when the parent
is small at run time and splits when a child key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardshift.functions.rules import Rule, any_broken, failed_rule_names


def _any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_unique(df: DataFrame, cols: Sequence[str], primary: bool = False) -> DataFrame:
    """Violating key values with their row counts: ``(*cols, rows)``.

    Under UNIQUE, a key with a NULL part never violates.  Under a primary key,
    a NULL part is itself a violation and repeated keys are grouped NULL-equal.
    """
    cols = list(cols)
    src = df.select(*cols)
    if not primary:
        src = src.filter(~_any_null(cols))
    grouped = src.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    bad = F.col("rows") > 1
    if primary:
        bad = bad | _any_null(cols)
    return grouped.filter(bad)


def unique_violations(df: DataFrame, cols: Sequence[str], primary: bool = False) -> Column:
    """Scalar: rows in violating groups (see :func:`check_unique`)."""
    return check_unique(df, cols, primary).select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, zero counts included: ``(rule, violations)``, from a single scan."""
    agg = df.agg(*[F.count_if(r.broken).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
                        for i, r in enumerate(rules)])
    return agg.select(F.inline(stacked))


def check_foreign_key(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                      parent_cols: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key has no parent row.  A key with any NULL part passes."""
    cols = list(cols)
    parent_cols = list(parent_cols or cols)
    if len(cols) != len(parent_cols):
        raise ValueError("child and parent key lists differ in length")
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)])
    cond = None
    for i, c in enumerate(cols):
        e = child[c] == keys[f"_p{i}"]
        cond = e if cond is None else cond & e
    return child.filter(~_any_null(cols)).join(keys, cond, "left_anti")


def with_parent_flag(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                     parent_cols: Sequence[str] | None = None, name: str = "_has_parent") -> DataFrame:
    """Add a boolean column: the row's key exists in ``parent`` (NULL when a key part is NULL).

    Parent keys are made distinct only if some repeat: without that step
    between shuffle and join, AQE can split a hot key or the rows without one.
    """
    cols = list(cols)
    parent_cols = list(parent_cols or cols)
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)])
    if not check_unique(parent, parent_cols).isEmpty():
        keys = keys.distinct()
    keys = keys.withColumn(name, F.lit(True))
    cond = None
    for i, c in enumerate(cols):
        e = child[c] == keys[f"_p{i}"]
        cond = e if cond is None else cond & e
    joined = child.join(keys, cond, "left")
    flag = F.when(_any_null(cols), F.lit(None)).otherwise(F.coalesce(F.col(name), F.lit(False)))
    return joined.withColumn(name, flag).drop(*[f"_p{i}" for i in range(len(cols))])


def quarantine(df: DataFrame, rules: Sequence[Rule], fk: tuple[Sequence[str], DataFrame, Sequence[str]] | None = None,
               fk_rule: str = "fk") -> DataFrame:
    """Rows breaking at least one rule (or the foreign key), unchanged, plus ``failed_rules``."""
    cols = df.columns
    all_rules = list(rules)
    src = df
    if fk is not None:
        fk_cols, parent, parent_cols = fk
        src = with_parent_flag(df, fk_cols, parent, parent_cols, "_has_parent")
        all_rules.append(Rule(fk_rule, F.col("_has_parent") == F.lit(False)))
    tagged = src.withColumn("failed_rules", failed_rule_names(all_rules))
    return tagged.filter(F.size("failed_rules") > 0).select(*cols, "failed_rules")


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: rows passing every rule, and the others with ``failed_rules``."""
    broken = any_broken(rules)
    clean = df.filter(~broken)
    rejected = df.filter(broken).withColumn("failed_rules", failed_rule_names(rules))
    return clean, rejected
