"""Row rules (NOT NULL and CHECK) as column expressions.

A rule's ``broken`` expression is true exactly when a row violates it.  As in
SQL, a CHECK whose condition evaluates to NULL passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardshift.functions.naming import strip_ws


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def not_null(col: str) -> Rule:
    return Rule(f"not_null_{col}", F.col(col).isNull())


def check(name: str, condition: Column | str) -> Rule:
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return Rule(name, ~F.coalesce(cond, F.lit(True)))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Ascending names of the rules a row breaks."""
    tagged = F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules])
    return F.array_sort(F.filter(tagged, lambda x: x.isNotNull()))


def any_broken(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.broken
    return out


LEDGER_STATUSES = ("posted", "pending", "reversed", "void")


def ledger_rules() -> list[Rule]:
    """The declared NOT NULL and CHECK rules of the ledger table."""
    return [
        not_null("tenant_id"),
        not_null("entry_id"),
        not_null("amount"),
        not_null("currency"),
        check("check_line_no", F.col("line_no") > 0),
        check("check_status", F.col("status").isin(*LEDGER_STATUSES)),
        check("check_currency", F.col("currency") == F.upper(strip_ws(F.col("currency")))),
    ]


def ingest_rules() -> list[Rule]:
    """Rules a raw ledger file must pass before it reaches the bucketed table."""
    return [
        not_null("tenant_id"),
        not_null("entry_id"),
        not_null("amount"),
        check("check_line_no", F.col("line_no") > 0),
    ]
