"""Backup names and request-target normalisation.

A migration renames the original table to a backup name that must fit the
database's identifier limit.  The rule (kept from the tool this library
replaces, with suffix and limits as parameters): ``name + suffix`` when that
fits ``limit`` UTF-8 bytes; otherwise the longest prefix of ``name`` within
``prefix_bytes`` bytes that splits no character, ``_``, the first 8 lower-case
hex digits of SHA-256 of ``name + suffix``, then the suffix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKUP_SUFFIX = "_colocated_bak"
NAME_LIMIT_BYTES = 63
PREFIX_BYTES = 40
DEFAULT_SCHEMA = "public"


def backup_name(name: str, suffix: str = BACKUP_SUFFIX, limit: int = NAME_LIMIT_BYTES,
                prefix_bytes: int = PREFIX_BYTES) -> str:
    """Driver-side backup name for a handful of specs."""
    full = name + suffix
    if len(full.encode("utf-8")) <= limit:
        return full
    digest = hashlib.sha256(full.encode("utf-8")).hexdigest()[:8]
    prefix = ""
    for ch in name:
        if len((prefix + ch).encode("utf-8")) > prefix_bytes:
            break
        prefix += ch
    return f"{prefix}_{digest}{suffix}"


def backup_name_col(name: Column, suffix: str = BACKUP_SUFFIX, limit: int = NAME_LIMIT_BYTES,
                    prefix_bytes: int = PREFIX_BYTES) -> Column:
    """The same rule as a column expression, for whole catalog snapshots."""
    full = F.concat(name, F.lit(suffix))
    n_chars = F.char_length(name)
    # longest character prefix whose UTF-8 length stays within prefix_bytes
    keep = F.aggregate(
        F.sequence(F.lit(0), n_chars),
        F.lit(0),
        lambda acc, k: F.when(F.octet_length(F.substr(name, F.lit(1), k)) <= prefix_bytes, k).otherwise(acc),
    )
    digest = F.substring(F.sha2(F.encode(full, "UTF-8"), 256), 1, 8)
    short = F.concat(F.substr(name, F.lit(1), keep), F.lit("_"), digest, F.lit(suffix))
    return F.when(F.octet_length(full) <= limit, full).otherwise(short)


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def request_target(db: Column, schema: Column, rel_name: Column) -> list[Column]:
    """Normalised (db_name, schema_name, rel_name) of a request row."""
    return [
        db.alias("db_name"),
        F.coalesce(schema, F.lit(DEFAULT_SCHEMA)).alias("schema_name"),
        strip_ws(rel_name).alias("rel_name"),
    ]
