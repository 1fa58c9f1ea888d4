"""Table specifications: what the default catalog cannot record about a table."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForeignKey:
    cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    name: str = "fk"


@dataclass(frozen=True)
class IndexSpec:
    name: str
    cols: tuple[str, ...]
    unique: bool = False
    buckets: int = 4


@dataclass(frozen=True)
class TableSpec:
    """Layout and rules of one table to migrate.

    ``key`` is the primary key in order.  ``hash_cols`` is its leading hash
    group; when empty, the layout key is the first key column alone.  Rows are
    stored in ``buckets`` buckets on the layout key and sorted by the remaining
    key columns (or ``sort_cols`` when given).
    """

    name: str
    key: tuple[str, ...] = ()
    hash_cols: tuple[str, ...] = ()
    buckets: int = 1
    sort_cols: tuple[str, ...] | None = None
    partition_by: tuple[str, ...] = ()
    generated: dict[str, str] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    primary_key_check: bool = True
    foreign_keys: tuple[ForeignKey, ...] = ()
    indexes: tuple[IndexSpec, ...] = ()
    parents: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not isinstance(self.buckets, int) or self.buckets < 1:
            raise ValueError(f"{self.name}: buckets must be a positive integer, got {self.buckets!r}")
        if not self.layout_key:
            raise ValueError(f"{self.name}: a key or hash columns are required for a bucketed layout")
        overlap = set(self.partition_by) & set(self.layout_key)
        if overlap:
            raise ValueError(f"{self.name}: partition columns {sorted(overlap)} cannot also be bucket columns")

    @property
    def layout_key(self) -> tuple[str, ...]:
        """Bucket columns: the hash group, else the leading key column."""
        if self.hash_cols:
            return tuple(self.hash_cols)
        return tuple(self.key[:1])

    @property
    def slice_key(self) -> tuple[str, ...]:
        """Columns a parallel copy slices on: the hash group, else the whole key."""
        return tuple(self.hash_cols) if self.hash_cols else tuple(self.key)

    @property
    def order_cols(self) -> tuple[str, ...]:
        if self.sort_cols is not None:
            return tuple(self.sort_cols)
        return tuple(c for c in self.key if c not in self.layout_key)
