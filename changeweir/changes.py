"""Change log specification used by the change data capture (CDC) operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from changeweir.functions.rows import all_not_null


@dataclass(frozen=True)
class ChangeSpec:
    """Column names of a change log in which each row is a full snapshot of one key.

    ``changed_at`` is the event time and determines the latest row. Ties are broken by
    ``arrived_at``, the soft-delete flag and then ``tie_breakers``, so the result is deterministic.
    """

    keys: tuple[str, ...]
    changed_at: str
    arrived_at: str
    deleted: str
    tie_breakers: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The ordering columns within a key; the row with the highest values is the latest."""
        return (self.changed_at, self.arrived_at, self.deleted, *self.tie_breakers)

    def has_key(self) -> Column:
        """True if all key columns are non-null."""
        return all_not_null(*self.keys)

    def is_delete(self) -> Column:
        """True for a soft delete; a null flag means not deleted."""
        return col(self.deleted).eqNullSafe(True)
