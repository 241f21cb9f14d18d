"""Declarative data-quality rules, evaluated as Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import KW_ONLY, dataclass
from datetime import date
from decimal import Decimal
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull, lit

from changeweir.functions.rows import all_of, all_not_null, any_of, matching_labels
from changeweir.functions.times import to_utc_ntz, strict_date


class Action(Enum):
    """How a job that applies row-level checks handles a row that violates a rule."""

    WARN = "warn"
    QUARANTINE = "quarantine"
    DROP = "drop"
    FAIL = "fail"


class DynamicDate(Enum):
    """A date bound resolved per batch, for streams that run past midnight."""

    CURRENT_DATE = "the current date"

    def __str__(self) -> str:
        return self.value


CURRENT_DATE = DynamicDate.CURRENT_DATE
DateBound = date | DynamicDate


def _date_bound_as_string(bound: DateBound) -> Column | str:
    if bound is CURRENT_DATE:
        return to_utc_ntz(current_timestamp()).cast("date").cast("string")
    return bound.isoformat()


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column.

    A dataset passes if the fraction of checked rows that pass is at least ``mostly``. Rows where
    the column is null are not checked unless ``nulls_fail`` is set. If the source lacks the column,
    an ``optional`` rule is skipped and any other rule raises an error.
    """

    name: str
    column: str
    _: KW_ONLY
    mostly: Decimal | float = 1
    nulls_fail: bool = False
    optional: bool = False
    action: Action = Action.WARN

    @property
    def tolerance(self) -> Decimal:
        """The fraction of checked rows allowed to fail, as an exact decimal."""
        return 1 - Decimal(str(self.mostly))

    def passes(self) -> Column:
        """Return the predicate a checked row must satisfy. False and null both count as failures."""
        raise NotImplementedError

    def fault(self) -> str:
        """Return a human-readable description of the violation."""
        raise NotImplementedError

    def checked(self) -> Column:
        return lit(True) if self.nulls_fail else all_not_null(self.column)

    def broken(self) -> Column:
        """Return a predicate that is true for failing rows and false otherwise, never null."""
        return self.checked() & ~self.passes().eqNullSafe(True)


@dataclass(frozen=True)
class NotNull(Rule):
    """The column must not be null. Empty strings pass."""

    def checked(self) -> Column:
        return lit(True)

    def passes(self) -> Column:
        return isnotnull(self.column)

    def fault(self) -> str:
        return f"{self.column} is null"


@dataclass(frozen=True)
class InSet(Rule):
    """The column must exactly match one of ``values``."""

    values: tuple

    def passes(self) -> Column:
        return col(self.column).isin(list(self.values))

    def fault(self) -> str:
        return f"invalid {self.column}"


@dataclass(frozen=True)
class DateBetween(Rule):
    """The column must be a valid yyyy-MM-dd date between ``first`` and ``last``, inclusive."""

    first: DateBound | None = None
    last: DateBound | None = None

    def passes(self) -> Column:
        # yyyy-MM-dd strings sort chronologically, so compare them as strings and parse only once.
        date_str = col(self.column).cast("string")
        bound_checks = (
            [date_str >= _date_bound_as_string(self.first)] if self.first else []
        )
        bound_checks += (
            [date_str <= _date_bound_as_string(self.last)] if self.last else []
        )
        return all_of([*bound_checks, strict_date(date_str).isNotNull()])

    def fault(self) -> str:
        return f"{self.column} is unreadable or out of range"


@dataclass(frozen=True)
class DateNotAfter(Rule):
    """The column must not be a date after ``last``. Unparseable strings pass."""

    last: DateBound

    def passes(self) -> Column:
        date_str = col(self.column).cast("string")
        return (date_str <= _date_bound_as_string(self.last)) | (
            date_str.isNotNull() & strict_date(date_str).isNull()
        )

    def fault(self) -> str:
        return f"{self.column} > {self.last}"


@dataclass(frozen=True)
class NotBefore(Rule):
    """The column must be >= the ``other`` column. By default, rows with either null are skipped."""

    other: str

    def checked(self) -> Column:
        return lit(True) if self.nulls_fail else all_not_null(self.column, self.other)

    def passes(self) -> Column:
        return col(self.column) >= col(self.other)

    def fault(self) -> str:
        return f"{self.column} < {self.other}"


@dataclass(frozen=True)
class SqlCondition(Rule):
    """The Spark SQL expression ``condition`` must be true."""

    condition: str

    def passes(self) -> Column:
        return expr(self.condition)

    def fault(self) -> str:
        return f"not ({self.condition})"


@dataclass(frozen=True)
class Unique(Rule):
    """The column must be unique across the dataset. Every row with a duplicated value fails."""

    def passes(self) -> Column:
        raise TypeError(
            f"{self.name} concerns a whole data set and cannot be tested row by row"
        )

    def fault(self) -> str:
        return f"{self.column} is repeated"


def applicable_rules(rules: Iterable[Rule], df: DataFrame) -> list[Rule]:
    """Return ``rules``, excluding optional rules whose column is missing from ``df``."""
    columns = set(df.columns)
    return [rule for rule in rules if rule.column in columns or not rule.optional]


def violated_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the names of the rules that a row violates, in the order of ``rules``."""
    return matching_labels({rule.name: rule.broken() for rule in rules})


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true if a row violates at least one rule."""
    return any_of(rule.broken() for rule in rules)


def filter_rules_by_action(rules: Iterable[Rule], action: Action) -> list[Rule]:
    return [rule for rule in rules if rule.action is action]


def apply_drop_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Filter out rows that violate any rule whose action is DROP."""
    drop_rules = filter_rules_by_action(applicable_rules(rules, df), Action.DROP)
    return df.filter(~violates_any_rule(drop_rules)) if drop_rules else df
