"""Data-quality checks and suites.

A check only defines aggregate expressions; `weirhouse.operators.validation` evaluates them. Rows
are weighted, so the same expressions work on both raw and pre-aggregated data. Bounds are
inclusive, and None means unbounded. String comparisons are exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import Any, ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from weirhouse.functions.columns import quoted, sum_or_zero

WEIGHT = "_weight"


class InvalidCheckError(ValueError):
    """Raised when a check is misconfigured or incompatible with the table's schema."""


def _count(condition: Column | None = None) -> Column:
    return sum_or_zero(
        WEIGHT if condition is None else F.when(condition, F.col(WEIGHT))
    )


def _is_within_bounds(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Return whether the value is non-null and within the bounds. The result is never null."""
    in_bounds = value.isNotNull()
    if min_value is not None:
        in_bounds &= value >= min_value
    if max_value is not None:
        in_bounds &= value <= max_value
    return in_bounds


class Check(ABC):
    check_type: ClassVar[str]

    @property
    def column_name(self) -> str | None:
        return None

    def require_applicable(self, schema: StructType) -> None:
        """Raise `InvalidCheckError` if this check is incompatible with the schema."""

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return aggregate expressions for `success` and the check's other result columns."""


@dataclass(frozen=True)
class RowCountBetween(Check):
    """Check that the table's row count is within the bounds."""

    check_type = "row_count_between"

    min_value: float | None = None
    max_value: float | None = None

    def measures(self) -> dict[str, Column]:
        row_count = _count()
        return {
            "success": _is_within_bounds(row_count, self.min_value, self.max_value),
            "observed_value": row_count,
        }


@dataclass(frozen=True)
class ColumnCheck(Check):
    column_type: ClassVar[type[DataType]] = DataType

    column: str

    @property
    def column_name(self) -> str:
        return self.column

    @property
    def value(self) -> Column:
        return F.col(quoted(self.column))

    def require_applicable(self, schema: StructType) -> None:
        if self.column not in schema.names:
            raise InvalidCheckError(
                f"{self.check_type}: there is no column {self.column}"
            )
        actual_type = schema[self.column].dataType
        if not isinstance(actual_type, self.column_type):
            raise InvalidCheckError(
                f"{self.check_type}: {self.column} is {actual_type.simpleString()}"
            )


@dataclass(frozen=True)
class MinBetween(ColumnCheck):
    """Check that the column's minimum is within the bounds. An empty or all-null column fails."""

    check_type = "min_between"
    column_type = NumericType

    min_value: float | None = None
    max_value: float | None = None

    def measures(self) -> dict[str, Column]:
        minimum = F.min(self.value)
        return {
            "success": _is_within_bounds(minimum, self.min_value, self.max_value),
            "observed_value": minimum,
        }


@dataclass(frozen=True)
class RowLevelCheck(ColumnCheck):
    """Base class for per-row checks. `tolerance` is the maximum fraction of rows that may fail."""

    ignores_nulls: ClassVar[bool] = True

    tolerance: float = field(default=0, kw_only=True)

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def measures(self) -> dict[str, Column]:
        row_count = _count()
        missing = _count(self.value.isNull())
        unexpected = _count(self.broken())
        checked = row_count - missing if self.ignores_nulls else row_count
        # Integer arithmetic avoids rounding errors when the failure rate equals the tolerance.
        threshold = Fraction(self.tolerance).limit_denominator(10**6)
        return {
            "success": unexpected * threshold.denominator
            <= checked * threshold.numerator,
            "element_count": row_count,
            "missing_count": missing if self.ignores_nulls else F.lit(0),
            "unexpected_count": unexpected,
            "unexpected_percent": F.try_divide(unexpected * 100, checked),
        }


@dataclass(frozen=True)
class Unique(RowLevelCheck):
    """Check that non-null values are unique. Every occurrence of a duplicate is unexpected.

    Evaluated on row counts pre-aggregated by value.
    """

    check_type = "values_unique"

    def broken(self) -> Column:
        return self.value.isNotNull() & (F.col(WEIGHT) > 1)


@dataclass(frozen=True)
class DistinctInSet(RowLevelCheck):
    """Check that every non-null value is in `value_set`. Not all allowed values need to appear."""

    check_type = "distinct_in_set"
    column_type = StringType

    value_set: Sequence[str | None] = ()

    def broken(self) -> Column:
        allowed = [value for value in self.value_set if value is not None]
        return self.value.isNotNull() & ~self.value.isin(allowed)


@dataclass(frozen=True)
class NotNull(RowLevelCheck):
    """Check that the column has no nulls. Nulls count as unexpected rather than missing."""

    check_type = "values_not_null"
    ignores_nulls = False

    def broken(self) -> Column:
        return self.value.isNull()


@dataclass(frozen=True)
class ValuesBetween(RowLevelCheck):
    """Check that every non-null value is within the bounds."""

    check_type = "values_between"
    column_type = NumericType

    min_value: float | None = None
    max_value: float | None = None

    def broken(self) -> Column:
        return self.value.isNotNull() & ~_is_within_bounds(
            self.value, self.min_value, self.max_value
        )


@dataclass(frozen=True)
class MatchesPattern(RowLevelCheck):
    """Check that every non-null value fully matches a Java regular expression."""

    check_type = "values_match_pattern"
    column_type = StringType

    pattern: str

    def broken(self) -> Column:
        return self.value.isNotNull() & ~self.value.rlike(rf"\A(?:{self.pattern})\z")


CHECK_TYPES = {
    check_class.check_type: check_class
    for check_class in (
        RowCountBetween,
        MinBetween,
        Unique,
        DistinctInSet,
        NotNull,
        ValuesBetween,
        MatchesPattern,
    )
}


def build_check(check_type: str, arguments: Mapping[str, Any]) -> Check:
    """Build a check from its declarative definition, rejecting unknown arguments."""
    try:
        return CHECK_TYPES[check_type](**arguments)
    except KeyError:
        raise InvalidCheckError(f"unknown check type {check_type}") from None
    except TypeError as error:
        raise InvalidCheckError(f"{check_type}: {error}") from None


@dataclass(frozen=True)
class Suite:
    """A named list of checks, numbered from 1. The suite passes only if every check passes."""

    name: str
    checks: Sequence[Check]

    def __post_init__(self) -> None:
        if not self.checks:
            raise InvalidCheckError(
                f"suite {self.name} has no checks, so it would pass any table"
            )
