"""Declarative data quality checks. Each names a rule and returns the violating rows or values.

Nulls pass every check except `NotNull`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from netweft.operators.joins import union_by_name

# Resolves a model name to its DataFrame.
ModelResolver = Callable[[str], DataFrame]


class Check(ABC):
    """A data quality rule on a column or combination of columns."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        """Return one row per violation, or an empty DataFrame if the check passes."""


class RowCheck(Check):
    """A row-level rule. Violations of multiple row checks can be counted in a single scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""

    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        return df.where(self.fails())

    def violation_count(self) -> Column:
        """Return an aggregate expression for the number of `violations`."""
        return count_if(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"
    column: str

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values are within inclusive bounds. Omit `high` for no upper bound."""

    name = "accepted_range"
    column: str
    low: float
    high: float | None = None

    def fails(self) -> Column:
        too_low = col(self.column) < self.low
        return (
            too_low if self.high is None else too_low | (col(self.column) > self.high)
        )


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that values are in an allowed list. Reports each invalid value and its count `n`."""

    name = "accepted_values"
    column: str
    values: tuple[str, ...]

    def fails(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        return _count_values(df.where(self.fails()), [self.column])

    def violation_count(self) -> Column:
        return count_distinct(when(self.fails(), col(self.column)))


@dataclass(frozen=True)
class Unique(Check):
    """Check that values are unique. Reports each duplicated value and its count `n`."""

    name = "unique"
    column: str

    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        return _find_duplicate_values(df, [self.column])


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Like `Unique`, but for a composite key."""

    name = "unique_combination"
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        return _find_duplicate_values(df, list(self.columns))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: each value must exist in the `parent` model.

    `parent_column` defaults to `column`. Reports the orphaned rows.
    """

    name = "relationships"
    column: str
    parent: str
    parent_column: str | None = None

    def violations(self, df: DataFrame, resolve_model: ModelResolver) -> DataFrame:
        parent_keys = (
            resolve_model(self.parent)
            .select(self.parent_column or self.column)
            .toDF(self.column)
        )
        return df.where(col(self.column).isNotNull()).join(
            parent_keys, self.column, "left_anti"
        )


# Maps each model name to its declared checks.
Suite = Mapping[str, Sequence[Check]]

# Output schema of `run_checks`.
CHECK_RESULT_SCHEMA = {
    "model": "string",
    "column_name": "string",
    "check_name": "string",
    "failures": "bigint",
    "status": "string",
    "model_rows": "bigint",
}


def run_checks(suite: Suite, resolve_model: ModelResolver) -> DataFrame:
    """Return one row per check, passing or not, with its `failures`, `status` and `model_rows`.

    The suite runs as a single Spark query. Each model's row count and row checks share one scan.
    """

    def build_result(
        model: str, check: Check, failures: Column, row_count: Column
    ) -> Column:
        return struct(
            lit(model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            failures.cast("long").alias("failures"),
            row_count.cast("long").alias("model_rows"),
        )

    result_dfs = []
    for model, checks in suite.items():
        df = resolve_model(model)
        agg_exprs = []
        for check in checks:
            if isinstance(check, RowCheck):
                failures = check.violation_count()
            else:
                failures = lit(0)
                violation = build_result(model, check, lit(1), lit(None)).alias(
                    "finding"
                )
                result_dfs.append(
                    check.violations(df, resolve_model)
                    .select(violation)
                    .select("finding.*")
                )
            agg_exprs.append(build_result(model, check, failures, count("*")))
        result_dfs.append(df.agg(array(*agg_exprs).alias("all")).select(inline("all")))

    failures = F.sum("failures")
    return (
        union_by_name(result_dfs)
        .groupBy("model", "column_name", "check_name")
        .agg(
            failures.alias("failures"),
            when(failures == 0, "pass").otherwise("fail").alias("status"),
            F.max("model_rows").alias("model_rows"),
        )
    )


def _count_values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n"))


def _find_duplicate_values(df: DataFrame, columns: list[str]) -> DataFrame:
    all_not_null = reduce(and_, (col(name).isNotNull() for name in columns))
    return _count_values(df.where(all_not_null), columns).where(col("n") > 1)
