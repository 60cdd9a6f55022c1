"""Mergeable aggregates that can be computed on subsets of a group and then combined."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, least


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate in three forms. Each ignores nulls and is null without any input.

    Attributes:
        partial: Aggregates raw rows into a partial result.
        combine: Aggregates a column of partial results.
        add: Merges two partial results in the same row.
    """

    partial: Column
    combine: Callable[[str], Column]
    add: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def total(column: Column | str) -> Measure:
    """Return a measure for the sum of `column`."""
    return Measure(F.sum(column), F.sum, _null_safe_add)


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition`."""
    return Measure(
        count("*") if condition is None else count_if(condition), F.sum, _null_safe_add
    )


def max_measure(column: Column | str) -> Measure:
    """Return a measure for the maximum of `column`."""
    return Measure(F.max(column), F.max, greatest)


def min_measure(column: Column | str) -> Measure:
    """Return a measure for the minimum of `column`."""
    return Measure(F.min(column), F.min, least)


def partial_aggregates(measures: Measures) -> list[Column]:
    """Return the expressions that aggregate raw rows into partial results."""
    return [measure.partial.alias(name) for name, measure in measures.items()]


def combine_aggregates(measures: Measures) -> list[Column]:
    """Return the expressions that merge the results of `partial_aggregates`."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]
