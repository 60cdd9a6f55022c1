"""Point-in-interval range joins for time intervals of any length.

Time is divided into a hierarchy of cells, sized from minutes to decades. Each interval is
decomposed into the largest cells that fit, and each point falls in one cell of each size. An
equi-join on key and cell matches a point exactly once to each interval containing it. Hot keys are
distributed across cells, and an interval of years costs little more than one of hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, sequence, when

from netweft.functions.numbers import integer_divide
from netweft.functions.times import MINUTE, period_index
from netweft.operators.joins import join_pairs
from netweft.operators.measures import Measures, partial_aggregates

_MIN_CELL_WIDTH = 30 * MINUTE
_CELLS_PER_PARENT = 32


@dataclass(frozen=True)
class Intervals:
    """Closed time intervals [start, end]. Intervals with null or reversed bounds are empty.

    Attributes:
        rows: DataFrame with one row per interval.
        start: Inclusive start timestamp.
        end: Inclusive end timestamp.
        cell_sizes: Number of levels in the cell hierarchy. Each costs one lookup per point, so
            use 1 for intervals known to be short. Affects performance only, never the result.
    """

    rows: DataFrame
    start: Column
    end: Column
    cell_sizes: int = 5


def join_intervals(
    points: DataFrame,
    ts_col: str,
    intervals: Intervals,
    on: str,
    overlapping: bool = False,
) -> DataFrame:
    """Join each point to every interval that has the same key and contains it.

    Set `overlapping` if a point can match many intervals, to distribute the pairs across tasks.
    """
    interval_cols = [name for name in intervals.rows.columns if name != on]
    point_cells = _assign_cells(points, ts_col, intervals)
    interval_cells = _explode_to_cells(intervals)
    join_keys = [on, "_size", "_cell"]
    matched = (
        join_pairs(point_cells, interval_cells, join_keys)
        if overlapping
        else point_cells.join(interval_cells, join_keys)
    )
    return matched.where(_within_cell_bounds(col(ts_col))).select(
        *points.columns, *interval_cols
    )


def join_interval_aggregates(
    points: DataFrame,
    ts_col: str,
    intervals: Intervals,
    on: str,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `join_intervals`, but pre-aggregate intervals that cover the same part of a cell.

    Each point matches only a few partial aggregates per value of `by`, regardless of how many
    intervals overlap it. Group the result as needed, then apply `measures.combine_aggregates`.
    """
    grouped_cells = _explode_to_cells(intervals).groupBy(
        on, *by, "_size", "_cell", "_from", "_to"
    )
    # Spark's size estimate ignores the fan-out to cells, so it would otherwise broadcast them.
    matched = _assign_cells(points, ts_col, intervals).join(
        grouped_cells.agg(*partial_aggregates(measures)).hint("merge"),
        [on, "_size", "_cell"],
    )
    return matched.where(_within_cell_bounds(col(ts_col))).select(
        *points.columns, *by, *measures
    )


def semi_join_intervals(
    points: DataFrame, ts_col: str, intervals: Intervals, on: str
) -> DataFrame:
    """Return the distinct interval rows that contain at least one point with the same key."""
    point_cells = _assign_cells(points, ts_col, intervals).select(
        col(on).alias("_moment_key"),
        col("_size").alias("_moment_size"),
        col("_cell").alias("_moment_cell"),
        when(col("_size") == 1, col(ts_col)).alias("_moment"),
    )
    join_condition = (
        (col(on) == col("_moment_key"))
        & (col("_size") == col("_moment_size"))
        & (col("_cell") == col("_moment_cell"))
        & _within_cell_bounds(col("_moment"))
    )
    matched = _explode_to_cells(intervals).join(
        point_cells.distinct(), join_condition, "left_semi"
    )
    return matched.select(*intervals.rows.columns).distinct()


def _get_cell_sizes(intervals: Intervals) -> list[int]:
    """Return the cell sizes as multiples of the smallest cell."""
    return [_CELLS_PER_PARENT**level for level in range(intervals.cell_sizes)]


def _assign_cells(points: DataFrame, ts_col: str, intervals: Intervals) -> DataFrame:
    return (
        points.where(col(ts_col).isNotNull())
        .withColumn("_cell", period_index(ts_col, _MIN_CELL_WIDTH))
        .withColumn("_size", explode(lit(_get_cell_sizes(intervals))))
        .withColumn("_cell", integer_divide(col("_cell"), col("_size")))
    )


def _explode_to_cells(intervals: Intervals) -> DataFrame:
    """Explode each interval into its cells, setting `_from` on the first and `_to` on the last."""
    sizes = _get_cell_sizes(intervals)
    size = col("_size")
    first = col("_first")
    last = col("_last")

    def get_interior_bounds(cell_size: Column) -> tuple[Column, Column]:
        """Return the half-open range of cells strictly between the two boundary cells."""
        return integer_divide(first, cell_size) + 1, integer_divide(last, cell_size)

    def build_cell_range(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    low, high = get_interior_bounds(size)
    low, high = when(size == 1, first).otherwise(low), when(
        size == 1, last + 1
    ).otherwise(high)
    parent_low, parent_high = get_interior_bounds(size.cast("long") * _CELLS_PER_PARENT)
    cells_outside_parents = concat(
        build_cell_range(low, parent_low * _CELLS_PER_PARENT),
        build_cell_range(parent_high * _CELLS_PER_PARENT, high),
    )
    has_parents = (size < sizes[-1]) & (parent_low < parent_high)
    covering_cells = when(has_parents, cells_outside_parents).otherwise(
        build_cell_range(low, high)
    )
    return (
        intervals.rows.where(intervals.start <= intervals.end)
        .withColumn("_first", period_index(intervals.start, _MIN_CELL_WIDTH))
        .withColumn("_last", period_index(intervals.end, _MIN_CELL_WIDTH))
        .withColumn("_size", explode(lit(sizes)))
        .withColumn("_cell", explode(covering_cells))
        .withColumn(
            "_from", when((size == 1) & (col("_cell") == first), intervals.start)
        )
        .withColumn("_to", when((size == 1) & (col("_cell") == last), intervals.end))
    )


def _within_cell_bounds(ts: Column) -> Column:
    start, end = col("_from"), col("_to")
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))
