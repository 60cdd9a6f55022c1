"""Read raw tables from a directory or a catalog using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from netweft.functions.times import Period, from_instant, timestamp
from netweft.sources.files import SharedPath
from netweft.sources.schemas import SCHEMAS, TELEMETRY_FEEDS, to_ddl
from netweft.sources.tables import TableSpec

# A directory, "table:" followed by a catalog table name prefix, or a source-to-table mapping.
SourceLocation = str | Mapping[str, str]
_CATALOG_SCHEME = "table:"


class MissingColumnError(ValueError):
    """Raised when a source is missing a column declared in its schema."""


def source_table_spec(name: str) -> TableSpec:
    """Return the storage layout that lets `RawSources` read a source efficiently."""
    ts_col, partition_col = TELEMETRY_FEEDS.get(name, (None, None))
    return TableSpec(f"{name}.parquet", cluster_by=ts_col, partition_by=partition_col)


class RawSources:
    """Reader for sources stored as `<folder>/<name>.parquet` or as catalog tables and views.

    A DataFrame passed as a keyword argument overrides the stored table. Loading any source fails
    if it is missing a declared column, which would otherwise be read as all nulls.
    """

    def __init__(
        self, spark: SparkSession, location: SourceLocation, **tables: DataFrame
    ) -> None:
        if isinstance(location, str) and location.startswith(_CATALOG_SCHEME):
            location = {
                name: location.removeprefix(_CATALOG_SCHEME) + name for name in SCHEMAS
            }
        self._by_name = isinstance(location, Mapping)
        unknown = sorted({*tables, *(location if self._by_name else ())} - set(SCHEMAS))
        if unknown:
            raise ValueError(f"unknown sources: {', '.join(unknown)}")
        self.spark = spark
        self.location = location
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self._open(name).select(*SCHEMAS[name])

    __getitem__ = table

    def reopened(self) -> RawSources:
        """Return a copy that refreshes file listings and revalidates columns."""
        return RawSources(self.spark, self.location, **self._given)

    def replacing(self, **tables: DataFrame) -> RawSources:
        """Return a copy with the given tables overridden."""
        sources = RawSources(self.spark, self.location, **{**self._given, **tables})
        sources._opened = {
            name: self._opened[name] for name in self._opened.keys() - tables.keys()
        }
        return sources

    def received_before(self, cutoff: datetime, *names: str) -> RawSources:
        """Return a copy with the named feeds filtered to rows received before `cutoff`."""
        before_cutoff = col("received_ts") < timestamp(cutoff)
        return self.replacing(
            **{name: self._open(name).where(before_cutoff) for name in names}
        )

    def during(self, periods: Sequence[Period], *names: str) -> RawSources:
        """Return a copy with the named telemetry feeds filtered to `periods`.

        Date-partitioned feeds use partition pruning. Other feeds need a full scan, because Spark
        does not skip Parquet row groups based on `timestamp_ntz` filters.
        """

        def in_periods(column: str, data_type: str) -> Column:
            bounds = (
                [timestamp(bound).cast(data_type) for bound in period]
                for period in periods
            )
            return reduce(
                or_, (col(column).between(*pair) for pair in bounds), lit(False)
            )

        filtered_tables = {}
        for name in names:
            feed, df = TELEMETRY_FEEDS[name], self._open(name)
            if feed.partition in df.columns:
                df = df.where(in_periods(feed.partition, "date"))
            filtered_tables[name] = df.where(in_periods(feed.ts, "timestamp_ntz"))
        return self.replacing(**filtered_tables)

    def latest_time(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with the feed's `latest_ts`.

        For date-partitioned feeds, only the latest non-empty partition is read.
        """
        feed = TELEMETRY_FEEDS[name]
        daily_dfs = (
            self._read_files(name, path) for path in reversed(self._day_folders(name))
        )
        df = next((daily_df for daily_df in daily_dfs if not daily_df.isEmpty()), None)
        if df is None:
            df = self._open(name)
        if feed.partition in df.columns:
            df = df.where(col(feed.partition) == df.agg(F.max(feed.partition)).scalar())
        return df.agg(F.max(feed.ts).alias("latest_ts"))

    def verify(self, *names: str) -> None:
        """Validate sources eagerly, so a missing column fails the run before any writes."""
        for name in names:
            self._open(name)

    def _open(self, name: str) -> DataFrame:
        """Load and memoize a source, keeping any partition columns outside its declared schema."""
        if name not in self._opened:
            if name in self._given:
                df = _cast_to_schema(name, self._given[name])
            elif not self._by_name:
                df = self._read_files(name, self._path(name))
            elif name in self.location:
                df = _cast_to_schema(name, self.spark.table(self.location[name]))
            else:
                raise ValueError(f"no table is named for source {name}")
            self._opened[name] = df
        return self._opened[name]

    def _read_files(self, name: str, folder: str) -> DataFrame:
        """Read Parquet, validating the last file's columns (the latest day if date-partitioned)."""
        if columns := SharedPath(self.spark, folder).parquet_columns():
            _require_columns(name, columns)
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(folder)

    def _day_folders(self, name: str) -> list[str]:
        if self._by_name or name in self._given or name not in TELEMETRY_FEEDS:
            return []
        folder = SharedPath(self.spark, self._path(name))
        partition_col = TELEMETRY_FEEDS[name].partition
        return [
            f"{folder}/{partition_col}={day}"
            for day in folder.partition_values(partition_col)
        ]

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"


def _require_columns(name: str, columns: Sequence[str]) -> None:
    actual_columns = {column.lower() for column in columns}
    missing = [column for column in SCHEMAS[name] if column not in actual_columns]
    if missing:
        raise MissingColumnError(f"source {name} lacks column {', '.join(missing)}")


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast columns to their declared types, converting timezone-aware timestamps to UTC."""
    _require_columns(name, df.columns)
    dtypes = {column.lower(): data_type for column, data_type in df.dtypes}
    casts = {
        column: (from_instant if dtypes[column] == "timestamp" else col)(column).cast(
            data_type
        )
        for column, data_type in SCHEMAS[name].items()
        if dtypes[column] != data_type
    }
    return df.withColumns(casts) if casts else df
