"""Plain date-partitioned Parquet tables with overwrite and upsert support.

Parquet has no MERGE, and overwriting multiple partitions is not atomic. A change to an existing
table is therefore written twice: first to a staging directory, then to the affected partitions. If
a run fails during the second write, the next run retries it from the complete staged copy, so no
rows are lost or duplicated. That copy then remains under `_staging`, marked as published, because a
run deletes only the directories it created. Each table is expected to have one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, when
from pyspark.sql.types import StructType

from netweft.functions.times import timestamp, truncate
from netweft.sources.files import NULL_PARTITION, SharedPath
from netweft.sources.scratch import ScratchFolder, scratch_location

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_STAGED_FILE = "staged.json"
_PUBLISHED_FILE = "published.json"
_GRAIN_SETTING = "spark.netweft.folderGrain.{table}"
_HOUR_FOLDER = "hour"
_REASON_COLUMN = "reason"
# Maps each partition grain to the grain used to cluster rows on write.
_CLUSTER_GRAINS = {"hour": "hour", "day": "hour", "month": "day"}


@dataclass(frozen=True)
class TableSpec:
    """A table's merge keys and storage layout.

    Attributes:
        name: The table's directory name in the warehouse.
        keys: The merge key columns.
        cluster_by: The timestamp or date column used to cluster rows into files and sort them.
        partition_by: The date partition column, derived by truncating `cluster_by` to `grain`.
        grain: The partition granularity, and so the smallest unit a merge rewrites: month, day,
            or hour (nested under the day partition).
        rows_move: Whether a merge can change the `cluster_by` value of an existing key.
    """

    name: str
    keys: tuple[str, ...] = ()
    cluster_by: str | None = None
    partition_by: str | None = None
    grain: str = "day"
    rows_move: bool = False

    def with_grain(self, grain: str) -> TableSpec:
        """Return the spec with the given partition grain. Only monthly tables accept "month"."""
        if grain not in ("hour", "day", self.grain):
            raise ValueError(f"{self.name} cannot be kept in folders of one {grain}")
        if grain == self.grain or self.partition_by is None:
            return self
        return replace(
            self, grain=grain, partition_by=self.partition_by.replace("_month", "_day")
        )

    def folder_values(self) -> dict[str, Column]:
        """Return the partition expressions by column name, outermost first."""
        start = truncate(self.cluster_by, self.grain)
        hour_partition = {_HOUR_FOLDER: hour(start)} if self.grain == "hour" else {}
        return {self.partition_by: start.cast("date"), **hour_partition}


class _ReasonPartitionedSpec(TableSpec):
    """A layout partitioned by `reason`.

    Only rows with a null `reason` are also partitioned by time, to avoid many small files.
    """

    def folder_values(self) -> dict[str, Column]:
        reason, exprs = col(_REASON_COLUMN), super().folder_values()
        return {
            _REASON_COLUMN: reason,
            **{name: when(reason.isNull(), exprs[name]) for name in exprs},
        }


class Table:
    """A warehouse table, stored as a directory that any Parquet reader can open.

    A partition is identified by its path after the first equals sign, e.g. `2024-03-31/hour=9`.
    """

    def __init__(self, warehouse: SharedPath, spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.spec = spec
        self.folder = warehouse / spec.name
        self._staging = warehouse / f"_staging/{spec.name}"
        self._appends = warehouse / f"_appends/{spec.name}"
        self._own_change: ScratchFolder | None = None

    def exists(self) -> bool:
        return (self.folder / _SCHEMA_FILE).exists()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only those are listed and read."""
        schema, layout = self._description()
        columns = schema.fieldNames()
        folders = [self.folder]
        if layout.partition_by is not None and layout.partition_by not in columns:
            schema.add(layout.partition_by, "date")
        if partitions is not None:
            paths = (
                self.folder / f"{layout.partition_by}={name}"
                for name in sorted(partitions)
            )
            folders = [folder for folder in paths if folder.exists()]
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(*map(str, folders)).select(*columns)

    def read_since(self, start: datetime) -> DataFrame:
        """Read the rows whose `cluster_by` value is at or after `start`."""
        layout = self._description()[1]
        start_date = (
            start.date().replace(day=1) if layout.grain == "month" else start.date()
        )
        partition_dates = self.folder.partition_values(layout.partition_by)
        df = self.read(day for day in partition_dates if day >= str(start_date))
        return df.where(col(layout.cluster_by) >= timestamp(start))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` belong to.

        Only one value per partition is collected, so the date range bounds the result size.
        """
        exprs = self._description()[1].folder_values().values()
        columns = (coalesce(expr.cast("string"), lit(NULL_PARTITION)) for expr in exprs)
        return {
            f"/{_HOUR_FOLDER}=".join(row)
            for row in rows.select(*columns).distinct().collect()
        }

    def high_water_mark(self, column: str) -> datetime | None:
        """Return the latest timestamp in `column`, or None if there is none.

        Only the latest non-empty day or month is read, so partition order must follow `column`.
        """
        self.publish()
        if not self.exists():
            return None
        for name in reversed(
            self.folder.partition_values(self._description()[1].partition_by)
        ):
            if max_ts := self.read([name]).agg(F.max(column)).first()[0]:
                return max_ts
        return None

    def create_if_missing(self, build_initial_df: Callable[[], DataFrame]) -> Table:
        """Create the table from `build_initial_df()` if it does not exist."""
        self.publish()
        if not self.exists():
            self._write_whole(build_initial_df())
        return self

    def replace(self, rows: DataFrame) -> Table:
        """Overwrite the table with `rows`, keeping existing data until `rows` is computed."""
        self.publish()
        if self.exists():
            self._begin_change(rows)
            self._seal_change(rows.schema, ["new"], emptied=None)
            self.publish()
        else:
            self._write_whole(rows)
        return self

    def replace_setting_aside(self, rows: DataFrame, quarantine: Table) -> Table:
        """Overwrite `quarantine` with rows that have a `reason`, and this table with the rest.

        `rows` is computed once and staged, partitioned by `reason`. The files of valid rows are
        then moved into the table, and existing data is kept until that point. If a run fails
        during the move, the table is incomplete until it is overwritten again.
        """
        if self.spec.partition_by in rows.columns:
            raise ValueError(
                f"{self.spec.partition_by} names folders and cannot be set aside"
            )
        staging = ScratchFolder(self._appends)
        grain = self.spark.conf.get(
            _GRAIN_SETTING.format(table=self.spec.name), self.spec.grain
        )
        try:
            if self.spec.partition_by is None:
                rows.write.parquet(str(staging), partitionBy=_REASON_COLUMN)
            else:
                layout = _ReasonPartitionedSpec(**asdict(self.spec.with_grain(grain)))
                _overwrite(rows, staging, layout, "static")
            self.replace(rows.drop(_REASON_COLUMN).limit(0))
            (staging / f"{_REASON_COLUMN}={NULL_PARTITION}").move_data_files(
                self.folder
            )
            rejected_paths = (
                f"{staging}/{_REASON_COLUMN}={name}"
                for name in staging.partition_values(_REASON_COLUMN)
            )
            reader = self.spark.read.schema(rows.schema).option(
                "basePath", str(staging)
            )
            quarantine.replace(reader.parquet(*rejected_paths).select(*rows.columns))
        finally:
            staging.remove()
        return self

    def merge(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> Table:
        """Upsert `rows` into the table on its merge keys.

        Keys must be unique in `rows`. Only keys present in `withdrawn` and absent from `rows` are
        deleted. Partitions that contain none of the affected keys are not rewritten.
        """
        self.stage_merge(rows, withdrawn)
        self.publish()
        return self

    def stage_merge(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Stage a merge that becomes visible on `publish`. A new table is written immediately."""
        self.publish()
        if not self.exists():
            self._write_whole(rows)
            return
        schema = self._schema_shared_with(rows)
        keys = list(self.spec.keys)
        updates_df = self._begin_change(rows)
        changed_keys = updates_df.select(keys)
        if withdrawn is not None:
            changed_keys = changed_keys.union(withdrawn.select(keys))
        if self.spec.partition_by is None:
            self._stage("kept", self.read().join(changed_keys, keys, "left_anti"))
            self._seal_change(schema, ["new", "kept"], emptied=None)
            return

        upsert_partitions = self.partitions_of(updates_df)
        delete_partitions = set()
        if self.spec.rows_move or withdrawn is not None:
            delete_partitions = (
                self.partitions_of(self.read().join(changed_keys, keys, "left_semi"))
                - upsert_partitions
            )
        if upsert_partitions or delete_partitions:
            log.info(
                "%s: merging into %d partitions",
                self.folder,
                len(upsert_partitions | delete_partitions),
            )
            existing_df = self.read(upsert_partitions | delete_partitions)
            unchanged_df = self._stage(
                "kept", existing_df.join(changed_keys, keys, "left_anti")
            )
            emptied = (
                delete_partitions - self.partitions_of(unchanged_df)
                if delete_partitions
                else delete_partitions
            )
            self._seal_change(schema, ["new", "kept"], emptied)

    def append_once(self, rows: DataFrame, idempotency_key: str) -> Table:
        """Append `rows` as new files. Reusing an `idempotency_key` only completes the earlier call.

        Files are staged and then moved into the table, so the data is written only once.
        """
        self.create_if_missing(lambda: rows.limit(0))._schema_shared_with(rows)
        staging = self._appends / idempotency_key
        if self.has_appended(idempotency_key):
            return self
        if not (staging / _STAGED_FILE).exists():
            _overwrite(rows, staging, self._description()[1], "static")
            (staging / _STAGED_FILE).create_text("{}")
        staging.move_data_files(self.folder)
        (staging / _STAGED_FILE).rename(staging / _PUBLISHED_FILE)
        return self

    def has_appended(self, idempotency_key: str) -> bool:
        return (self._appends / f"{idempotency_key}/{_PUBLISHED_FILE}").exists()

    def publish(self) -> None:
        """Commit any staged change, whether from this run or an interrupted one."""
        for name in self._staging.child_names():
            marker = self._staging / f"{name}/{_STAGED_FILE}"
            if not marker.exists():
                continue
            if self._own_change is None:
                log.warning(
                    "%s: finishing a change that a stopped run left", self.folder
                )
            manifest = json.loads(marker.read_text())
            reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
            df = reader.parquet(
                *(f"{self._staging}/{name}/{part}" for part in manifest["parts"])
            )
            if manifest["emptied"] is None:
                self._write_whole(df)
            else:
                self._write_partitions(df, manifest["emptied"])
            marker.rename(self._staging / f"{name}/{_PUBLISHED_FILE}")
        if self._own_change is not None:
            self._own_change.remove()
            self._own_change = None

    def _description(self) -> tuple[StructType, TableSpec]:
        """Return the schema and layout recorded by the table's last full write."""
        if not self.exists():
            raise FileNotFoundError(
                f"table {self.spec.name} has not been built in {self.folder}"
            )
        metadata = json.loads((self.folder / _SCHEMA_FILE).read_text())
        # Tables with no recorded grain predate hourly partitioning.
        grain = metadata.get("grain", self.spec.grain.replace("hour", "day"))
        return StructType.fromJson(metadata), self.spec.with_grain(grain)

    def _schema_shared_with(self, rows: DataFrame) -> StructType:
        schema = self._description()[0]
        if rows.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"the columns of {self.spec.name} have changed; rebuild it in full"
            )
        return schema

    def _begin_change(self, rows: DataFrame) -> DataFrame:
        self._own_change = ScratchFolder(self._staging)
        return self._stage("new", rows)

    def _stage(self, part: str, rows: DataFrame) -> DataFrame:
        location = f"{self._own_change}/{part}"
        try:
            rows.write.parquet(location)
        except Exception:
            self._own_change.remove()
            raise
        return self.spark.read.schema(rows.schema).parquet(location)

    def _seal_change(
        self, schema: StructType, parts: list[str], emptied: set[str] | None
    ) -> None:
        """Write the manifest that marks staging complete. `emptied=None` means a full overwrite."""
        emptied_partitions = None if emptied is None else sorted(emptied)
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "emptied": emptied_partitions,
        }
        (self._own_change / _STAGED_FILE).create_text(json.dumps(manifest))

    def _write_whole(self, rows: DataFrame) -> None:
        # The staging directory marks this location as a table, even if its first write failed.
        if not (self._staging.exists() or self.exists()) and self.folder.child_names():
            raise FileExistsError(
                f"{self.folder} holds other files and will not be overwritten"
            )
        grain = self.spark.conf.get(
            _GRAIN_SETTING.format(table=self.spec.name), self.spec.grain
        )
        self._staging.make_folder()
        _overwrite(rows, self.folder, self.spec.with_grain(grain), "static")
        metadata = {**rows.schema.jsonValue(), "grain": grain}
        (self.folder / _SCHEMA_FILE).create_text(json.dumps(metadata))

    def _write_partitions(self, rows: DataFrame, emptied: list[str]) -> None:
        layout = self._description()[1]
        _overwrite(rows, self.folder, layout, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for name in emptied:
            empty_writer = (
                rows.drop(layout.partition_by).limit(0).write.mode("overwrite")
            )
            empty_writer.parquet(f"{self.folder}/{layout.partition_by}={name}")


class Warehouse:
    """A directory of tables. Uses this process's scratch storage if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, location or scratch_location(spark))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.folder, spec)


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as the temporary view `name` and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _overwrite(
    rows: DataFrame, folder: SharedPath, layout: TableSpec, mode: str
) -> None:
    if layout.partition_by is None:
        writer = rows.write
    else:
        partition_cols = layout.folder_values()
        # Rebalancing splits skewed periods across tasks and coalesces small ones.
        writer = (
            rows.withColumn(
                "_cluster", truncate(layout.cluster_by, _CLUSTER_GRAINS[layout.grain])
            )
            .hint("rebalance", "_cluster")
            .drop("_cluster")
            .withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, layout.cluster_by, *layout.keys)
            .write.partitionBy(*partition_cols)
        )
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(str(folder))
