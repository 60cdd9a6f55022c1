"""Incremental ingestion of landed CSV files into the raw polls table and its rollup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from netweft.functions.times import HOUR, bucket_start
from netweft.plans.ingest.loads import POLL_FILES, CsvFeed, append_csv_folder
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import HOURLY_KEY, refresh_rollup
from netweft.settings import DEFAULTS, Settings
from netweft.sources import csv_files
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize, scratch_location, scratch_scope
from netweft.sources.tables import Table, Warehouse

RAW_POLLS = CsvFeed.of_source("interface_polls", POLL_FILES.prefix)
# Default timestamps for the three loads.
LOAD_TIMES = tuple(datetime(2024, 4, 4, hour) for hour in range(3))


def load_new_polls(
    warehouse: Warehouse,
    landing_dir: str,
    loaded_at: datetime,
    settings: Settings = DEFAULTS,
) -> Table:
    """Append unprocessed files to the warehouse's raw polls table and refresh the rollup."""
    append_csv_folder(warehouse, landing_dir, RAW_POLLS, loaded_at)
    return refresh_rollup(
        warehouse, Staged.open(warehouse.spark, str(warehouse.folder)), settings
    )


def raw_poll_append(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append pending poll files to a copy of the polls, and reconcile each hour with the rollup.

    Half of the files land before the first load and the rest before the second, so later loads find
    nothing new. Where `raw_polls` exceeds `poll_count`, the rollup missed late-arriving polls.
    """
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    null_file_name = lit(None).cast("string").alias("file_name")
    polls = warehouse.table(RAW_POLLS.table).create_if_missing(
        lambda: raw["interface_polls"].select(
            *RAW_POLLS.columns, null_file_name, "received_ts"
        )
    )
    rollup = refresh_rollup(
        warehouse, Staged.open(spark, str(warehouse.folder)), settings
    )
    with scratch_scope(spark):
        landing_dir = scratch_location(spark)
        is_poll_file = col("file_name").startswith(RAW_POLLS.prefix)
        batches = _split_files_in_half(raw["csv_lines"].where(is_poll_file))
        for loaded_at in load_times:
            if batches:
                csv_files.write_files(batches.pop(0), landing_dir)
            load_new_polls(warehouse, landing_dir, loaded_at, settings)

    rollup_cols = ("poll_count", "peak_utilization_pct_out", "total_errors")
    return (
        polls.read()
        .groupBy("interface_id", bucket_start("metric_ts", HOUR).alias("metric_hour"))
        .agg(
            count("*").alias("raw_polls"),
            F.min("received_ts").alias("first_received_ts"),
            F.max("received_ts").alias("last_received_ts"),
        )
        .join(rollup.read().select(*HOURLY_KEY, *rollup_cols), list(HOURLY_KEY), "left")
    )


def _split_files_in_half(lines: DataFrame) -> list[DataFrame]:
    """Split `lines` into two batches: the first half of files by name (rounded up) and the rest."""
    file_names = materialize(lines.select("file_name").distinct())
    first_half = materialize(
        file_names.orderBy("file_name").limit((file_names.count() + 1) // 2)
    )
    return [
        lines.join(first_half, "file_name", how) for how in ("left_semi", "left_anti")
    ]
