"""Load landed CSV files into tables and quarantine rejected lines with a rejection reason."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    lower,
    sort_array,
    split,
    when,
)

from netweft.functions.times import timestamp, utc_now
from netweft.operators.joins import union_by_name
from netweft.sources import csv_files
from netweft.sources.raw import RawSources, source_table_spec
from netweft.sources.schemas import INCIDENT, POLL, REQUIRED_COLUMNS, SCHEMAS, Columns
from netweft.sources.scratch import materialize, scratch_location, scratch_scope
from netweft.sources.tables import Table, TableSpec, Warehouse

MISSING_VALUE = "missing_value"


@dataclass(frozen=True)
class CsvFeed:
    """Ingestion configuration for one type of CSV file.

    Attributes:
        prefix: The file name prefix that identifies the feed.
        columns: The expected record schema.
        table: The target table.
        stamps_arrival: Whether to add the load time as `received_ts`.
        required: Non-nullable columns. Lines with a null in any of them are quarantined.
    """

    prefix: str
    columns: Columns
    table: TableSpec
    stamps_arrival: bool = False
    required: tuple[str, ...] = ()

    @classmethod
    def of_source(cls, name: str, prefix: str = "") -> CsvFeed:
        """Create a feed that populates a raw source when loaded into the source directory."""
        columns = dict(SCHEMAS[name])
        has_received_ts = columns.pop("received_ts", None) is not None
        return cls(
            prefix,
            columns,
            source_table_spec(name),
            has_received_ts,
            REQUIRED_COLUMNS.get(name, ()),
        )

    @property
    def quarantine(self) -> TableSpec:
        return TableSpec(self.table.name.removesuffix(".parquet") + "_quarantine")

    @property
    def ledger(self) -> TableSpec:
        """The table that tracks which load claimed each file."""
        name = self.table.name.removesuffix(".parquet") + "_files"
        return TableSpec(
            name, ("file_name",), cluster_by="loaded_ts", partition_by="loaded_date"
        )


POLL_FILES = CsvFeed(
    "polls_",
    POLL,
    TableSpec("loaded_polls", cluster_by="metric_ts", partition_by="metric_date"),
)
INCIDENT_FILES = CsvFeed(
    "incidents_",
    INCIDENT,
    TableSpec(
        "loaded_incidents",
        cluster_by="opened_ts",
        partition_by="opened_month",
        grain="month",
    ),
)


def load_csv_folder(warehouse: Warehouse, folder: str, feed: CsvFeed) -> Table:
    """Overwrite a feed's table with its valid records and its quarantine with rejected lines."""
    with scratch_scope(warehouse.spark):
        lines = csv_files.read_lines(warehouse.spark, folder, feed.prefix)
        now = utc_now()
        records, rejected = _split_valid_and_rejected(lines, feed, now)
        warehouse.table(feed.quarantine).replace(rejected)
        table = warehouse.table(feed.table).replace(records)
        warehouse.table(feed.ledger).replace(_build_file_claims(lines, 0, None, now))
        return table


def append_csv_folder(
    warehouse: Warehouse, folder: str, feed: CsvFeed, loaded_at: datetime | None = None
) -> Table:
    """Incrementally append records from new files, leaving existing rows unchanged.

    Files are identified by name and must be complete when they land. A load claims its files in
    the feed's ledger before appending them, so the next run can resume an interrupted load.
    """
    spark = warehouse.spark
    token = uuid.uuid4().hex
    now = loaded_at or utc_now()
    table = warehouse.table(feed.table)
    ledger = warehouse.table(feed.ledger)
    landed_files = csv_files.list_file_names(spark, folder, feed.prefix)
    ledger.create_if_missing(
        lambda: _build_file_claims(landed_files.limit(0), 0, token, now)
    )

    def load_claimed_files(token: str, claimed_at: datetime) -> None:
        # Safe to collect: Spark already holds these file names when it lists the folder.
        file_names = [
            row.file_name
            for row in ledger.read().where(col("token") == token).collect()
        ]
        lines = csv_files.read_lines(spark, folder, only=file_names)
        records, rejected = _split_valid_and_rejected(lines, feed, claimed_at)
        warehouse.table(feed.quarantine).append_once(rejected, token)
        table.append_once(records, token)

    with scratch_scope(spark):
        last_load = ledger.read().orderBy(desc("load_no")).first()
        if last_load and last_load.token and not table.has_appended(last_load.token):
            load_claimed_files(last_load.token, last_load.loaded_ts)
        new_files = landed_files.join(ledger.read(), "file_name", "left_anti")
        claims = materialize(
            _build_file_claims(
                new_files, last_load.load_no + 1 if last_load else 1, token, now
            )
        )
        if not (claims.isEmpty() and table.exists()):
            ledger.merge(claims)
            load_claimed_files(token, now)
    return table


def csv_ingest_polls(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the poll files from the `csv_lines` source and load them into a typed table."""
    return _write_and_load_csv(RawSources(spark, source_dir), warehouse_dir, POLL_FILES)


def csv_ingest_incidents(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the ticket archive from the `csv_lines` source and load it into a typed table."""
    return _write_and_load_csv(
        RawSources(spark, source_dir), warehouse_dir, INCIDENT_FILES
    )


def csv_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report header mismatches and the loaded and rejected line counts for each file."""
    raw = RawSources(spark, source_dir)
    reports = (
        _report(_get_feed_lines(raw, feed), feed)
        for feed in (POLL_FILES, INCIDENT_FILES)
    )
    return union_by_name(reports)


def _split_valid_and_rejected(
    lines: DataFrame, feed: CsvFeed, loaded_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid records and rejected lines, with the reason in `rejection`."""
    null_checks = (
        when(col("record")[name].isNull(), MISSING_VALUE) for name in feed.required
    )
    rejection_reason = when(
        csv_files.header_matches("header", feed.columns),
        coalesce("fault", *null_checks),
    ).otherwise(csv_files.BAD_HEADER)
    is_valid = col("rejection").isNull()
    parsed = materialize(
        csv_files.parse_lines(lines, feed.columns)
        .withColumn("rejection", rejection_reason)
        .select(
            "file_name",
            when(is_valid, col("record")).alias("record"),
            when(~is_valid, col("line_text")).alias("line_text"),
            "rejection",
        )
    )
    records = parsed.where(is_valid).select("record.*", "file_name")
    if feed.stamps_arrival:
        records = records.withColumn("received_ts", timestamp(loaded_at))
    return records, parsed.where(~is_valid).drop("record")


def _build_file_claims(
    df: DataFrame, load_no: int, token: str | None, loaded_at: datetime
) -> DataFrame:
    load_metadata = {"load_no": lit(load_no), "token": lit(token).cast("string")}
    file_names = df.select("file_name").distinct()
    return file_names.withColumns({**load_metadata, "loaded_ts": timestamp(loaded_at)})


def _get_feed_lines(raw: RawSources, feed: CsvFeed) -> DataFrame:
    return raw["csv_lines"].where(col("file_name").startswith(feed.prefix))


def _write_and_load_csv(
    raw: RawSources, warehouse_dir: str | None, feed: CsvFeed
) -> DataFrame:
    warehouse = Warehouse(raw.spark, warehouse_dir)
    with scratch_scope(raw.spark):
        folder = scratch_location(raw.spark)
        csv_files.write_files(_get_feed_lines(raw, feed), folder)
        return load_csv_folder(warehouse, folder, feed).read()


def _report(lines: DataFrame, feed: CsvFeed) -> DataFrame:
    is_data = (col("line_no") > 1) & (col("line_text") != "")
    file_stats = (
        csv_files.parse_lines(lines, feed.columns)
        .groupBy("file_name")
        .agg(
            F.max(when(col("line_no") == 1, col("line_text"))).alias("header"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & col("fault").isNull()).alias("valid_lines"),
        )
    )

    def format_column_diff(names: Column, exclude: Column) -> Column:
        return array_join(sort_array(array_except(names, exclude)), ",")

    expected = lit(list(feed.columns))
    actual = coalesce(split(lower("header"), ","), array())
    header_ok = csv_files.header_matches("header", feed.columns)
    loaded_count = when(header_ok, col("valid_lines")).otherwise(0)
    return file_stats.select(
        "file_name",
        header_ok.alias("header_ok"),
        format_column_diff(expected, exclude=actual).alias("missing_columns"),
        format_column_diff(actual, exclude=expected).alias("unexpected_columns"),
        "data_lines",
        loaded_count.alias("loaded_lines"),
        (col("data_lines") - loaded_count).alias("rejected_lines"),
    )
