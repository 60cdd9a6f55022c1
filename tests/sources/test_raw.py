"""Tests for date-partitioned sources, DataFrame overrides and named tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from netweft import jobs
from netweft.sources.raw import MissingColumnError, RawSources
from netweft.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, at, device


def test_partitioned_source_matches_unpartitioned_source(spark, odd_dir, tmp_path):
    name = "syslog_events"
    periods = [(at("2024-03-30 23:30"), at("00:30")), (at("23:00"),) * 2]
    unpartitioned = RawSources(spark, odd_dir)
    partitioned = RawSources(spark, str(tmp_path))
    events_df = unpartitioned[name].withColumn(
        "event_date", col("event_ts").cast("date")
    )
    events_df.write.partitionBy("event_date").parquet(str(tmp_path / f"{name}.parquet"))

    def build_queries(raw):
        return raw[name], raw.during(periods, name)[name], raw.latest_time(name)

    for expected_df, actual_df in zip(
        build_queries(unpartitioned), build_queries(partitioned)
    ):
        assert not expected_df.isEmpty()
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_dataframe_overrides_stored_source(spark, odd_dir):
    sites_df = RawSources(spark, odd_dir)["sites"]
    raw = RawSources(spark, "nowhere", sites=sites_df.withColumn("extra", lit(1)))
    assert raw["sites"].columns == list(SCHEMAS["sites"])
    with pytest.raises(MissingColumnError, match="tier"):
        raw.replacing(sites=sites_df.drop("tier")).verify("sites")
    with pytest.raises(ValueError, match="unknown sources: site"):
        raw.replacing(site=sites_df)


def test_job_reads_named_tables_with_timestamps_as_utc(spark, sources):
    devices_df = RawSources(spark, sources(devices=[device(1, "SW-1")]))["devices"]
    instant = lit("2024-03-31 02:30:00Z").cast("timestamp")
    devices_df.withColumn("last_modified_ts", instant).createOrReplaceTempView(
        "inventory"
    )
    staged_df = jobs.stage_device(spark, {"devices": "inventory"})
    assert staged_df.select("hostname", "last_modified_ts").collect() == [
        ("sw-1", at("02:30"))
    ]
    with pytest.raises(ValueError, match="no table is named for source sites"):
        jobs.stage_site(spark, {"devices": "inventory"})
