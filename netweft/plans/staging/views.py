"""Jobs that each publish a staging model as a view of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweft.plans.staging.models import Staged
from netweft.sources.tables import publish_view


def publish_staging_view(staged: Staged, name: str) -> DataFrame:
    """Publish a staging model as a SQL view of the same name."""
    return publish_view(staged.model(name), name)


def stage_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish sites, with tier and time zone prefixed to distinguish them from device columns."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_site")


def stage_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish devices, with hostname and FQDN normalized for ticket matching."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_device")


def stage_interface(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish interfaces, with blank descriptions converted to null."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_interface")


def stage_interface_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish interface polls, with a date column and a success flag."""
    return publish_staging_view(
        Staged.open(spark, source_dir), "stage_interface_metric"
    )


def stage_device_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish device health readings, with a date column."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_device_health")


def stage_syslog_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish syslog events, with critical events flagged."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_syslog_event")


def stage_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish incidents, with time to resolve, an open flag and a normalized configuration item."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_incident")


def stage_change_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish change requests, with an effective window that prefers actual to planned times."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_change_request")


def stage_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish engineering issues unchanged."""
    return publish_staging_view(Staged.open(spark, source_dir), "stage_issue")
