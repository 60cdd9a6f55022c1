"""Predict each monitored device's probability of a severe incident within the next hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    minute,
    try_divide,
    when,
    window,
)

from netweft.functions.numbers import finite_or_null
from netweft.functions.times import HOUR, bucket_start, timestamp
from netweft.operators.measures import (
    combine_aggregates,
    max_measure,
    partial_aggregates,
    count_measure,
    total,
)
from netweft.plans.correlation.model import get_severe_incidents
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import poll_discards, poll_errors, poll_failed
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize

DEFAULT_TEST_FROM = datetime(2024, 3, 31, 12)
DEFAULT_LIVE_FROM = datetime(2024, 4, 1, 12)

_DEVICE_HOUR = ["device_id", "score_hour"]
# Signals worsen just before an incident, so the end of each hour is also aggregated separately.
_LATE_FROM_MINUTE = 45
_BASELINE_HOURS = 24


def build_hourly_signals(staged: Staged) -> DataFrame:
    """Aggregate telemetry and syslog per monitored device for the hour before `score_hour`.

    Hours in which a device was not polled are omitted.
    """
    load = finite_or_null("utilization_pct_out")
    late_load = when(minute("metric_ts") >= _LATE_FROM_MINUTE, load)
    poll_measures = {
        "polls": count_measure(),
        "failures": count_measure(poll_failed()),
        "errors": total(poll_errors()),
        "discards": total(poll_discards()),
        "load_sum": total(load),
        "load_readings": count_measure(load.isNotNull()),
        "late_load_sum": total(late_load),
        "late_load_readings": count_measure(late_load.isNotNull()),
        "peak_load": max_measure(load),
        "peak_latency": max_measure(finite_or_null("latency_ms_p95")),
        "peak_loss": max_measure(finite_or_null("packet_loss_pct")),
    }
    telemetry = (
        staged.polls.groupBy("interface_id", _hour_window_end("metric_ts"))
        .agg(*partial_aggregates(poll_measures))
        .join(staged.monitored_interfaces, "interface_id")
        .groupBy(*_DEVICE_HOUR)
        .agg(*combine_aggregates(poll_measures))
        .join(staged.devices, "device_id", "left_semi")
    )
    syslog_counts = staged.syslog.groupBy(
        "device_id", _hour_window_end("event_ts")
    ).agg(
        count("*").alias("events"),
        count_if("is_critical_event").alias("critical_events"),
        count_if(minute("event_ts") >= _LATE_FROM_MINUTE).alias("late_events"),
    )
    return telemetry.join(syslog_counts, _DEVICE_HOUR, "left")


def build_risk_features(signals: DataFrame) -> DataFrame:
    """Build `inputs`, an array of finite features that uses only past data to avoid leakage.

    Load is compared with each device's rolling baseline, since normal load varies by device.
    """
    baseline_window = (
        Window.partitionBy("device_id")
        .orderBy("score_hour")
        .rowsBetween(-_BASELINE_HOURS, -1)
    )

    def log_scale(value: Column | str) -> Column:
        return log1p(greatest(value, lit(0)))

    def log_ratio(current: Column, baseline: Column) -> Column:
        return when(
            current.isNotNull() & baseline.isNotNull(),
            log_scale(current) - log_scale(baseline),
        )

    load = try_divide("load_sum", "load_readings")
    late_load = try_divide("late_load_sum", "late_load_readings")
    peak_load = col("peak_load")
    latency = col("peak_latency")
    features = [
        log_scale(load),
        log_ratio(load, avg(load).over(baseline_window)),
        log_ratio(late_load, load),
        log_ratio(peak_load, avg(peak_load).over(baseline_window)),
        log_ratio(latency, avg(latency).over(baseline_window)),
        *(
            log_scale(col(name) / col("polls"))
            for name in ("failures", "errors", "discards")
        ),
        *(
            log_scale(name)
            for name in ("peak_loss", "events", "critical_events", "late_events")
        ),
    ]
    imputed_features = (coalesce(finite_or_null(value), lit(0.0)) for value in features)
    return signals.select(*_DEVICE_HOUR, array(*imputed_features).alias("inputs"))


def incident_risk_model(
    spark: SparkSession,
    source_dir: str,
    *,
    test_from: datetime = DEFAULT_TEST_FROM,
    live_from: datetime = DEFAULT_LIVE_FROM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score next-hour incident risk for every device-hour using logistic regression.

    Hours before `test_from` are the training set, and hours from there up to `live_from` are the
    test set. Later hours have no label yet.
    """
    staged = Staged.open(spark, source_dir)
    incident_counts = (
        get_severe_incidents(staged, settings)
        .groupBy("device_id", bucket_start("opened_ts", HOUR).alias("score_hour"))
        .agg(count("*").alias("incidents"))
    )
    split = (
        when(col("score_hour") < timestamp(test_from), "train")
        .when(col("score_hour") < timestamp(live_from), "test")
        .otherwise("live")
    )
    examples = materialize(
        build_risk_features(build_hourly_signals(staged))
        .join(incident_counts, _DEVICE_HOUR, "left")
        .withColumn("split", split)
        .withColumn("had_incident", when(split != "live", col("incidents").isNotNull()))
    )
    return _add_risk_score(examples).select(
        *_DEVICE_HOUR, "split", "had_incident", "risk"
    )


def _hour_window_end(ts: str) -> Column:
    return window(ts, "1 hour").getField("end").alias("score_hour")


def _add_risk_score(examples: DataFrame) -> DataFrame:
    examples = examples.withColumn("features", array_to_vector(col("inputs")))
    train = examples.where(col("split") == "train")
    n_examples, n_positive = train.agg(count("*"), count_if("had_incident")).first()
    if n_positive in (0, n_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return examples.withColumn("risk", lit((n_positive + 1) / (n_examples + 2)))
    labelled = train.withColumn("label", col("had_incident").cast("double"))
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled)
    return model.transform(examples).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )
