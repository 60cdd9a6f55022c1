"""Syslog volume by source, estimated with sketches to avoid shuffling the events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize

# 2^14 registers give a standard error of about 0.8% on distinct counts.
_DISTINCT_SKETCH_BITS = 14
# A sketch tracking m items has a count error of at most 3.5 / m of its input rows, and may omit
# items with a frequency of up to twice that.
_FREQUENT_SKETCH_ERROR = 7
_SKETCH_SHARDS = 512
_DAYS_PER_WEEK = 7


def approx_distinct_alerting_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct counts of devices that logged critical events.

    The 7-day count is computed from the union of daily sketches, so events are scanned only once.
    """
    syslog = Staged.open(spark, source_dir).syslog
    daily_sketches = (
        syslog.where("is_critical_event")
        .dropna(subset=["device_id", "event_ts"])
        .groupBy(col("event_ts").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("device_id"), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(_DAYS_PER_WEEK))))
        )
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("critical_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_7d"),
        )
        .where(col("critical_rows").isNotNull())
    )


def approx_noisy_syslog_sources(
    spark: SparkSession, source_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: (device, mnemonic) pairs that make up at least `min_share` of all rows.

    There are no false negatives. The count error is at most `min_share / 4` of all rows, so pairs
    with a share as low as `min_share / 2` may also be returned.
    """
    max_error = min_share / 4
    max_items_tracked = lit(math.ceil(_FREQUENT_SKETCH_ERROR / max_error))
    key_cols = ["device_id", "mnemonic"]
    frequent_items = call_function(
        "approx_top_k", to_json(array(*key_cols)), max_items_tracked, max_items_tracked
    )
    # Merge the per-partition sketches in shards so that no single task receives all of them.
    shards = materialize(
        Staged.open(spark, source_dir)
        .syslog.dropna(subset=key_cols)
        .withColumn("shard", spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(frequent_items.alias("frequent"), count("*").alias("rows"))
    )
    decoded = from_json("item", "array<string>")
    return (
        shards.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_count"))
        .select(
            *(decoded[index].alias(name) for index, name in enumerate(key_cols)),
            "estimated_count",
            shards.agg(F.sum("rows")).scalar().alias("total_rows"),
        )
        .where(col("estimated_count") >= col("total_rows") * (min_share - max_error))
    )
