"""Request-to-ledger lag metrics and outage detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    row_number,
    when,
)

from tieout.functions.dates import (
    to_micros,
    truncate_to_day,
    epoch_micros,
    floor_div,
    micros_between,
    truncate_to_slot,
)
from tieout.plans.comparison import aggregate_key_timelines
from tieout.plans.entries import filter_usable_keys
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY, MATCHED

_SECONDS_PER_DAY = 86_400


def compute_lag_quantiles(entries: DataFrame) -> DataFrame:
    """Compute exact quantiles per request date of the lag, in whole seconds, from a key's first request to first booking.

    Quantiles are derived from a histogram, so each window partition has one row per distinct lag rather than per key.
    """
    requested_at = col("first_requested_at")
    booked_at = col("first_booked_at")
    lag_seconds = floor_div(
        micros_between(requested_at, booked_at), to_micros(timedelta(seconds=1))
    )
    histogram = (
        aggregate_key_timelines(filter_usable_keys(entries))
        .filter(col("status") == MATCHED)
        .groupBy(
            truncate_to_day(requested_at).alias("request_date"),
            lag_seconds.alias("lag"),
        )
        .agg(count("*").alias("keys"))
    )
    day_window = Window.partitionBy("request_date")
    cumulative_histogram = histogram.withColumns(
        {
            "keys_so_far": F.sum("keys").over(day_window.orderBy("lag")),
            "keys_of_day": F.sum("keys").over(day_window),
        }
    )
    lag = col("lag")

    def count_keys_if(condition: Column) -> Column:
        return F.sum(when(condition, col("keys")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("keys_so_far") * 100 >= col("keys_of_day") * percent, lag)
        )

    return cumulative_histogram.groupBy("request_date").agg(
        F.sum("keys").alias("matched_keys"),
        count_keys_if(lag < 0).alias("booked_first"),
        count_keys_if(lag > _SECONDS_PER_DAY).alias("over_one_day"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max(lag).alias("max_seconds"),
    )


def detect_outages(entries: DataFrame, slot_minutes: int) -> DataFrame:
    """Find runs of consecutive time slots in which more than half of the requested keys are missing from the ledger."""
    slot_duration = timedelta(minutes=slot_minutes)
    slot_counts = (
        aggregate_key_timelines(filter_usable_keys(entries))
        .filter(col("status") != GL_ONLY)
        .groupBy(
            truncate_to_slot(col("first_requested_at"), slot_minutes).alias("start")
        )
        .agg(
            count("*").alias("keys"),
            count_if(col("status") == DOWNSTREAM_ONLY).alias("lost"),
        )
    )
    # Gaps and islands: start - rank * slot_duration is constant across consecutive slots.
    # The unpartitioned window processes only one row per failing slot.
    rank = row_number().over(Window.orderBy("start")).cast("long")
    island_id = epoch_micros(col("start")) - rank * to_micros(slot_duration)
    islands = (
        slot_counts.filter(col("lost") * 2 > col("keys"))
        .withColumn("run", island_id)
        .groupBy("run")
    )
    return islands.agg(
        F.min("start").alias("window_start"),
        (F.max("start") + make_dt_interval(mins=lit(slot_minutes))).alias("window_end"),
        F.sum("keys").alias("request_keys"),
        F.sum("lost").alias("lost_keys"),
    ).drop("run")
