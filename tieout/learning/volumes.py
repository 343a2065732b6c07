"""Daily event volume forecasts per branch.

The forecast is the bank-wide median volume for the weekday, times a day-of-month factor (paydays and standing
orders), times the branch's share. Seasonality is estimated bank-wide because small branches have too few events,
and with medians so that a one-off bulk run does not skew the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    median,
    percentile_approx,
    sequence,
    trunc,
    try_divide,
    when,
)

from tieout.functions.dates import truncate_to_day, explode_date_range, midnight
from tieout.sources.scratch import write_scratch_table

# Pseudo-count added to both the actual and the median daily volume, shrinking factors from sparse data toward 1.
_PRIOR_EVENTS = 50
# Days above this multiple of their weekday median are unrepresentative and are excluded from branch shares.
_OUTLIER_THRESHOLD = 3


def compute_daily_volumes(downstream_entries: DataFrame) -> DataFrame:
    """Count distinct events per branch and day. Days without events are omitted."""
    day = truncate_to_day(col("posted_at")).alias("business_date")
    by_branch_day = downstream_entries.dropna(subset="branch_code").groupBy(
        "branch_code", day
    )
    return by_branch_day.agg(count_distinct("document_id").alias("actual_events"))


def _forecast_bank_volume(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the daily bank-wide volume, where observed, and its forecast from the start of history to ``end_date``."""
    day = col("business_date")
    # A day without events counts as zero, but an empty week is missing data (e.g. after an isolated old request).
    week_has_events = count("events").over(Window.partitionBy(trunc(day, "week"))) > 0
    is_observed = (day < truncate_to_day(midnight(start_date))) & week_has_events
    calendar = history.agg(F.min(day).alias("since")).select(
        explode(sequence("since", truncate_to_day(midnight(end_date)))).alias(
            "business_date"
        )
    )
    totals = history.groupBy(day).agg(F.sum("actual_events").alias("events"))
    weekday_window = Window.partitionBy(dayofweek(day))
    day_of_month_window = Window.partitionBy(dayofmonth(day))
    seasonal_factor = coalesce(
        percentile_approx("ratio", 0.5).over(day_of_month_window), lit(1.0)
    )
    return (
        calendar.join(totals, "business_date", "left")
        .withColumn("events", when(is_observed, coalesce("events", lit(0))))
        .withColumn("usual", median("events").over(weekday_window))
        .withColumn(
            "ratio", (col("events") + _PRIOR_EVENTS) / (col("usual") + _PRIOR_EVENTS)
        )
        .withColumn("bank_forecast", col("usual") * seasonal_factor)
    )


def forecast(volumes: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return actual and expected daily events for each branch with history, fitted on data before ``start_date``."""
    end_date = start_date + timedelta(days=days - 1)
    history = volumes.filter(
        col("business_date") < truncate_to_day(midnight(start_date))
    )
    is_inlier = col("ratio") <= _OUTLIER_THRESHOLD
    # An unpartitioned window is safe here because there is only one row per day.
    global_window = Window.partitionBy()
    daily_factors = write_scratch_table(
        _forecast_bank_volume(history, start_date, end_date).select(
            "business_date",
            is_inlier.alias("ordinary"),
            try_divide(
                coalesce("bank_forecast", avg("events").over(global_window)),
                F.sum(when(is_inlier, col("events"))).over(global_window),
            ).alias("per_past_event"),
        )
    )
    past_events = F.sum(when(col("ordinary"), col("actual_events"))).alias(
        "past_events"
    )
    branch_totals = (
        history.join(daily_factors, "business_date")
        .groupBy("branch_code")
        .agg(past_events)
    )
    return (
        branch_totals.withColumn(
            "business_date", explode_date_range(start_date, end_date)
        )
        .join(daily_factors, "business_date")
        .join(volumes, ["branch_code", "business_date"], "left")
        .select(
            "branch_code",
            "business_date",
            coalesce("actual_events", lit(0)).alias("actual_events"),
            coalesce(col("past_events") * col("per_past_event"), lit(0.0)).alias(
                "expected_events"
            ),
        )
    )
