"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, never keys.

Sketches are built per day and then merged, so that no single task has to merge one from every input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tieout.functions.dates import truncate_to_day, micros_between, truncate_to_month
from tieout.plans.entries import is_ledger_entry, filter_usable_keys
from tieout.sources.schemas import BYTES, DAY, TEXT, schema_of

MONTHLY_SKETCH_SCHEMA = schema_of(side=TEXT, month_start=DAY, sketch=BYTES)
RESPONSE_QUANTILES = {
    "p50_microseconds": 0.5,
    "p95_microseconds": 0.95,
    "p99_microseconds": 0.99,
}

# A theta sketch retains the 2^14 smallest key hashes: 128 KiB, 0.8% standard error, independent of row order.
_LG_NOMINAL_ENTRIES = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Frequent-items sketch counters per key that could reach the threshold. Keeps overcounting below 1/3 of the threshold.
_COUNTERS_PER_CANDIDATE = 12


def _build_daily_key_sketches(entries: DataFrame) -> DataFrame:
    daily_groups = filter_usable_keys(entries).groupBy(
        "side", truncate_to_day(col("posted_at")).alias("business_date")
    )
    return daily_groups.agg(
        F.sum("row_count").alias("rows"),
        theta_sketch_agg("reference_no", _LG_NOMINAL_ENTRIES).alias("sketch"),
    )


def _merge_sketches() -> Column:
    return theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)


def estimate_distinct_keys(entries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct usable keys per side and day. Each side's overall total has a null date."""
    grouped = _build_daily_key_sketches(entries).groupingSets(
        [["side", "business_date"], ["side"]], "side", "business_date"
    )
    return grouped.agg(
        F.sum("rows").alias("row_count"),
        theta_sketch_estimate(_merge_sketches()).alias("approx_keys"),
    )


def build_monthly_sketches(entries: DataFrame) -> DataFrame:
    """Build one sketch of the usable keys per side and month. Each system can build its own independently."""
    monthly_groups = _build_daily_key_sketches(entries).groupBy(
        "side", truncate_to_month(col("business_date")).alias("month_start")
    )
    return monthly_groups.agg(_merge_sketches().alias("sketch"))


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate monthly per-side and shared key counts using only the output of ``build_monthly_sketches``."""
    sketches_by_month = sketches.groupBy("month_start").agg(
        F.max(when(is_ledger_entry(), col("sketch"))).alias("gl"),
        F.max(when(~is_ledger_entry(), col("sketch"))).alias("downstream"),
    )
    gl_keys, downstream_keys, shared_keys = (
        coalesce(theta_sketch_estimate(sketch), lit(0))
        for sketch in ("gl", "downstream", theta_intersection("gl", "downstream"))
    )
    return sketches_by_month.select(
        "month_start",
        gl_keys.alias("gl_keys"),
        downstream_keys.alias("downstream_keys"),
        least(shared_keys, gl_keys, downstream_keys).alias("shared_keys"),
    )


def find_frequent_keys(line_entries: DataFrame, min_share: float) -> DataFrame:
    """Find keys, including null and empty ones, estimated to account for at least ``min_share`` of their side's rows."""
    max_candidates = int(1 / min_share) + 1
    num_counters = lit(max_candidates * _COUNTERS_PER_CANDIDATE)
    daily_sketches = line_entries.groupBy(
        "side", truncate_to_day(col("posted_at"))
    ).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", "reference_no", num_counters).alias(
            "sketch"
        ),
    )
    side_sketches = daily_sketches.groupBy("side").agg(
        F.sum("rows").alias("side_rows"),
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
    )
    top_keys = side_sketches.select(
        "side",
        "side_rows",
        inline(
            call_function("approx_top_k_estimate", "sketch", lit(2 * max_candidates))
        ),
    )
    frequent_keys = top_keys.filter(col("count") >= col("side_rows") * min_share)
    return frequent_keys.select(
        "side",
        col("item").alias("reference_no"),
        col("count").alias("approx_rows"),
        "side_rows",
    )


def summarize_response_times(requests: DataFrame) -> DataFrame:
    """Compute daily request counts and approximate response time quantiles for each request log.

    Unanswered requests and those with a negative duration are counted separately and excluded from the quantiles.
    """
    requested_at = col("request_datetime")
    responded_at = col("response_datetime")
    duration = when(
        responded_at >= requested_at, micros_between(requested_at, responded_at)
    )
    daily_stats = (
        requests.filter(requested_at.isNotNull())
        .groupBy("history", truncate_to_day(requested_at).alias("request_date"))
        .agg(
            count("*").alias("requests"),
            count_if(responded_at.isNull()).alias("unanswered"),
            count_if(responded_at < requested_at).alias("answered_early"),
            percentile_approx(
                duration, list(RESPONSE_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(RESPONSE_QUANTILES)
    }
    return daily_stats.withColumns(quantiles).drop("quantiles")
