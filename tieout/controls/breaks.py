"""Find breaks (usable keys present on only one side) and report their branch, time and amount for investigation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tieout.functions.amounts import total
from tieout.functions.dates import truncate_to_day, midnight
from tieout.operators.joins import lookup_join
from tieout.plans.comparison import (
    aggregate_key_presence,
    find_mismatched_keys,
    filter_unmatched,
)
from tieout.plans.entries import (
    is_ledger_entry,
    in_period,
    net_amount,
    filter_usable_keys,
)
from tieout.scope import Scope
from tieout.sources.scratch import write_scratch_table
from tieout.terms import GL_ONLY

BREAK_COLUMNS = (
    "reference_no",
    "status",
    "branch_code",
    "occurred_at",
    "row_count",
    "net_amount",
)

# Inclusive upper bound, in days, of each age bucket except the open-ended one.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-60": 60}
OLDEST_BUCKET = "61+"


def is_ledger_break() -> Column:
    """Return a predicate for breaks present only in the ledger."""
    return col("status") == GL_ONLY


def _aggregate_breaks(
    entries: DataFrame, condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the breaks among entries matching ``condition``. ``extra_aggs`` apply to all entries of each key."""
    masked_entries = filter_usable_keys(entries).withColumn(
        "row_count", when(condition, col("row_count")).otherwise(0)
    )
    key_presence = aggregate_key_presence(
        masked_entries,
        F.min(when(condition, col("branch_code"))).alias("branch_code"),
        F.min(when(condition, col("occurred_at"))).alias("occurred_at"),
        total(net_amount(), condition).alias("net_amount"),
        *extra_aggs,
    )
    return filter_unmatched(key_presence).withColumn(
        "row_count", col("gl_rows") + col("downstream_rows")
    )


def find_breaks(entries: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per break: minimum branch code, earliest time, row count, credit minus debit and extra aggregates."""
    aliased_aggs = (expr.alias(name) for name, expr in extra_aggs.items())
    return _aggregate_breaks(entries, lit(True), *aliased_aggs).select(
        *BREAK_COLUMNS, *extra_aggs
    )


def find_breaks_with_history(all_entries: DataFrame, scope: Scope) -> DataFrame:
    """Find a period's breaks, with each key's last earlier and first later out-of-period timestamp on the other side."""
    period = scope.required_period()
    posted_at = col("posted_at")

    def nearest_timestamps(side_filter: Column) -> Column:
        return struct(
            F.max(
                when(side_filter & (posted_at < midnight(period.start)), posted_at)
            ).alias("last_before"),
            F.min(
                when(side_filter & (posted_at >= midnight(period.end)), posted_at)
            ).alias("first_after"),
        )

    gl_history = nearest_timestamps(is_ledger_entry()).alias("booked")
    downstream_history = nearest_timestamps(~is_ledger_entry()).alias("requested")
    breaks = _aggregate_breaks(
        all_entries, in_period(scope), gl_history, downstream_history
    )
    other_side = when(is_ledger_break(), col("requested")).otherwise(col("booked"))
    return breaks.withColumn("other_side", other_side).select(
        *BREAK_COLUMNS, "other_side.*"
    )


def find_timing_differences(breaks_with_history: DataFrame) -> DataFrame:
    """Filter the output of ``find_breaks_with_history`` to keys present on the other side in another period."""
    has_earlier = col("last_before").isNotNull()
    has_later = col("first_after").isNotNull()
    timing = (
        when(has_earlier & has_later, "BOTH")
        .when(has_earlier, "EARLIER")
        .otherwise("LATER")
    )
    return breaks_with_history.filter(has_earlier | has_later).select(
        "reference_no", "status", "last_before", "first_after", timing.alias("timing")
    )


def get_mismatched_rows(line_entries: DataFrame) -> DataFrame:
    """Return every ledger line and posting whose key is mismatched."""
    detail_cols = (
        "document_id",
        "posted_at",
        "branch_code",
        "amount_debit",
        "amount_credit",
        "description",
    )
    lines = write_scratch_table(
        line_entries.select("reference_no", "side", "row_count", *detail_cols)
    )
    return lookup_join(lines, find_mismatched_keys(lines), ["reference_no"]).select(
        "status", "reference_no", *detail_cols
    )


def get_top_breaks_per_branch(breaks: DataFrame, top_n: int) -> DataFrame:
    """Return each branch's ``top_n`` breaks by absolute amount, with their share of the branch's total exposure.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so no task ranks a whole branch.
    """
    abs_amount = F.abs("net_amount")
    rank = row_number().over(
        Window.partitionBy("branch_code").orderBy(abs_amount.desc(), "reference_no")
    )
    top_breaks = breaks.withColumn("break_rank", rank).filter(
        col("break_rank") <= top_n
    )
    exposures = breaks.groupBy("branch_code").agg(F.sum(abs_amount).alias("exposure"))
    share = try_divide(abs_amount.cast("double"), col("exposure").cast("double"))
    return lookup_join(top_breaks, exposures, ["branch_code"]).select(
        "branch_code",
        "break_rank",
        "reference_no",
        "status",
        "net_amount",
        share.alias("exposure_share"),
    )


def age_open_breaks(all_entries: DataFrame, closing_date: date) -> DataFrame:
    """Compute the count and exposure of breaks still open at ``closing_date``, by branch, side and age bucket."""
    breaks = find_breaks(all_entries.filter(col("posted_at") < midnight(closing_date)))
    age = datediff(
        truncate_to_day(midnight(closing_date)), truncate_to_day(col("occurred_at"))
    )
    bucket = coalesce(
        *(when(age <= max_days, name) for name, max_days in AGE_BUCKETS.items()),
        lit(OLDEST_BUCKET),
    )
    return breaks.groupBy("branch_code", "status", bucket.alias("age_bucket")).agg(
        count("*").alias("breaks"),
        total(F.abs("net_amount")).alias("exposure"),
        F.max(age).alias("oldest_days"),
    )
