"""Tests for matching on skewed data, where most breaks share a branch, amount or timestamp."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, format_string, lit, substring, when

from tests.support import MID_AUGUST, to_multiset, create_df
from tieout.matching.amounts import (
    DEFAULT_TOLERANCE,
    match_one_to_one,
    find_nearest_candidates,
    find_split_bookings,
)
from tieout.matching.references import match_forwarded_references

BREAK_SCHEMA = "reference_no string, status string, branch_code string, occurred_at timestamp_ntz, net_amount decimal(38,2)"

# Rows per side, large enough that a cross join of the two sides would not finish in practice.
SKEWED_ROW_COUNT = 110_000


@pytest.fixture
def crowd(spark):
    """Build ledger breaks ``G000000``... at one timestamp and as many downstream breaks 1s later, all of amount 5."""
    is_ledger = col("id") < SKEWED_ROW_COUNT
    return spark.range(2 * SKEWED_ROW_COUNT).select(
        format_string(
            "%s%06d", when(is_ledger, "G").otherwise("D"), col("id") % SKEWED_ROW_COUNT
        ).alias("reference_no"),
        when(is_ledger, "GL_ONLY").otherwise("DOWNSTREAM_ONLY").alias("status"),
        lit("001").alias("branch_code"),
        when(is_ledger, "2024-08-15")
        .otherwise("2024-08-15 00:00:01")
        .cast("timestamp_ntz")
        .alias("occurred_at"),
        lit(5).cast("decimal(38,2)").alias("net_amount"),
    )


def count_row_occurrences(df):
    return to_multiset(df.groupBy(*df.columns).count())


def test_dense_split_bookings_match_brute_force(spark):
    rng = random.Random(0)

    def make_random_break(status):
        ts = MID_AUGUST + timedelta(
            minutes=5 * rng.randint(0, 12), microseconds=rng.choice([0, 0, 1])
        )
        return (
            f"{rng.random():.9f}",
            status,
            "001",
            ts,
            Decimal(rng.randint(-6, 12)) / 2,
        )

    gl_breaks, downstream_breaks = (
        [make_random_break(status) for _ in range(120)]
        for status in ("GL_ONLY", "DOWNSTREAM_ONLY")
    )
    expected = []
    for key, _, _, ts, amount in downstream_breaks:
        candidates = sorted(
            (gl_key, gl_amount)
            for gl_key, _, _, gl_ts, gl_amount in gl_breaks
            if abs(gl_ts - ts) <= DEFAULT_TOLERANCE
        )
        splits = [
            (a, b)
            for (a, x), (b, y) in combinations(candidates, 2)
            if x * y > 0 and x + y == amount
        ]
        if splits:
            expected.append((key, amount, *splits[0], len(splits)))
    assert to_multiset(
        find_split_bookings(
            create_df(spark, BREAK_SCHEMA, gl_breaks + downstream_breaks),
            DEFAULT_TOLERANCE,
        )
    ) == to_multiset(expected)


def test_nearest_candidates_are_counted_on_skewed_data(crowd):
    candidates_df = find_nearest_candidates(crowd, DEFAULT_TOLERANCE).drop(
        "gl_reference"
    )
    assert count_row_occurrences(candidates_df) == to_multiset(
        [("D000000", 5, -1_000_000, SKEWED_ROW_COUNT, SKEWED_ROW_COUNT)]
    )


def test_split_bookings_are_counted_on_skewed_data(crowd):
    scaled_amount = col("net_amount") * when(col("status") == "GL_ONLY", 1).otherwise(2)
    splits_df = find_split_bookings(
        crowd.withColumn("net_amount", scaled_amount), DEFAULT_TOLERANCE
    ).drop("downstream_reference")
    assert count_row_occurrences(splits_df) == to_multiset(
        [
            (
                10,
                "G000000",
                "G000001",
                SKEWED_ROW_COUNT * (SKEWED_ROW_COUNT - 1) // 2,
                SKEWED_ROW_COUNT,
            )
        ]
    )


def test_one_to_one_matching_pairs_skewed_data_in_key_order(crowd):
    pairs_df = match_one_to_one(crowd, DEFAULT_TOLERANCE)
    has_same_suffix = substring("gl_reference", 2, 6) == substring(
        "downstream_reference", 2, 6
    )
    assert count_row_occurrences(
        pairs_df.select(has_same_suffix.alias("same"))
    ) == to_multiset([(True, SKEWED_ROW_COUNT)])


def test_forwarded_reference_matching_handles_hot_placeholder_key(crowd):
    matches_df = match_forwarded_references(
        crowd, crowd.withColumn("forward_key", lit("-"))
    ).drop("reference_no")
    assert count_row_occurrences(matches_df) == to_multiset(
        [
            ("GL_ONLY", "D000000", True, SKEWED_ROW_COUNT),
            ("DOWNSTREAM_ONLY", "G000000", True, SKEWED_ROW_COUNT),
        ]
    )
