"""Tests that compare estimates and samples with exact results."""

import math
from collections import Counter

import pytest

from tests.support import to_multiset, fetch_sql_rows
from tieout.controls.jobs import audit_sample
from tieout.estimates import jobs
from tieout.estimates.sketches import estimate_distinct_keys
from tieout.plans.entries import build_entries
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.tables import ParquetTables


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    query = """SELECT side, posted_at::DATE AS day, count(*), count(DISTINCT reference_no)
               FROM all_entries WHERE reference_no <> '' GROUP BY side, ROLLUP (day)"""
    exact = index_by_key(fetch_sql_rows(data_dir, query), 2)
    estimates = index_by_key(jobs.approx_reference_counts(spark, data_dir).collect(), 2)
    assert estimates == {
        key: (row_count, pytest.approx(key_count, rel=0.05))
        for key, (row_count, key_count) in exact.items()
    }


def test_distinct_key_estimates_ignore_duplicates_and_row_order(
    spark, large_sample_dir
):
    entries_df = build_entries(
        ParquetTables(spark, large_sample_dir), DEFAULT_SCOPE.all_dates()
    )
    expected_df, actual_df = (
        estimate_distinct_keys(df).drop("row_count")
        for df in (entries_df, entries_df.union(entries_df).repartition(5))
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


def test_monthly_overlap_is_within_five_percent(spark, data_dir):
    query = """SELECT month, count(*), count(*) FILTER (booked), count(*) FILTER (posted),
                   count(*) FILTER (booked AND posted)
               FROM (SELECT date_trunc('month', posted_at)::DATE AS month, reference_no,
                         bool_or(side = 'GL') AS booked, bool_or(side <> 'GL') AS posted
                     FROM all_entries WHERE reference_no <> '' GROUP BY ALL)
               GROUP BY month"""
    exact = index_by_key(fetch_sql_rows(data_dir, query), 1)
    estimates = index_by_key(jobs.approx_monthly_overlap(spark, data_dir).collect(), 1)
    assert estimates == {
        month: pytest.approx(tuple(counts), abs=0.05 * key_count)
        for month, (key_count, *counts) in exact.items()
    }
    assert all(
        0 <= overlap <= min(gl_count, downstream_count)
        for gl_count, downstream_count, overlap in estimates.values()
    )


def test_missing_key_screen_has_high_recall_and_no_false_positives(spark, data_dir):
    missing = to_multiset(
        fetch_sql_rows(
            data_dir, "SELECT reference_no, row_count FROM downstream_breaks"
        )
    )
    flagged = to_multiset(jobs.approx_missing_screen(spark, data_dir))
    assert flagged <= missing and len(flagged) >= 0.99 * len(missing)


def test_frequent_references_include_heavy_hitters_and_exclude_rare_keys(
    spark, data_dir
):
    query = "SELECT side, reference_no, count(*), sum(count(*)) OVER (PARTITION BY side) FROM all_entries GROUP BY 1, 2"
    exact = index_by_key(fetch_sql_rows(data_dir, query), 2)
    estimates = index_by_key(
        jobs.approx_frequent_references(spark, data_dir).collect(), 2
    )
    assert {
        key
        for key, (row_count, side_total) in exact.items()
        if row_count > 0.004 * side_total
    } <= set(estimates)
    for key, (estimate, side_total) in estimates.items():
        row_count, exact_side_total = exact[key]
        assert (
            side_total == exact_side_total
            and row_count >= 0.002 * side_total
            and abs(estimate - row_count) <= 0.001 * side_total
        )


def test_response_quantiles_are_observed_durations_within_rank_error(spark, data_dir):
    query = """SELECT history, day, count(*), count(*) - count(wait), count(*) FILTER (wait < 0),
                   list(wait ORDER BY wait) FILTER (wait >= 0)
               FROM (SELECT history, request_datetime::DATE AS day,
                         epoch_us(response_datetime) - epoch_us(request_datetime) AS wait FROM requests)
               WHERE day IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(fetch_sql_rows(data_dir, query), 2)
    estimates = index_by_key(
        jobs.approx_response_quantiles(spark, data_dir).collect(), 2
    )
    assert {key: row[:3] for key, row in estimates.items()} == {
        key: row[:3] for key, row in exact.items()
    }
    for key, (*_, durations) in exact.items():
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates[key][3:]):
            count = len(durations or [])
            within_tolerance = [
                duration
                for rank, duration in enumerate(durations or [], 1)
                if abs(rank - quantile * count) <= 0.01 * count + 1
            ]
            assert estimate in (within_tolerance or [None])


def test_audit_sample_has_expected_size_per_stratum(spark, data_dir):
    population = fetch_sql_rows(
        data_dir,
        "SELECT reference_no, branch_code, status FROM reports WHERE reference_no <> ''",
    )
    stratum_sizes = Counter(row[1:] for row in population)
    sample = audit_sample(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in sample) <= to_multiset(population)
    assert to_multiset(row[1:] for row in sample) == {
        (*stratum, size): math.ceil(size / 50)
        for stratum, size in stratum_sizes.items()
    }


def test_audit_sample_is_determined_by_seed(spark, sample_dir):
    baseline, same_seed_sample, other_seed_sample = (
        to_multiset(audit_sample(spark, sample_dir, seed=seed)) for seed in (0, 0, 1)
    )
    assert baseline == same_seed_sample != other_seed_sample
