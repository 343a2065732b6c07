"""Tests that evaluate the ML models on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import substring_index

from tests.support import (
    MID_AUGUST,
    to_multiset,
    create_df,
    fetch_sql_rows,
    make_transaction_tables,
    write_tables,
)
from tieout.learning import jobs
from tieout.learning.clusters import cluster_breaks
from tieout.learning.volumes import forecast
from tieout.matching.jobs import break_explanations

SPLIT = date(2024, 9, 1)
NEW_EXAMPLES_SQL = """SELECT reference_no, first_requested_at, gl_rows = 0 FROM timelines
                  WHERE reference_no <> '' AND first_requested_at >= '2024-09-01'"""
NEW_JOURNALS_SQL = "SELECT journal_no FROM all_ledger GROUP BY 1 HAVING min(journaldate) >= '2024-09-01'"
VOLUMES_SQL = """SELECT branch_code, posted_at::DATE, count(DISTINCT document_id) FROM all_entries
             WHERE side <> 'GL' AND branch_code IS NOT NULL GROUP BY ALL"""


def test_risk_model_meets_auc_and_calibration_thresholds(spark, large_sample_dir):
    predictions = pd.DataFrame(
        jobs.break_risk_model(spark, large_sample_dir).collect(),
        columns=["key", "time", "lost", "risk"],
    )
    n_pos = predictions.lost.sum()
    n_neg = (~predictions.lost).sum()
    roc_auc = (
        predictions.risk.rank()[predictions.lost].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.68
    assert predictions.risk.mean() == pytest.approx(predictions.lost.mean(), abs=0.03)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_risk_model_scores_every_holdout_request(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = jobs.break_risk_model(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        fetch_sql_rows(data_dir, NEW_EXAMPLES_SQL)
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_model_has_no_label_leakage(spark, tmp_path):
    holdout_ts = MID_AUGUST + timedelta(days=30)
    tables = make_transaction_tables(
        booked=["old", ("kept", holdout_ts)],
        requested=["old", ("kept", holdout_ts), ("lost", holdout_ts)],
    )
    booked, missing = sorted(
        jobs.break_risk_model(spark, write_tables(tmp_path, tables)).collect()
    )
    assert (booked.missing_from_gl, missing.missing_from_gl) == (
        False,
        True,
    ) and booked.risk == missing.risk


def test_linkage_meets_recall_threshold_on_holdout_pairs(spark, sample_dir):
    true_pairs = fetch_sql_rows(
        sample_dir,
        f"""SELECT min(document_id) FILTER (side = 'GL') AS journal, min(document_id) FILTER (side <> 'GL')
            FROM all_entries WHERE reference_no <> '' GROUP BY reference_no
            HAVING count(DISTINCT side) = 2 AND count(DISTINCT (side, document_id)) = 2
                AND journal IN ({NEW_JOURNALS_SQL})""",
    )
    links = {
        row.journal_no: row.event_id
        for row in jobs.learned_record_linkage(spark, sample_dir).collect()
    }
    assert len(true_pairs) > 1000 and sum(
        links[journal] == event for journal, event in true_pairs
    ) >= 0.9 * len(true_pairs)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_linkage_returns_one_row_per_holdout_journal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    links = jobs.learned_record_linkage(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in links) == to_multiset(
        fetch_sql_rows(data_dir, NEW_JOURNALS_SQL)
    )
    assert all(
        row.score is None if row.event_id is None else 0 <= row.score <= 1
        for row in links
    )


@pytest.mark.parametrize(
    "data, error_ratio",
    [
        ("large_sample_dir", 0.75),
        ("sample_dir", 1),
        ("awkward_dir", 1.2),
        ("empty_dir", 1),
    ],
)
def test_forecast_error_is_bounded_relative_to_branch_mean_baseline(
    spark, request, data, error_ratio
):
    data_dir = request.getfixturevalue(data)
    volumes = {
        (branch, day): events
        for branch, day, events in fetch_sql_rows(data_dir, VOLUMES_SQL)
    }
    train_totals = Counter()
    for (branch, day), events in volumes.items():
        train_totals.update({branch: events} if day < SPLIT else {})
    train_days = (SPLIT - min((day for _, day in volumes), default=SPLIT)).days
    rows = jobs.daily_volume_forecast(spark, data_dir).collect()

    days = [SPLIT + timedelta(days=n) for n in range(30)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (b, day, volumes.get((b, day), 0)) for b in train_totals for day in days
    )
    assert all(0 <= row.expected_events < math.inf for row in rows)
    abs_error = sum(abs(row.actual_events - row.expected_events) for row in rows)
    assert abs_error <= error_ratio * sum(
        abs(row.actual_events - train_totals[row.branch_code] / train_days)
        for row in rows
    )


def test_forecast_ignores_volume_spikes_outlier_dates_and_holdout_actuals(spark):
    days = [SPLIT + timedelta(days=n) for n in range(-62, 30)]
    rows = [
        (b, day, 9_999 if day >= SPLIT or (b, day) == ("b", date(2024, 8, 20)) else 100)
        for b in "ab"
        for day in days
    ]
    rows += [(branch, date(2019, 5, 7), 1) for branch in "ab"]
    forecast_df = forecast(
        create_df(
            spark, "branch_code string, business_date date, actual_events long", rows
        ),
        SPLIT,
        30,
    )
    assert [row.expected_events for row in forecast_df.collect()] == pytest.approx(
        [100] * 60
    )


ENRICHED_BREAK_SCHEMA = """reference_no string, status string, channel string, description string, occurred_at timestamp_ntz,
               net_amount decimal(38,2)"""


def test_clustering_separates_synthetic_root_causes(spark):
    rng = random.Random(0)
    causes = {
        "fee": ("GL_ONLY", "manual", -10, 2_500),
        "rent": ("DOWNSTREAM_ONLY", "atm", 0, 900_000),
        "wages": ("GL_ONLY", "qr", 8, 70_000),
    }
    rows = [
        (
            f"{keyword}-{n}",
            status,
            channel,
            f"{keyword} {n}",
            MID_AUGUST + timedelta(hours=hours),
            Decimal(rng.randint(amount, 2 * amount)),
        )
        for keyword, (status, channel, hours, amount) in causes.items()
        for n in range(10 * len(keyword))
    ]
    clustered_df = cluster_breaks(
        create_df(spark, ENRICHED_BREAK_SCHEMA, rows), clusters=3, seed=0
    )
    actual_df = clustered_df.select(
        "cluster_id",
        substring_index("reference_no", "-", 1),
        "telling_word",
        "usual_hour",
        "cluster_size",
    )
    assert set(to_multiset(actual_df)) == {
        (1, "wages", "wages", 20, 50),
        (2, "rent", "rent", 12, 40),
        (3, "fee", "fee", 2, 30),
    }


@pytest.mark.parametrize(
    "amounts, cluster_ids",
    [([], []), ([0], [1]), ([0, 0, 0], [1, 1, 1]), ([0, 0, 900], [1, 1, 2])],
)
def test_cluster_count_does_not_exceed_distinct_breaks(spark, amounts, cluster_ids):
    rows = [
        (str(n), "GL_ONLY", None, None, MID_AUGUST, Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    clustered_df = cluster_breaks(
        create_df(spark, ENRICHED_BREAK_SCHEMA, rows), clusters=5, seed=0
    )
    assert [
        row.cluster_id for row in clustered_df.orderBy("reference_no").collect()
    ] == cluster_ids


def test_every_unexplained_break_is_in_one_cluster(spark, awkward_dir):
    unexplained_df = break_explanations(spark, awkward_dir).where(
        "explanation = 'UNEXPLAINED'"
    )
    assert to_multiset(
        jobs.break_clusters(spark, awkward_dir).select("reference_no")
    ) == to_multiset(unexplained_df.select("reference_no"))
