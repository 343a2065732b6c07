"""Tests that incremental jobs are idempotent, resumable and independent of merge order."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month

from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    create_df,
    fetch_sql_rows,
    make_transaction_tables,
    write_tables,
)
from tieout.definitions import get_sql_definition
from tieout.plans import jobs
from tieout.plans.entries import build_entries
from tieout.plans.incremental import BreakRegister, EventTable, StoredComparison
from tieout.plans.reruns import PeriodMismatchStore
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.schemas import DOWNSTREAM_TABLES, HISTORY_TABLES, LEDGER_TABLES
from tieout.sources.store import KeyedTable
from tieout.sources.tables import ParquetTables


def run_twice(spark, job, data_dir, output_dir):
    job(spark, data_dir, output_dir=str(output_dir))
    assert_matches_sql_definition(
        job(spark, data_dir, output_dir=str(output_dir)),
        data_dir,
        get_sql_definition(job),
    )


def test_empty_rerun_clears_only_its_own_period(spark, tmp_path):
    store = PeriodMismatchStore(spark, str(tmp_path))
    schema = "reference_no string, status string"
    march = (date(2024, 3, 1), date(2024, 4, 1))
    april = (date(2024, 4, 1), date(2024, 5, 1))
    store.replace(*march, "first", create_df(spark, schema, [("a", "GL_ONLY")]))
    store.replace(*april, "other", create_df(spark, schema, [(None, "GL_ONLY")]))
    store.replace(*march, "second", create_df(spark, schema, []))
    assert to_multiset(store.read()) == to_multiset(
        [(*april, "other", None, "GL_ONLY")]
    )


def test_period_rerun_overwrite_is_idempotent(spark, awkward_dir, tmp_path):
    run_twice(spark, jobs.period_rerun_overwrite, awkward_dir, tmp_path)
    assert (
        len(list(tmp_path.glob("period_lists/period_start=2024-03-01/*/version=*")))
        == 3
    )


def test_backfill_rerun_adds_no_duplicates(spark, awkward_dir, tmp_path):
    run_twice(spark, jobs.monthly_backfill, awkward_dir, tmp_path)
    assert (tmp_path / "backfill/version=2/batch_id=month-2024-08-01").is_dir()


def test_request_on_month_boundary_does_not_backfill_previous_month(spark, tmp_path):
    requested = [("edge", datetime(2024, 2, 1)), ("shared", datetime(2024, 6, 1))]
    booked = [("skipped", datetime(2024, 3, 9)), ("shared", datetime(2024, 5, 31))]
    backfill_df = jobs.monthly_backfill(
        spark, write_tables(tmp_path, make_transaction_tables(booked, requested))
    )
    assert to_multiset(backfill_df.drop("status")) == to_multiset(
        [(date(2024, 2, 1), "edge"), (date(2024, 6, 1), "shared")]
    )


def test_break_register_resumes_from_first_unfinished_month(
    spark, sample_dir, tmp_path
):
    register = BreakRegister(spark, str(tmp_path / "break_register"))
    register.catch_up(
        build_entries(
            ParquetTables(spark, sample_dir), DEFAULT_SCOPE.all_dates()
        ).filter(month("posted_at") == 7)
    )
    assert {row.state for row in register.read().collect()} == {"OPEN"}
    run_twice(spark, jobs.break_register_merge, sample_dir, tmp_path)
    assert [commit.label[:7] for commit in register.table.versions.commits()] == [
        "2024-07",
        "2024-08",
        "2024-09",
    ]


@pytest.mark.parametrize("job", [jobs.late_arrival_refresh, jobs.break_register_merge])
def test_rerun_ingests_late_arriving_rows(spark, sample_dir, tmp_path, job):
    table_names = LEDGER_TABLES + DOWNSTREAM_TABLES
    late_table_names = ("journal", *HISTORY_TABLES)
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    job(
        spark,
        write_tables(
            tmp_path, tables | {name: tables[name][::2] for name in late_table_names}
        ),
        output_dir=str(tmp_path),
    )

    assert_matches_sql_definition(
        job(spark, sample_dir, output_dir=str(tmp_path)),
        sample_dir,
        get_sql_definition(job),
    )
    if job is jobs.late_arrival_refresh:
        comparison = StoredComparison(spark, str(tmp_path / "comparison"))
        assert to_multiset(comparison.read()) == to_multiset(
            fetch_sql_rows(sample_dir, "FROM presence")
        )
    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql_definition(
        job(spark, sample_dir, output_dir=str(tmp_path)),
        sample_dir,
        get_sql_definition(job),
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_late_arrival_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    run_twice(spark, jobs.late_arrival_refresh, awkward_dir, tmp_path)
    assert to_multiset(
        StoredComparison(spark, str(tmp_path / "comparison")).read()
    ) == to_multiset(fetch_sql_rows(awkward_dir, "FROM presence"))


def test_add_delivery_returns_only_its_own_changes_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tieout.plans.incremental.KeyedTable", partial(KeyedTable, compact_after=1)
    )
    comparison = StoredComparison(spark, str(tmp_path))
    schema = "reference_no string, side string, row_count long"
    comparison.create(create_df(spark, schema, [("a", "GL", 1), ("b", "GL", 1)]))
    for key in "ab":
        changes_df = comparison.add_delivery(
            key, create_df(spark, schema, [(key, "DOWNSTREAM", 2)])
        )
        assert to_multiset(changes_df) == to_multiset([(key, "GL_ONLY", "MATCHED", 2)])


@pytest.mark.parametrize("job", [jobs.late_arrival_refresh, jobs.break_register_merge])
def test_rerun_with_different_scope_is_rejected(spark, empty_dir, tmp_path, job):
    job(spark, empty_dir, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="another scope"):
        job(spark, empty_dir, replace(DEFAULT_SCOPE, account="1"), str(tmp_path))


def test_event_history_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = ParquetTables(spark, awkward_dir)
    event_table = EventTable(spark, str(tmp_path))
    for table_name in reversed(HISTORY_TABLES):
        event_table.merge(table_name, tables[table_name])
    event_table.merge(HISTORY_TABLES[1], tables[HISTORY_TABLES[1]])
    assert event_table.table.versions.facts()["rows"] == 0
    assert_matches_sql_definition(
        event_table.read(), awkward_dir, get_sql_definition(jobs.event_history_merge)
    )
    for table_name in HISTORY_TABLES:
        null_id_rows = fetch_sql_rows(
            awkward_dir, f"FROM {table_name} WHERE event_id IS NULL"
        )
        assert to_multiset(event_table.quarantine(table_name).read()) == to_multiset(
            null_id_rows
        )


def test_event_history_merge_ingests_appended_rows(spark, tmp_path):
    for row_count in (1, 2):
        data_dir = write_tables(
            tmp_path / str(row_count),
            make_transaction_tables(requested=["a"] * row_count),
        )
        assert (
            jobs.event_history_merge(spark, data_dir, str(tmp_path)).count()
            == row_count
        )
