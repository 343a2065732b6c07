"""End-to-end tests for batch staging, publishing, failure handling and recovery."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tests.support import (
    to_multiset,
    read_csv_folder,
    fetch_sql_rows,
    make_transaction_tables,
    write_tables,
)
from tieout.plans import jobs
from tieout.plans.batch import Batch, TableSource
from tieout.plans.publishing import write_report
from tieout.scope import DEFAULT_SCOPE, Period
from tieout.sources.tables import ParquetTables

EMPTY_SOURCE = TableSource({})


def run(spark, tmp_path, **transactions):
    data_dir = write_tables(tmp_path / "data", make_transaction_tables(**transactions))
    report_rows = jobs.reconcile_period(
        spark, data_dir, output_dir=str(tmp_path), batch_id="b"
    ).collect()
    reports_dir = tmp_path / "batch_id=b/reports/version=1"
    header, (summary,) = read_csv_folder(reports_dir / "run_summary")
    expected_summary = jobs.run_summary(spark, data_dir, batch_id="b").first().asDict()
    assert dict(zip(header, summary)) == {
        name: "" if value is None else str(value)
        for name, value in expected_summary.items()
    }
    return report_rows, reports_dir, summary


def test_batch_stages_quarantines_and_publishes(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = TableSource(ParquetTables(spark, awkward_dir))
    batch = Batch(spark, DEFAULT_SCOPE, str(tmp_path), "b")
    batch.run(source, source)

    assert [batch.staged_rows()] == fetch_sql_rows(
        awkward_dir, "SELECT sum(gl_rows), sum(downstream_rows) FROM presence"
    )
    staged_files = sorted((tmp_path / "batch_id=b/downstream/version=1").glob("part-*"))
    timestamps = [
        ts
        for path in staged_files
        for ts in pq.ParquetFile(path).read()["request_datetime"].to_pylist()
    ]
    assert len(staged_files) > 1 and timestamps == sorted(timestamps, reverse=True)
    invalid_sql = """SELECT event_id, request_data FROM payload_states
                 WHERE payload_state = 'INVALID' AND request_datetime BETWEEN '2024-08-01' AND '2024-09-01'"""
    assert to_multiset(
        batch.quarantine.read().select("event_id", "request_data")
    ) == to_multiset(fetch_sql_rows(awkward_dir, invalid_sql))

    reports_dir = tmp_path / "batch_id=b/reports/version=1"
    for report_name in ("downstream_to_gl", "gl_to_downstream"):
        report_sql = f"SELECT row_no, coalesce(reference_no, '') FROM reports WHERE report = '{report_name}'"
        records = read_csv_folder(reports_dir / report_name)[1]
        assert [(int(record[0]), record[1]) for record in records] == sorted(
            fetch_sql_rows(awkward_dir, report_sql)
        )
    mismatches = sorted(
        fetch_sql_rows(
            awkward_dir,
            "SELECT report, row_no, reference_no FROM reports WHERE status <> 'MATCHED'",
        )
    )
    assert [key for key, _ in read_csv_folder(reports_dir / "mismatch_summary")[1]] == [
        key or "" for *_, key in mismatches
    ]


def test_run_summary_counts_keys(spark, tmp_path):
    _, _, summary = run(
        spark,
        tmp_path,
        booked=["a", "a", "b", None],
        requested=["a ", "c", "c", "d", "NA"],
    )
    assert summary == [
        "b",
        "01-08-2024",
        "01-09-2024",
        "4",
        "5",
        "4",
        "1",
        "3",
        "MISMATCHES",
    ]


def test_batch_without_mismatches_completes(spark, tmp_path):
    _, reports_dir, summary = run(spark, tmp_path, booked=["a"], requested=["a"])
    header, records = read_csv_folder(reports_dir / "gl_to_downstream")
    assert (len(header), records, summary[-1]) == (6, [], "NO_MISMATCHES")


def test_empty_ledger_is_still_compared(spark, tmp_path):
    report_rows, _, summary = run(spark, tmp_path, requested=["a"])
    assert ([row.status for row in report_rows], summary[-1]) == (
        ["DOWNSTREAM_ONLY"],
        "MISMATCHES",
    )


def test_empty_downstream_extract_skips_comparison(spark, tmp_path):
    report_rows, reports_dir, summary = run(spark, tmp_path, booked=["a"])
    assert report_rows == [] and [path.name for path in reports_dir.iterdir()] == [
        "run_summary"
    ]
    assert summary[3:] == ["1", "0", "", "", "", "SKIPPED_EMPTY_DOWNSTREAM"]


def test_period_end_is_inclusive_only_for_downstream(spark, tmp_path):
    start = datetime(2024, 2, 1)
    end = datetime(2024, 3, 1)
    microsecond = timedelta(microseconds=1)
    boundary_cases = [
        ("early", start - microsecond),
        ("start", start),
        ("last", end - microsecond),
        ("end", end),
        ("late", end + microsecond),
    ]
    data_dir = write_tables(
        tmp_path, make_transaction_tables(boundary_cases, boundary_cases)
    )
    presence_df = jobs.reference_presence(
        spark,
        data_dir,
        replace(DEFAULT_SCOPE, period=Period.parse("2024-2-1", "2024-3-1")),
    )
    assert dict(presence_df.select("reference_no", "status").collect()) == {
        "start": "MATCHED",
        "last": "MATCHED",
        "end": "DOWNSTREAM_ONLY",
    }


@pytest.mark.parametrize(
    "end", ["2024-02-30", "01-03-2024", "2024-03-01'; --", "2023-12-31"]
)
def test_invalid_period_is_rejected(end):
    with pytest.raises(ValueError):
        Period.parse("2024-01-01", end)


@pytest.mark.parametrize("batch_id", ["", "..", "a/b", "a*"])
def test_path_unsafe_batch_id_is_rejected(spark, tmp_path, batch_id):
    with pytest.raises(ValueError, match="batch id"):
        Batch(spark, DEFAULT_SCOPE, str(tmp_path), batch_id)


def test_run_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.reconcile_period(
            spark, str(tmp_path / "nowhere"), output_dir=str(tmp_path), batch_id="b"
        )
    assert not (tmp_path / "batch_id=b/reports").exists()


def test_run_fails_on_renamed_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, make_transaction_tables(booked=["a"], requested=["a"])
    )
    journal = pq.read_table(tmp_path / "journal.parquet")
    pq.write_table(
        journal.rename_columns({"reference_no": "ref"}), tmp_path / "journal.parquet"
    )
    with pytest.raises(KeyError, match="journal lacks the column reference_no"):
        jobs.reconcile_period(spark, data_dir)


def test_interrupted_batch_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = ParquetTables(spark, awkward_dir)
    source = TableSource(tables)

    def make_batch():
        return Batch(spark, DEFAULT_SCOPE, str(tmp_path), "b")

    with pytest.raises(
        KeyboardInterrupt
    ), make_batch().ledger.new_version() as pending_version:
        source.ledger(DEFAULT_SCOPE).limit(5).write.parquet(pending_version.path)
        raise KeyboardInterrupt
    failing_tables = {
        **tables,
        "journalitem": tables["journalitem"].withColumn(
            "description", raise_error("link down").cast("string")
        ),
    }
    with pytest.raises(Exception, match="link down"):
        make_batch().run(TableSource(failing_tables), source)
    with pytest.raises(RuntimeError, match="not completely staged"):
        make_batch().compare()

    def fail_after_first_report(reports_df, path, labels):
        write_report(reports_df, f"{path}/downstream_to_gl", labels)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr("tieout.plans.batch.write_comparison", fail_after_first_report)
        make_batch().run(source, EMPTY_SOURCE)
    assert make_batch().reports.current_paths() == []

    for _ in range(2):
        assert to_multiset(make_batch().run(EMPTY_SOURCE, EMPTY_SOURCE)) == to_multiset(
            fetch_sql_rows(awkward_dir, "FROM reports")
        )
    assert to_multiset(make_batch().ledger.read()) == to_multiset(
        fetch_sql_rows(awkward_dir, "FROM ledger")
    )
    assert [
        len(stage.commits())
        for stage in (
            make_batch().ledger,
            make_batch().downstream,
            make_batch().reports,
        )
    ] == [1, 1, 1]
    with pytest.raises(ValueError, match="another scope"):
        Batch(spark, replace(DEFAULT_SCOPE, account="1"), str(tmp_path), "b").run(
            source, source
        )
