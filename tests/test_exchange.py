"""Tests for exporting, reading and reconciling extracts as delimited files."""

import pytest

from tests.support import (
    to_multiset,
    read_csv_folder,
    fetch_sql_rows,
    make_transaction_tables,
    write_tables,
)
from tieout.plans import jobs
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.delimited import FILE_ORDER_COLUMN, load_delimited, read_delimited

AUGUST = DEFAULT_SCOPE.period


def write_file(path, content):
    path.write_text(content, newline="")
    return str(path)


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_record_with_extra_fields_is_quarantined(spark, tmp_path, quoted_line_breaks):
    ledger_path = write_file(
        tmp_path / "gl.csv",
        'DESCRIPTION;REFERENCE_NO;A.B\n"a;b";R1;\nfee; monthly;R2;\nshort;R3\nx;R4;;',
    )
    downstream_path = write_file(
        tmp_path / "pg.csv", "\ufeff Nomor_Referensi \r\nR1\r\nR3\r\n"
    )
    reports_df = jobs.reconcile_files(
        spark,
        ledger_path,
        downstream_path,
        ";",
        ";",
        str(tmp_path),
        "b",
        AUGUST,
        quoted_line_breaks,
    )
    assert to_multiset(reports_df.select("reference_no", "status")) == to_multiset(
        [("R1", "MATCHED"), ("R3", "MATCHED")]
    )

    reports_dir = tmp_path / "batch_id=b/extract_reports/version=1"
    assert [
        record[1:] for record in read_csv_folder(reports_dir / "quarantine")[1]
    ] == [
        ["fee; monthly;R2;", "GL"],
        ["x;R4;;", "GL"],
    ]
    (summary,) = read_csv_folder(reports_dir / "run_summary")[1]
    assert summary == [
        "b",
        "01-08-2024",
        "01-09-2024",
        "2",
        "2",
        "2",
        "0",
        "0",
        "NO_MISMATCHES",
        "2",
    ]


def test_read_delimited_rejects_extra_fields(spark, tmp_path):
    with pytest.raises(ValueError, match="more fields"):
        read_delimited(
            spark,
            write_file(
                tmp_path / "gl.csv", "DESCRIPTION;REFERENCE_NO\nfee; monthly;R2\n"
            ),
            ";",
        )


def test_file_without_quoted_line_breaks_is_splittable_and_preserves_order(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    path = write_file(
        tmp_path / "large.csv",
        "key;note\n" + "".join(f'{n};"5"" disk; blue"\n' for n in range(3000)),
    )
    records = (
        load_delimited(spark, path, ";", quoted_line_breaks=False)
        .records.orderBy(FILE_ORDER_COLUMN)
        .collect()
    )
    assert [record[:2] for record in records] == [
        (str(n), '5" disk; blue') for n in range(3000)
    ]
    assert len({record[FILE_ORDER_COLUMN].file_block_start for record in records}) > 4


def test_quoted_line_breaks_are_rejected_when_disabled(spark, tmp_path):
    with pytest.raises(ValueError, match="line break inside quotes"):
        load_delimited(
            spark,
            write_file(tmp_path / "gl.csv", 'key;note\n1;"a\nb"\n'),
            ";",
            quoted_line_breaks=False,
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_export_reconciliation_matches_batch_reconciliation(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    jobs.snapshot_export(spark, data_dir, output_dir=str(tmp_path), batch_id="b")
    reports_df = jobs.reconcile_export(spark, str(tmp_path), "b", AUGUST)
    expected_sql = """
        SELECT 'b', report, reference_no, status, '01-08-2024', '01-09-2024', count(*) OVER (PARTITION BY report),
            count(*) FILTER (status <> 'MATCHED') OVER () FROM reports"""
    actual_df = reports_df.drop(
        "row_no", "reference_no_fwd", "branch_code", "description"
    )
    assert to_multiset(actual_df) == to_multiset(fetch_sql_rows(data_dir, expected_sql))
    assert to_multiset(reports_df.select("report", "row_no")) == to_multiset(
        fetch_sql_rows(data_dir, "SELECT report, row_no FROM reports")
    )
    timestamps = [
        record[0]
        for record in read_csv_folder(
            tmp_path / "batch_id=b/downstream_export/version=1", ";"
        )[1]
    ]
    assert timestamps == sorted(timestamps, reverse=True)


def test_export_uses_staged_snapshot_after_sources_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", make_transaction_tables(["a"], ["b"]))
    jobs.reconcile_period(spark, data_dir, output_dir=str(tmp_path), batch_id="b")
    write_tables(tmp_path / "data", make_transaction_tables(["c"], ["c"]))
    batch_export_df = jobs.export_batch(spark, str(tmp_path), "b")
    snapshot_export_df = jobs.snapshot_export(
        spark, data_dir, output_dir=str(tmp_path), batch_id="b"
    )
    for export_df in (batch_export_df, snapshot_export_df):
        assert to_multiset(export_df.select("side", "reference_no")) == to_multiset(
            [("GL", "a"), ("DOWNSTREAM", "b")]
        )


def test_skipped_batch_exports_ledger_but_is_not_compared(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", make_transaction_tables(booked=["a"]))
    assert (
        jobs.snapshot_export(
            spark, data_dir, output_dir=str(tmp_path), batch_id="b"
        ).count()
        == 1
    )
    assert jobs.reconcile_export(spark, str(tmp_path), "b", AUGUST).collect() == []


def test_unknown_and_partially_staged_batches_are_rejected(spark, empty_dir, tmp_path):
    jobs.ledger_extract(spark, empty_dir, output_dir=str(tmp_path), batch_id="half")
    with pytest.raises(RuntimeError, match="not completely staged"):
        jobs.export_batch(spark, str(tmp_path), "half")
    with pytest.raises(FileNotFoundError):
        jobs.export_batch(spark, str(tmp_path), "unknown")
    with pytest.raises(FileNotFoundError, match="no exported GL extract"):
        jobs.reconcile_export(spark, str(tmp_path), "unknown", AUGUST)
    assert not (tmp_path / "batch_id=unknown").exists()
