"""Tests for extract comparison and the published report files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, size

from tests.support import (
    to_multiset,
    create_df,
    read_csv_folder,
    fetch_sql_rows,
    write_tables,
)
from tieout.plans import jobs
from tieout.plans.extracts import downstream_rows, ledger_rows
from tieout.plans.reports import compare_extracts, build_mismatch_list, report_sizes
from tieout.quality.jobs import snapshot_typing
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.tables import ParquetTables

HEADER = [
    "No",
    "Nomor_Referensi",
    "Nomor_Referensi_FWD",
    "Branch_Code",
    "Deskripsi",
    "Status Compare",
]

DOWNSTREAM_FILE = """\
 Nomor_Referensi ,nomor_referensi_fwd,BRANCH_CODE,keterangan
 A1 ,F1,7,newest
A1,F0,7,older
B2,F2,1234,long branch
NA,,,no key
007,F3,12,leading zeros
c3,X9,-5,lower case
"""
LEDGER_FILE = """\
\ufeffREFERENCE_NO;REFERENCE_NO_FWD;BRANCH_CODE;DESCRIPTION
A1;F1;7;matched
;;9;no key either
7;F3;12;no zeros
C3;X9;1;upper line
C3;X9;1;lower line
"""
EXPECTED_REPORT_ROWS = [
    ("downstream_to_gl", 1, "A1", "F1", "007", "newest", "MATCHED"),
    ("downstream_to_gl", 2, "B2", "F2", "1234", "long branch", "DOWNSTREAM_ONLY"),
    ("downstream_to_gl", 3, None, None, None, "no key", "MATCHED"),
    ("downstream_to_gl", 4, "007", "F3", "012", "leading zeros", "DOWNSTREAM_ONLY"),
    ("downstream_to_gl", 5, "c3", "X9", "-05", "lower case", "DOWNSTREAM_ONLY"),
    ("gl_to_downstream", 1, "7", "F3", "012", "no zeros", "GL_ONLY"),
    ("gl_to_downstream", 2, "C3", "X9", "001", "upper line", "GL_ONLY"),
]


def test_reconcile_files_produces_expected_reports(spark, tmp_path):
    ledger_path = tmp_path / "ledger.csv"
    downstream_path = tmp_path / "downstream.csv"
    ledger_path.write_text(LEDGER_FILE, encoding="utf-8")
    downstream_path.write_text(DOWNSTREAM_FILE, encoding="utf-8")
    reports_df = jobs.reconcile_files(
        spark, str(ledger_path), str(downstream_path), ";", ",", str(tmp_path), "b"
    )

    assert [tuple(row) for row in reports_df.collect()] == EXPECTED_REPORT_ROWS
    assert [row.reference_no for row in build_mismatch_list(reports_df).collect()] == [
        "B2",
        "007",
        "c3",
        "7",
        "C3",
    ]
    assert tuple(reports_df.agg(*report_sizes()).first()) == (5, 2, 5)
    header, records = read_csv_folder(
        tmp_path / "batch_id=b/extract_reports/version=1/gl_to_downstream"
    )
    assert header == HEADER
    assert records[0] == [
        "1",
        "7",
        "F3",
        "012",
        "no zeros",
        "Tidak Cocok, Ada di GL namun tidak ada di Downstream",
    ]


def test_only_reference_columns_are_required(spark):
    ledger_df = create_df(spark, "reference_no long", [(7,)])
    downstream_df = create_df(spark, "nomor_referensi string", [("007",)])
    assert to_multiset(
        compare_extracts(ledger_df, downstream_df).drop("report", "row_no")
    ) == to_multiset(
        [("007", "", "000", "-", "DOWNSTREAM_ONLY"), ("7", "", "000", "-", "GL_ONLY")]
    )
    with pytest.raises(KeyError, match="NOMOR_REFERENSI"):
        compare_extracts(ledger_df, ledger_df)
    with pytest.raises(KeyError, match="REFERENCE_NO"):
        compare_extracts(downstream_df, downstream_df)


def test_null_markers_are_configurable(spark):
    ledger_df = create_df(spark, "reference_no string", [("NA",)])
    downstream_df = create_df(spark, "nomor_referensi string", [("-",)])
    reports_df = compare_extracts(ledger_df, downstream_df, missing_words=["-"])
    assert to_multiset(build_mismatch_list(reports_df)) == to_multiset(
        [("NA", "GL_ONLY"), (None, "DOWNSTREAM_ONLY")]
    )


def test_comparison_ignores_duplicates_row_order_amounts_and_string_casts(
    spark, awkward_dir
):
    tables = ParquetTables(spark, awkward_dir)

    def perturb_extract(df):
        duplicated_df = df.unionByName(
            df.withColumn("amount_debit", lit(1))
        ).repartition(5)
        return duplicated_df.select(
            *(col(name).cast("string").alias(f" {name.title()}") for name in df.columns)
        )

    reports_df = compare_extracts(
        perturb_extract(ledger_rows(tables, DEFAULT_SCOPE)),
        perturb_extract(downstream_rows(tables, DEFAULT_SCOPE)),
    )
    assert to_multiset(reports_df) == to_multiset(
        fetch_sql_rows(awkward_dir, "FROM reports")
    )


def test_writes_both_reports_in_row_order_for_each_batch(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = {"matched": range(300), "mixed": range(200, 500)}
    tables = {
        "staged_ledger": [
            {"batch_id": b, "record_no": n, "reference_no": f"k{n}"}
            for b in keys
            for n in range(300)
        ],
        "staged_downstream": [
            {"batch_id": b, "record_no": -n, "nomor_referensi": f"k{n}"}
            for b in keys
            for n in keys[b]
        ],
    }
    jobs.reconcile_tables(spark, write_tables(tmp_path / "data", tables), str(tmp_path))

    version_dir = tmp_path / "table_reports/version=1"
    _, records = read_csv_folder(
        version_dir / "reports/batch_id=mixed/report=downstream_to_gl"
    )
    assert [record[:2] for record in records] == [
        [str(row_no), f"k{500 - row_no}"] for row_no in range(1, 301)
    ]
    assert read_csv_folder(
        version_dir / "reports/batch_id=matched/report=gl_to_downstream"
    ) == (HEADER, [])
    _, mismatches = read_csv_folder(version_dir / "mismatch_summary/batch_id=mixed")
    assert [key for key, _ in mismatches] == [
        f"k{n}" for n in [*range(499, 299, -1), *range(200)]
    ]
    assert read_csv_folder(version_dir / "mismatch_summary/batch_id=matched") == (
        [HEADER[1], HEADER[5]],
        [],
    )
    assert sorted(read_csv_folder(version_dir / "report_sizes")[1]) == [
        ["matched", "300", "0", "0"],
        ["mixed", "300", "200", "400"],
    ]


def test_rejected_batches_and_overlong_records_are_recorded(
    spark, awkward_dir, tmp_path
):
    jobs.reconcile_snapshot(spark, awkward_dir, str(tmp_path))
    jobs.snapshot_load(spark, awkward_dir, str(tmp_path))

    _, rejected = read_csv_folder(tmp_path / "file_reports/version=1/rejected_batches")
    assert sorted(rejected) == [
        ["files-c", "COLLIDING_NAMES", "OK"],
        ["files-d", "MISSING_FILE", "MISSING_KEY"],
    ]
    overlong = fetch_sql_rows(
        awkward_dir,
        """SELECT file_name, record_no FROM rated_files JOIN delimited_cells USING (file_name)
           WHERE verdict = 'OK' AND len(cells) > len(column_names)""",
    )
    _, quarantined = read_csv_folder(tmp_path / "file_reports/version=1/quarantine")
    assert overlong and to_multiset(
        (file_name, int(record_no)) for file_name, record_no, _ in quarantined
    ) == to_multiset(overlong)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "loaded_files/quarantine/version=1")).drop(
            "record_text"
        )
    ) == to_multiset(overlong)
    assert Path(
        tmp_path / "loaded_files/records/version=1/batch_id=files-a/side=GL"
    ).is_dir()


def test_reconcile_snapshot_filters_by_batch_id(spark, awkward_dir):
    all_batches_df = jobs.reconcile_snapshot(spark, awkward_dir)
    batch_df = jobs.reconcile_snapshot(spark, awkward_dir, batch_id="files-b")
    assert (
        to_multiset(batch_df)
        == to_multiset(all_batches_df.filter("batch_id = 'files-b'"))
        != to_multiset([])
    )
    with pytest.raises(ValueError, match="no staged files"):
        jobs.reconcile_snapshot(spark, awkward_dir, batch_id="unknown")


def test_type_casting_routes_every_row_to_table_or_quarantine(
    spark, awkward_dir, tmp_path
):
    result_df = snapshot_typing(spark, awkward_dir, str(tmp_path))
    typed_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/typed_ledger/{name}/version=1")
        for name in ("rows", "quarantine")
    )
    valid_df = result_df.filter(size("bad_cells") == 0).drop("bad_cells")
    assert to_multiset(typed_df.select(*valid_df.columns)) == to_multiset(valid_df)
    raw_invalid_df = ParquetTables(spark, awkward_dir)["staged_ledger"].join(
        valid_df, ["batch_id", "record_no"], "left_anti"
    )
    assert to_multiset(quarantined_df.drop("bad_cells")) == to_multiset(raw_invalid_df)
