"""Tests for concatenated extracts. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from tests.support import to_multiset
from tieout.plans.exchange import load_extract, reconcile_loaded
from tieout.sources.delimited import FILE_ORDER_COLUMN, load_delimited
from tieout.sources.records import read_records
from tieout.sources.sections import with_header_ids, detect_repeated_headers
from tieout.terms import DOWNSTREAM, GL

COLUMN_NAMES = ("reference_no", "branch_code", "description")


def write_file(path, content):
    path.write_text(content, newline="")
    return str(path)


def random_csv_text(rng, records):
    """Return CSV text with random column order, header formatting, quoting and line endings."""
    column_order = rng.sample(range(len(COLUMN_NAMES)), len(COLUMN_NAMES))
    buffer = io.StringIO(newline="")
    format_name = rng.choice([str, str.upper, " {} ".format])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter=";",
        quoting=quoting,
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writerows(
        [row[index] for index in column_order]
        for row in [[*map(format_name, COLUMN_NAMES)], *records]
    )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def test_concatenated_files_yield_records_from_all_sections(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    rng, expected = random.Random(0), []
    notes = [
        "fee",
        None,
        "description",
        "see REFERENCE_NO",
        "x\nreference_no;branch_code;description\ny",
    ]
    for name in "ab":
        sizes = rng.choices([0, 1, 5, 60], k=14)
        sections = [
            [(f"R{rng.random()}", "007", rng.choice(notes)) for _ in range(size)]
            for size in sizes
        ]
        write_file(
            tmp_path / f"{name}.csv",
            "".join(random_csv_text(rng, records) for records in sections),
        )
        expected += [record for records in sections for record in records]

    loaded = load_extract(spark, GL, str(tmp_path))
    normalized_df = loaded.records.toDF(
        *(name.strip().lower() for name in loaded.records.columns)
    )
    assert (
        normalized_df.orderBy(FILE_ORDER_COLUMN).select(*COLUMN_NAMES).collect()
        == expected
    )
    assert (loaded.record_count, loaded.overlong_count) == (len(expected), 0)


def test_repeated_header_is_not_reported_as_unmatched_reference(spark, tmp_path):
    ledger_path = write_file(
        tmp_path / "gl.csv", "\ufeffREFERENCE_NO;DESCRIPTION\nR1;fee\n" * 3
    )
    downstream_path = write_file(tmp_path / "pg.csv", "NOMOR_REFERENSI\nR1\nR2\n")
    extracts = load_extract(spark, GL, ledger_path), load_extract(
        spark, DOWNSTREAM, downstream_path
    )
    reports_df, _ = reconcile_loaded(*extracts, str(tmp_path / "out"), "1", None)
    assert to_multiset(reports_df.select("reference_no", "status")) == to_multiset(
        [("R1", "MATCHED"), ("R2", "DOWNSTREAM_ONLY")]
    )
    assert (
        extracts[0].record_count == 3
        and load_delimited(spark, ledger_path, ";").record_count == 5
    )


@pytest.mark.parametrize(
    "line",
    [
        "reference;branch_code;description",
        "R2;7;no line enddescription;reference_no;branch_code",
    ],
)
def test_rejects_embedded_header_with_different_columns_or_no_preceding_newline(
    spark, tmp_path, line
):
    path = write_file(
        tmp_path / "gl.csv", f"{';'.join(COLUMN_NAMES)}\nR1;7;fee\n{line}\nR3;7;fee\n"
    )
    with pytest.raises(ValueError, match=r"gl\.csv has, on line 3, a further header"):
        load_extract(spark, GL, path)


def test_only_header_changes_count_towards_max_changes(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    path = write_file(
        tmp_path / "gl.csv", "key;note\n1;a\n" * 300 + "note;key\nb;2\n" * 200
    )
    records = detect_repeated_headers(
        read_records(spark, path, ";"), [["key", "note"]], ";"
    )
    assert to_multiset(
        with_header_ids(records, max_changes=1).groupBy("id").count().select("count")
    ) == to_multiset([(300,), (200,)])
    with pytest.raises(ValueError, match=r"gl\.csv changes its header over 0 times"):
        with_header_ids(records, max_changes=0)
