"""Tests for directories of files with mixed line endings and compression codecs. All files are synthetic."""

import bz2
import gzip
import zlib

import pytest

from tieout.sources import line_ends
from tieout.sources.delimited import FILE_ORDER_COLUMN, load_delimited

COMPRESSORS = {
    "csv": bytes,
    "csv.gz": gzip.compress,
    "csv.bz2": bz2.compress,
    "csv.deflate": zlib.compress,
}
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


def make_csv_bytes(line_ending, num_records):
    return (
        "key;note"
        + line_ending
        + "".join(f'{n};"one\ntwo\rthree"{line_ending}' for n in range(num_records))
    ).encode()


@pytest.mark.parametrize("on_executors", [False, True])
def test_detects_line_ending_per_file(spark, tmp_path, monkeypatch, on_executors):
    if on_executors:
        monkeypatch.setattr(
            line_ends,
            "read_head",
            lambda *_: pytest.fail("a head was read from the session"),
        )
    expected = {"\n": [], "\r": []}
    for name, line_ending in LINE_ENDINGS.items():
        for suffix, compress in COMPRESSORS.items():
            (path := tmp_path / f"{name} part.{suffix}").write_bytes(
                compress(make_csv_bytes(line_ending, 5000))
            )
            expected[line_ending[-1]].append(path.as_uri())
    files = [*expected["\n"], *expected["\r"]]
    assert (
        line_ends.group_files_by_line_ending(
            spark, files, 0 if on_executors else len(files)
        )
        == expected
    )


def test_files_with_different_line_endings_are_splittable(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    for name, line_ending in LINE_ENDINGS.items():
        (tmp_path / f"{name}.csv").write_bytes(make_csv_bytes(line_ending, 200))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(make_csv_bytes("\r", 200)))

    records = (
        load_delimited(spark, str(tmp_path), ";")
        .records.orderBy(FILE_ORDER_COLUMN)
        .collect()
    )
    assert [record[:2] for record in records] == [
        (str(n), "one\ntwo\rthree") for n in range(200)
    ] * 4
    splits = {record[FILE_ORDER_COLUMN][:2] for record in records}
    assert all(
        sum(split_file_no == file_no for split_file_no, _ in splits) > 3
        for file_no in (1, 2, 3)
    )


def test_truncated_compressed_file_raises_with_file_name(spark, tmp_path):
    (tmp_path / "gl.csv.gz").write_bytes(gzip.compress(make_csv_bytes("\n", 200))[:-40])
    with pytest.raises(Exception, match=r"FAILED_READ_FILE.*gl\.csv\.gz"):
        load_delimited(spark, str(tmp_path), ";")
