"""Tests for parallel reads of delimited files, checked against Python's csv reader. Malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tests.support import to_multiset
from tieout.plans import jobs
from tieout.sources.delimited import FILE_ORDER_COLUMN, load_delimited
from tieout.sources.records import read_records


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, newline="")
    return str(path)


def random_record(rng, separator):
    def random_field():
        if rng.random() < 0.5:
            return rng.choice(["", "x", "007", " é ", '5" disk', 'a""', "\\"])
        tokens = rng.choices(
            ["a", "\n", "\n", "\r\n", "\r", '""', separator, " ", "振"],
            k=rng.randrange(7),
        )
        return '"' + "".join(tokens) + '"'

    return separator.join(
        random_field() for _ in range(rng.randint(2, 3))
    ) + rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"])


def collect_in_file_order(loaded):
    return loaded.records.orderBy(FILE_ORDER_COLUMN).collect()


@pytest.mark.parametrize(
    ("separator", "splits"), [(";", "60"), (",", "11"), ("\t", "1")]
)
def test_records_and_order_match_sequential_reader(
    spark, configure, tmp_path, separator, splits
):
    configure(
        {
            "spark.sql.files.minPartitionNum": splits,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, expected = random.Random(separator), []
    for name in "abc":
        body = "".join(random_record(rng, separator) for _ in range(120))
        write_file(
            tmp_path / f"{name}.csv",
            "\ufeff\n \r\n"
            + separator.join(["k", '"two\nlines"', "n"])
            + "\r\n"
            + body,
        )
        records = filter(
            None, csv.reader(io.StringIO(body, newline=""), delimiter=separator)
        )
        expected += [
            tuple(field or None for field in [*record, ""][:3]) for record in records
        ]

    loaded = load_delimited(spark, str(tmp_path), separator)
    assert (
        loaded.records.columns[:3] == ["k", "two\nlines", "n"]
        and loaded.record_count == len(expected) == 360
    )
    assert [record[:3] for record in collect_in_file_order(loaded)] == expected


def test_file_with_quoted_line_breaks_is_read_in_parallel(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    # The long note spans entire splits, whose lines look like records and contain no quote to disambiguate them.
    notes = [*["one\ntwo"] * 1000, "7;not a record\n" * 1000, *["\n"] * 1000]
    path = write_file(
        tmp_path / "gl.csv",
        "key;note\n" + "".join(f'{n};"{note}"\n' for n, note in enumerate(notes)),
    )
    records = collect_in_file_order(load_delimited(spark, path, ";"))
    assert [record[:2] for record in records] == [
        (str(n), note) for n, note in enumerate(notes)
    ]
    assert len({record[FILE_ORDER_COLUMN].file_block_start for record in records}) > 5
    assert [record[FILE_ORDER_COLUMN].line_no for record in records[999:1002]] == [
        2000,
        2002,
        3003,
    ]


def test_file_with_cr_line_endings_is_read_in_parallel(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    rng = random.Random(0)
    bodies = {
        "a.csv": "".join(f'{n};"one\rtwo"\r{n};plain\r' for n in range(400)),
        "b.csv": "".join(random_record(rng, ";") for _ in range(300)),
    }
    for name, body in bodies.items():
        write_file(tmp_path / name, '\ufeffkey;"two\nlines";n\r' + body)
    records = filter(
        None,
        csv.reader(io.StringIO("".join(bodies.values()), newline=""), delimiter=";"),
    )
    expected = [
        tuple(field or None for field in [*record, ""][:3]) for record in records
    ]

    actual = collect_in_file_order(
        load_delimited(spark, str(tmp_path), ";", required=["key", "two\nlines"])
    )
    assert [record[:3] for record in actual] == expected
    assert (
        len({record[FILE_ORDER_COLUMN].file_block_start for record in actual[:800]}) > 5
    )


def test_single_line_records_are_not_shuffled_unless_splits_exceed_broadcast_limit(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = write_file(tmp_path / "gl.csv", 'key||note\n1||a|b\n2||"c\n||d"\n')
    broadcast_df, shuffled_df = (
        read_records(spark, path, "||", max_broadcast=limit).body for limit in (1, 0)
    )
    assert (
        "Exchange hash"
        not in broadcast_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(broadcast_df) == to_multiset(shuffled_df) and to_multiset(
        broadcast_df.select("fields")
    ) == to_multiset([(["1", "a|b"],), (["2", '"c\n||d"'],)])


@pytest.mark.parametrize(
    ("last_record", "fault"),
    [
        ("R9;x\n", "ends inside quotes"),
        ('R9;"quoted as it should be"\n', "has a stray quote"),
    ],
)
def test_unclosed_quote_fails_reconciliation(
    spark, configure, tmp_path, last_record, fault
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    header = "REFERENCE_NO;DESCRIPTION\n"
    valid_lines = "R0;plain\n" * 300
    write_file(tmp_path / "gl" / "a.csv", header + valid_lines)
    write_file(
        tmp_path / "gl" / "b.csv",
        header + valid_lines + 'R1;"fee\n' + valid_lines + last_record,
    )
    downstream_path = write_file(tmp_path / "pg.csv", "NOMOR_REFERENSI\nR0\nR9\n")
    with pytest.raises(ValueError, match=rf"b\.csv {fault}.* line 302$"):
        jobs.reconcile_files(
            spark,
            str(tmp_path / "gl"),
            downstream_path,
            output_dir=str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b'key\r"a\rb\r', "ends inside quotes.* line 2$"),
        (b'key\r"a\r"b"\r', "stray quote"),
        (b"key\r\xe9\r", "UTF-8"),
    ],
)
def test_rejects_malformed_file_with_cr_line_endings(spark, tmp_path, content, fault):
    (tmp_path / "gl.csv").write_bytes(content)
    with pytest.raises(ValueError, match=fault):
        read_records(spark, str(tmp_path / "gl.csv"), ";")


def test_rejects_record_exceeding_max_lines(spark, tmp_path):
    path = write_file(tmp_path / "gl.csv", 'key\n"a\nb\nc"\n"a\nb\nc\nd"\n')
    with pytest.raises(ValueError, match="beyond the 2 allowed.* line 5$"):
        read_records(spark, path, ";", max_record_lines=3)


@pytest.mark.parametrize(
    ("content", "fault"),
    [(b"key\ncaf\xe9\n", "UTF-8"), (b"\n \n", "header"), (b"", "header")],
)
def test_rejects_file_with_invalid_encoding_or_missing_header(
    spark, tmp_path, content, fault
):
    (tmp_path / "gl.csv").write_bytes(content)
    with pytest.raises(ValueError, match=fault):
        load_delimited(spark, str(tmp_path / "gl.csv"), ";")


@pytest.mark.parametrize("content", ["", "\ufeff", "\r\n \n"])
def test_empty_file_among_valid_files_fails_reconciliation(spark, tmp_path, content):
    write_file(tmp_path / "gl" / "part 1.csv", "REFERENCE_NO\nR1\n")
    write_file(tmp_path / "gl" / "part 2.csv", content)
    downstream_path = write_file(tmp_path / "pg.csv", "NOMOR_REFERENSI\nR1\nR2\n")
    with pytest.raises(ValueError, match=r"not even a header in \S+/part 2\.csv$"):
        jobs.reconcile_files(
            spark,
            str(tmp_path / "gl"),
            downstream_path,
            output_dir=str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_files_are_read_recursively_in_path_order(spark, tmp_path):
    names = ["a.csv", "late/08/b.csv", "late/c.csv", "value=1/d.csv"]
    for name in [*names, "_temporary/e.csv"]:
        write_file(tmp_path / name, f"key\n{name}\n")
    write_file(tmp_path / "_SUCCESS", "")
    assert [
        record.key
        for record in collect_in_file_order(load_delimited(spark, str(tmp_path), ";"))
    ] == names


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(tmp_path / "a.csv", "Key;Note\n1;one\n")
    write_file(tmp_path / "b.csv", ' NOTE ;;"key"\ntwo;x;2\n')
    write_file(tmp_path / "c.csv", "KEY\n")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b'key\n"3\n"\n4;surplus\n'))
    loaded = load_delimited(spark, str(tmp_path), ";", required=["key"])
    assert loaded.records.columns[:3] == ["Key", "Note", "_c1"]
    assert [row[:3] for row in collect_in_file_order(loaded)] == [
        ("1", "one", None),
        ("2", "two", "x"),
        ("3\n", None, None),
    ]
    assert [row.record_text for row in loaded.overlong.collect()] == ["4;surplus"]


def test_missing_reference_column_error_includes_file_name(spark, tmp_path):
    write_file(tmp_path / "gl" / "a.csv", "REFERENCE_NO\nR1\n")
    write_file(tmp_path / "gl" / "b.csv", "REFERENCE\nR2\n")
    with pytest.raises(KeyError, match=r"lacks the column REFERENCE_NO in \S+/b\.csv"):
        jobs.reconcile_files(
            spark,
            str(tmp_path / "gl"),
            write_file(tmp_path / "pg.csv", "NOMOR_REFERENSI\nR2\n"),
        )
