"""Tests for multi-file tables whose files have different schemas. All defects are synthetic."""

import re
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, run_sql, write_tables
from tieout.plans import jobs, steps
from tieout.quality.jobs import stored_column_audit
from tieout.sources import footers
from tieout.sources.layouts import TableSpec
from tieout.sources.schemas import INTEGER, MONEY, TEXT, TIME, schema_of

KEYS = {
    "journal": "reference_no",
    "staged_ledger": "reference_no",
    "staged_downstream": "nomor_referensi",
}
JOBS = [
    jobs.reconcile_tables,
    steps.require_columns,
    steps.normalize_headers,
    jobs.mismatch_summary,
]
TABLE = TableSpec(
    "payments",
    schema_of(key=TEXT, number=INTEGER, amount=MONEY),
    ["key", "number"],
    ids=["key"],
)
MANY_FILES_COUNT = 3 * footers.MAX_DRIVER_FILES


def write_split_tables(directory, changed_file, transform):
    data_dir = write_tables(directory, generate_edge_case_tables())
    for name, key in KEYS.items():
        path = Path(data_dir, f"{name}.parquet")
        table = pq.read_table(path)
        path.unlink()
        path.mkdir()
        for index, part in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]]
        ):
            pq.write_table(
                transform(part, key) if index == changed_file else part,
                path / f"part-{index}.parquet",
            )
    return data_dir


def write_files(directory, files):
    for name, columns in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), directory / name)
    return str(directory)


def make_valid_files(count):
    amount = pa.array([Decimal(1)], pa.decimal128(18, 2))
    return {
        f"{n:03d}.parquet": {"key": [f"k{n}"], "number": [n], "amount": amount}
        for n in range(count)
    }


@pytest.mark.parametrize("changed_file", [0, 1])
@pytest.mark.parametrize("job", JOBS)
def test_missing_key_column_raises_with_file_name(spark, tmp_path, job, changed_file):
    data_dir = write_split_tables(
        tmp_path, changed_file, lambda part, key: part.drop_columns(key)
    )
    with pytest.raises(
        KeyError, match=rf"lacks the column \w+ in \S+/part-{changed_file}\.parquet"
    ):
        job(spark, data_dir)


def test_reads_files_with_schema_drift(spark, tmp_path):
    files = {
        **make_valid_files(1),
        "a [1]{x}*%20.parquet": {
            "NUMBER": pa.array([1], pa.int32()),
            "\ufeffKey ": [7],
            "a.b": ["undeclared"],
        },
        "b.parquet": {
            "amount\n": ["2.50"],
            "number": ["2"],
            "key": pa.array(["007"]).dictionary_encode(),
        },
        "c.parquet": {"key": pa.nulls(1), "number": [3], "x": [1]},
    }
    df = TABLE.read(spark, write_files(tmp_path / "a folder", files))
    assert df.schema == TABLE.schema
    assert to_multiset(df) == to_multiset(
        [("k0", 0, 1), ("7", 1, None), ("007", 2, Decimal("2.50")), (None, 3, None)]
    )


def test_converts_float_ids_to_integer_strings(spark, tmp_path):
    path = write_files(
        tmp_path,
        {
            "a.parquet": {
                "key": [240801123456.0, float("nan"), None],
                "number": [1, 2, 3],
            }
        },
    )
    assert to_multiset(TABLE.read(spark, path)) == to_multiset(
        [("240801123456", 1), (None, 2), (None, 3)]
    )


@pytest.mark.parametrize(
    "key", [pa.array([1.5]), pa.array([2.0**53]), pa.array([2.0**24], pa.float32())]
)
def test_rejects_float_ids_with_possible_precision_loss(spark, tmp_path, key):
    path = write_files(
        tmp_path, {**make_valid_files(1), "lossy.parquet": {"key": key, "number": [1]}}
    )
    with pytest.raises(
        Exception, match=r"key in files like \S+lossy.parquet is no exact whole number"
    ):
        TABLE.read(spark, path).collect()


def test_reads_tz_aware_timestamps_as_utc_regardless_of_session_timezone(
    spark, tmp_path
):
    # Both timestamps are 01:30 in the session time zone because of the DST fall-back transition.
    timestamps = [datetime(2024, 11, 3, hour, 30) for hour in (5, 6)]
    path = write_files(
        tmp_path, {"a.parquet": {"at": [ts.replace(tzinfo=UTC) for ts in timestamps]}}
    )
    assert [
        row.at
        for row in TableSpec("log", schema_of(at=TIME), ["at"])
        .read(spark, path)
        .collect()
    ] == timestamps


def test_reads_timestamps_across_units_and_writers(spark, configure, tmp_path):
    timestamps = [
        datetime(2024, 8, 31, 23, 59, 59, 999_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        None,
    ]
    timestamp_types = [
        pa.timestamp(unit, tz) for unit in ("ms", "us", "ns") for tz in (None, "UTC")
    ]
    files = {
        f"{n}.parquet": {"at": pa.array(timestamps, dtype)}
        for n, dtype in enumerate(timestamp_types)
    }
    nanoseconds = [
        ns and ns + 999
        for ns in pa.array(timestamps, pa.timestamp("ns")).cast("int64").to_pylist()
    ]
    path = write_files(
        tmp_path,
        files | {"finer.parquet": {"at": pa.array(nanoseconds, pa.timestamp("ns"))}},
    )
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    spark.createDataFrame(pa.table(files["3.parquet"])).write.parquet(
        f"{path}/from_spark"
    )
    df = TableSpec("log", schema_of(at=TIME), ["at"]).read(spark, path)
    assert to_multiset(df) == to_multiset([(ts,) for ts in timestamps] * 8)


def test_converts_or_ignores_types_without_spark_equivalent(spark, tmp_path):
    unsigned_types = [pa.uint8(), pa.uint16(), pa.uint32(), pa.uint64()]
    keys = [pa.array([2**dtype.bit_width - 1], dtype) for dtype in unsigned_types]
    keys += [
        pa.array(["7"], dtype)
        for dtype in (pa.string_view(), pa.large_string(), pa.json_())
    ]
    undeclared = {
        "loaded_at": pa.array([1], pa.timestamp("ns")),
        "cut_off": pa.array([1], pa.time64("ns")),
    }
    files = {
        f"{n}.parquet": {"key": key, "number": [n], **undeclared}
        for n, key in enumerate(keys)
    }
    expected = [(str(key[0].as_py()), n) for n, key in enumerate(keys)]
    assert to_multiset(TABLE.read(spark, write_files(tmp_path, files))) == to_multiset(
        expected
    )


def test_partition_column_counts_as_present_and_keeps_leading_zeros(spark, tmp_path):
    files = {"key=007/a.parquet": {"number": [1]}, "key=08/a.parquet": {" Number": [2]}}
    assert to_multiset(
        TABLE.read(spark, write_files(tmp_path / "day=1" / "table", files))
    ) == to_multiset([("007", 1), ("08", 2)])


@pytest.mark.parametrize(
    "folders",
    [("", "late/"), ("07/", "08/"), ("", "day=1/"), ("month=1/", "month=2/day=1/")],
)
def test_reads_and_validates_files_recursively(spark, tmp_path, folders):
    files = {
        folder + name: columns
        for folder, (name, columns) in zip(folders, make_valid_files(2).items())
    }
    uncommitted_files = {
        "_temporary/0/a.parquet": {"other": [1]},
        ".staging/a.parquet": {"other": [1]},
    }
    df = TABLE.read(spark, write_files(tmp_path, files | uncommitted_files))
    assert df.schema == TABLE.schema and to_multiset(df) == to_multiset(
        [("k0", 0, 1), ("k1", 1, 1)]
    )

    write_files(tmp_path, {f"{folders[1]}deeper/keyless.parquet": {"number": [1]}})
    with pytest.raises(KeyError, match=r"key in \S+/deeper/keyless\.parquet"):
        TABLE.read(spark, str(tmp_path))


def test_resolves_column_from_file_or_partition_directory_at_any_depth(spark, tmp_path):
    partition_dirs = [
        "key=0",
        "key=1/day=1",
        "key=2/late/day=1",
        "2024/08/ KEY=3",
        "day=1/key=4/late",
    ]
    files = {
        f"{directory}/key=x.parquet": {"number": [n]}
        for n, directory in enumerate(partition_dirs)
    }
    files |= {
        "a.parquet": {"key": ["5"], "number": [5]},
        "key=6/number=6/a.parquet": {"key": ["overruled"]},
    }
    files |= {"number=7/key=07/a.parquet": {"other": [1]}}
    df = TABLE.read(spark, write_files(tmp_path / "key=above" / "table", files) + "/")
    assert to_multiset(df) == to_multiset([*((str(n), n) for n in range(7)), ("07", 7)])


def test_partition_values_round_trip_and_filters_prune_partitions(spark, tmp_path):
    keys = ["007", "a b", "a+b", "50%", "%41", "a/b=c:d", "x+y/z", "[1]*", None]
    rows = [(key, number) for number, key in enumerate(keys)]
    spark.createDataFrame(rows, "key string, number long").write.parquet(
        str(tmp_path / "table"), partitionBy="key"
    )
    df = TABLE.read(spark, str(tmp_path / "table"))
    assert to_multiset(df) == to_multiset(rows)

    for pruned_file in (tmp_path / "table").glob("key=007/*.parquet"):
        pruned_file.write_bytes(b"no longer readable")
    assert to_multiset(
        df.filter(df.key.isin(keys[1:-1]) | df.key.isNull())
    ) == to_multiset(rows[1:])


def test_rejects_file_with_duplicate_columns(spark, tmp_path):
    files = make_valid_files(2) | {
        "twice.parquet": {"key": ["a"], "KEY ": ["b"], "number": [1]}
    }
    with pytest.raises(
        ValueError, match=r"same cleaned name: KEY in \S+/twice\.parquet"
    ):
        TABLE.read(spark, write_files(tmp_path, files))


def test_predicate_pushdown_and_column_pruning_apply_to_every_layout(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    files = make_valid_files(3) | {
        f"other{n}.parquet": {"Number ": [n], "KEY": ["a"], f"extra{n}": [0]}
        for n in range(3)
    }
    df = (
        TABLE.read(spark, write_files(tmp_path, files))
        .filter("number > 1")
        .select("number")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"(?i)GreaterThan\(`?number ?`?,1\)", plan))
        == plan.count("FileScan")
        == 2
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "Number :bigint",
        "number:bigint",
    ]
    assert to_multiset(df) == to_multiset([(2,), (2,)])


def test_reads_footers_on_executors_above_driver_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        footers,
        "read_footer",
        lambda *_: pytest.fail("a footer was read from the session"),
    )
    files = make_valid_files(MANY_FILES_COUNT) | {
        "020 %41.parquet": {"Key": ["odd"], "number": [-1]}
    }
    df = TABLE.read(spark, write_files(tmp_path, files))
    assert to_multiset(df.drop("amount")) == to_multiset(
        [("odd", -1), *((f"k{n}", n) for n in range(MANY_FILES_COUNT))]
    )

    without_key = {"number": [1]}
    write_files(
        tmp_path,
        {
            "007.parquet": {"key": ["a"]},
            "031.parquet": without_key,
            "040.parquet": without_key,
        },
    )
    with pytest.raises(
        KeyError,
        match=r"number in \S+/007\.parquet; the column key in \S+/031\.parquet and 1 more",
    ):
        TABLE.read(spark, str(tmp_path))


def test_validates_schemas_on_hadoop_only_filesystem(spark, tmp_path):
    write_files(
        tmp_path / "table",
        make_valid_files(MANY_FILES_COUNT) | {"030.parquet": {"number": [1]}},
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.layouts.link./data", tmp_path.as_uri()
    )
    with pytest.raises(
        KeyError, match=r"key in viewfs://layouts/data/table/030\.parquet"
    ):
        TABLE.read(spark, "viewfs://layouts/data/table")


@pytest.mark.parametrize("count", [2, MANY_FILES_COUNT])
def test_truncated_file_raises_with_file_name(spark, tmp_path, count):
    write_files(tmp_path, make_valid_files(count))
    (tmp_path / "001.parquet").write_bytes(
        (tmp_path / "001.parquet").read_bytes()[:-20]
    )
    with pytest.raises(
        ValueError, match=r"001\.parquet does not end in a Parquet footer"
    ):
        TABLE.read(spark, str(tmp_path))


def test_audit_reports_all_schema_mismatches_without_raising(spark, tmp_path):
    valid_columns = {"account_id": [1], "branch_code": ["7"], "product_id": ["p"]}
    files = {
        "a.parquet": valid_columns,
        "b.parquet": {"account_id": ["1"], " Branch_Code": ["7"], "note": ["x"]},
        "c.parquet": {**valid_columns, "PRODUCT_ID": ["q"]},
    }
    write_files(tmp_path / "account_created.parquet", files)
    findings = [
        (*row[1:-1], Path(row.first_file).stem)
        for row in stored_column_audit(spark, str(tmp_path)).collect()
    ]
    assert to_multiset(findings) == to_multiset(
        [
            ("account_id", "account_id", "int64", "AS_DECLARED", False, 2, "a"),
            ("account_id", "account_id", "string", "RETYPED", False, 1, "b"),
            ("branch_code", "branch_code", "string", "AS_DECLARED", False, 2, "a"),
            ("branch_code", " Branch_Code", "string", "RESPELLED", False, 1, "b"),
            ("product_id", "product_id", "string", "AS_DECLARED", False, 1, "a"),
            ("product_id", None, None, "ABSENT", True, 1, "b"),
            ("product_id", "product_id", "string", "REPEATED", True, 1, "c"),
            ("product_id", "PRODUCT_ID", "string", "REPEATED", True, 1, "c"),
            (None, "note", "string", "UNDECLARED", False, 1, "b"),
        ]
    )


def test_audit_columns_match_independent_parquet_reader(spark, awkward_dir):
    query = f"""SELECT parse_filename(file_name, true), name, 'AS_DECLARED'
        FROM parquet_schema('{awkward_dir}/*.parquet') WHERE type IS NOT NULL"""
    audit_df = stored_column_audit(spark, awkward_dir).select(
        "table_name", "stored_name", "finding"
    )
    assert to_multiset(audit_df) == to_multiset(run_sql(awkward_dir, query).fetchall())
