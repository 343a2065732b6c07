"""Tests for stored tables, the shared scratch folder and delimited files."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import isnull, raise_error

from tests.support import to_multiset, create_df, read_csv_folder
from tieout.sources.delimited import read_delimited, write_delimited
from tieout.sources.files import Folder
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.scratch import new_scratch_folder, workspace
from tieout.sources.store import KeyedTable, StoredTable

SCHEMA = schema_of(key=TEXT, value=INTEGER)


def test_replace_with_empty_df_clears_table_without_deleting_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == [] and table.facts() is None
    table.replace(create_df(spark, SCHEMA, [("007", 1), ("a/b", 2)]), note="first")
    assert to_multiset(table.read()) == to_multiset(
        [("007", 1), ("a/b", 2)]
    ) and table.facts() == {"note": "first", "rows": 2}
    files = set(tmp_path.rglob("*"))
    table.replace(create_df(spark, SCHEMA, []))
    assert table.read().collect() == [] and table.read().columns == SCHEMA.names
    assert files <= set(tmp_path.rglob("*"))
    assert table.superseded_paths() == [f"{tmp_path}/version=1"]


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.replace(df)
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("long"))
        )
    assert to_multiset(table.read()) == to_multiset(df)


def test_append_is_idempotent_per_label_even_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    for _ in range(2):
        for label in ("a/1.x", "b", "a/1.x"):
            table.append(create_df(spark, SCHEMA, [(label, 1)]), label)
        table.compact()
    assert (
        to_multiset(table.read()) == to_multiset([("a/1.x", 1), ("b", 1)])
        and len(table.current_paths()) == 1
    )


def test_appends_are_compacted_to_limit_active_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, merge_every=3)
    rows = [("a", n) for n in range(13)]
    version_counts = []
    for row in rows + rows[:2]:
        table.append(create_df(spark, SCHEMA, [row]), str(row))
        version_counts.append(len(table.current_paths()))
    assert to_multiset(table.read()) == to_multiset(rows) and version_counts == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
        3,
        2,
        3,
        3,
        3,
    ]


def test_workspace_deletes_scratch_tables_and_restores_config_on_exit(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    first, second = workspace(spark), workspace(spark)
    df = first.__enter__()(create_df(spark, SCHEMA, [("a", 1)]))
    second.__enter__()
    files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
    assert to_multiset(df) == to_multiset([("a", 1)]) and all(map(Path.exists, files))
    first.__exit__(None, None, None)
    second.__exit__(None, None, None)
    assert (
        not any(map(Path.exists, files))
        and spark.conf.get(config_key) == original_value
    )


def test_upserts_survive_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2),
        {},
    )
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": None, None: 2},
        {"b": None, "c": 3},
        {"a": 4},
        {"c": 5, "unknown": None},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_df(spark, SCHEMA, changes.items()).withColumn(
                "removed", isnull("value")
            ),
            str(batch_id),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(table.versions.current_paths()) <= 2
    table.upsert(create_df(spark, SCHEMA, batches[0].items()), "0")
    assert to_multiset(table.read()) == to_multiset(expected.items())


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first")


def _mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    assert new_scratch_folder(
        _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(_mock_cluster_session({}), "x")


def test_delimited_file_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "a;b",
        '"',
        'a""b',
        "\\",
        '\\"',
        " a ",
        "\t",
        "a\rb",
        "a\r\nb",
        "\n",
        "#a",
        "007",
        "NA",
        "null",
        "振込",
    ]
    rows = [
        (datetime(2024, 3, 10, 2, 30, 0, 1), text, Decimal("-9999999999999999.99"))
        for text in texts
    ]
    df = create_df(spark, "time timestamp_ntz, text string, amount decimal(18,2)", rows)
    write_delimited(df, str(tmp_path / "out"), ";", byte_order_mark=True)

    assert to_multiset(
        read_delimited(spark, str(tmp_path / "out"), ";", df.schema)
    ) == to_multiset(rows)
    assert all(
        path.read_bytes().startswith(b"\xef\xbb\xbftime;")
        for path in Path(tmp_path / "out").glob("part-*")
    )
    assert [record[1] for record in read_csv_folder(tmp_path / "out", ";")[1]] == texts


def test_external_files_are_read_as_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'\xef\xbb\xbfKey,Note\r\n007,"a,""b""\nc"\r\n1.50,\r\n'
    )
    df = read_delimited(spark, str(tmp_path / "in.csv"), ",")
    assert df.dtypes == [("Key", "string"), ("Note", "string")]
    assert to_multiset(df) == to_multiset([("007", 'a,"b"\nc'), ("1.50", None)])
