"""Tests that clustered table lookups return every matching row while skipping most other data."""

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnull

from tests.support import to_multiset, create_df, write_table
from tieout.sources.clustered import ClusteredKeyedTable, ClusteredTable, clustered_copy
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.tables import TABLE_SPECS

SCHEMA = schema_of(key=TEXT, value=INTEGER)
EDGE_CASE_KEYS = [None, "", " ", "é😀", "x" * 500 + "a", "x" * 500 + "b", "\0"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build a table with sequential IDs, a hot key on a third of the rows, and an overlapping second version."""
    clustered_table = ClusteredTable(
        spark, str(tmp_path_factory.mktemp("clustered")), SCHEMA, "key"
    )
    clustered_table.append(
        spark.range(300_000).selectExpr(
            "if(id % 3 = 0, 'hot', string(id + 1000000)) key", "id value"
        ),
        "1",
    )
    clustered_table.append(
        create_df(spark, SCHEMA, [(key, -1) for key in ("1000001", *EDGE_CASE_KEYS)]),
        "2",
    )
    return clustered_table


def read_for_keys(spark, table, *keys):
    return table.read_around(create_df(spark, "key string", [(key,) for key in keys]))


def test_adjacent_key_lookup_skips_most_rows(spark, table):
    lookup_keys = [str(1_000_000 + n) for n in (1, *range(200_000, 201_000))]
    scanned_df = read_for_keys(spark, table, *lookup_keys).drop("version")
    is_lookup_key = col("key").isin(lookup_keys)
    assert to_multiset(scanned_df.filter(is_lookup_key)) == to_multiset(
        table.read().filter(is_lookup_key)
    )
    assert scanned_df.count() < 30_000


def test_lookup_finds_edge_case_keys_and_reads_no_files_for_missing_keys(spark, table):
    assert all(
        key in {row.key for row in read_for_keys(spark, table, key).collect()}
        for key in EDGE_CASE_KEYS
    )
    assert (
        read_for_keys(spark, table, "😀").inputFiles()
        == read_for_keys(spark, table).inputFiles()
        == []
    )


def test_hot_key_is_split_across_parts(spark, table):
    assert max(part.rows for part in table.parts()) < 10_000
    assert read_for_keys(spark, table, "hot").filter("key = 'hot'").count() == 100_000


def test_upserts_match_dict_model_across_compaction_tiers(spark, tmp_path):
    keyed_table, expected = (
        ClusteredKeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], "key", merge_every=2
        ),
        {},
    )
    rng = random.Random(0)
    lookup_keys_df = create_df(
        spark, "key string", [(None,), ("a",), ("b",), ("unknown",)]
    )
    for version in range(1, 8):
        changes = {
            key: rng.choice([None, version, version])
            for key in rng.sample([None, *"abcd"], 3)
        }
        keyed_table.upsert(
            create_df(spark, SCHEMA, changes.items()).withColumn(
                "removed", isnull("value")
            ),
            str(version),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert to_multiset(keyed_table.find(lookup_keys_df)) == to_multiset(
            item for item in expected.items() if item[0] in (None, "a", "b")
        )
        assert len(keyed_table.versions.current_paths()) == version.bit_count()
    assert to_multiset(keyed_table.read()) == to_multiset(expected.items())


def test_clustered_copy_loads_new_files_incrementally_and_rebuilds_on_other_changes(
    spark, tmp_path
):
    source_dir = tmp_path / "daily files"
    source_dir.mkdir()

    def write_postings(filename, *event_ids, mtime):
        write_table(
            source_dir / filename,
            "gl_posting",
            [{"event_id": event_id, "amount": Decimal(1)} for event_id in event_ids],
        )
        os.utime(source_dir / filename, (mtime, mtime))

    def refresh_copy():
        copy = clustered_copy(
            spark,
            TABLE_SPECS["gl_posting"],
            str(source_dir),
            str(tmp_path / "copy"),
            "event_id",
        )
        return (
            "".join(sorted(row.event_id for row in copy.read().collect())),
            len(copy.commits()),
            copy.facts()["rows"],
        )

    assert refresh_copy() == ("", 1, 0)
    write_postings("monday.parquet", "a", "b", mtime=1000)
    assert refresh_copy() == refresh_copy() == ("ab", 2, 2)
    write_postings("tuesday [2].parquet", "c", mtime=2000)
    assert refresh_copy() == ("abc", 3, 1)
    write_postings("monday.parquet", "a", mtime=3000)
    assert refresh_copy() == ("ac", 4, 2)
    write_postings("backdated.parquet", "d", mtime=500)
    assert refresh_copy() == ("acd", 5, 3)
