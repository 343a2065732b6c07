"""Tests for jobs on real Parquet files whose key column is missing or has a padded or differently cased name."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql_definition, write_tables
from tieout.definitions import get_sql_definition
from tieout.plans import jobs, steps

KEYS = {
    "journal": "reference_no",
    "staged_ledger": "reference_no",
    "staged_downstream": "nomor_referensi",
}
JOBS = [
    jobs.reconcile_tables,
    steps.require_columns,
    steps.normalize_headers,
    jobs.batch_outcomes,
    jobs.downstream_to_gl,
]


def write_modified_tables(folder, transform):
    data_dir = write_tables(folder, generate_edge_case_tables())
    for table_name, key in KEYS.items():
        path = Path(data_dir, f"{table_name}.parquet")
        pq.write_table(transform(pq.read_table(path), key), path)
    return data_dir


@pytest.mark.parametrize("job", JOBS)
def test_missing_key_column_raises_key_error(spark, tmp_path, job):
    data_dir = write_modified_tables(
        tmp_path, lambda table, key: table.drop_columns(key)
    )
    with pytest.raises(KeyError, match="lacks the column"):
        job(spark, data_dir).collect()


@pytest.mark.parametrize(
    "spelling", [" {}\t".format, str.title], ids=["padded", "recased"]
)
@pytest.mark.parametrize("job", JOBS)
def test_key_column_resolution_ignores_case_and_whitespace(
    spark, awkward_dir, tmp_path, job, spelling
):
    data_dir = write_modified_tables(
        tmp_path, lambda table, key: table.rename_columns({key: spelling(key)})
    )
    assert_matches_sql_definition(
        job(spark, data_dir), awkward_dir, get_sql_definition(job)
    )


def test_staged_table_without_branch_column_uses_default_branch(spark, tmp_path):
    data_dir = write_modified_tables(
        tmp_path, lambda table, _: table.drop_columns("branch_code")
    )
    assert {
        row.branch_code for row in jobs.reconcile_tables(spark, data_dir).collect()
    } == {"000"}
