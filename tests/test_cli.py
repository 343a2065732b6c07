"""Tests for the command-line interface."""

import pytest

from tests.support import to_multiset, make_transaction_tables, write_tables
from tieout.cli import main


def test_job_runs_with_given_scope_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", make_transaction_tables(booked=["a"], requested=["a"])
    )
    scope_args = ["--period", "2024-8-15", "2024-8-16", "--account", "other"]
    main(
        [
            "mismatch_summary",
            "--data-dir",
            data_dir,
            *scope_args,
            "--save-to",
            str(tmp_path / "result"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        [("a", "DOWNSTREAM_ONLY")]
    )


def test_invalid_date_is_rejected_before_reading_data(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "reconcile_period",
                "--data-dir",
                "unread",
                "--period",
                "2024-02-01",
                "2024-02-30",
            ]
        )
    assert "2024-02-30" in capsys.readouterr().err
