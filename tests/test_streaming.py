"""Tests that streaming output matches the batch result regardless of micro-batching, input order and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    MID_AUGUST,
    to_multiset,
    fetch_sql_rows,
    make_transaction_tables,
    write_table,
    write_tables,
)
from tieout.sources.clustered import ClusteredTable
from tieout.sources.store import StoredTable
from tieout.streaming import jobs
from tieout.streaming.feeds import STREAMED_TABLES, Inbox
from tieout.streaming.monitors import HourlyTotals

BATCH_QUERIES = {
    jobs.stream_downstream_extract: "SELECT * EXCLUDE (history) FROM all_downstream",
    jobs.stream_request_dedup: """
        SELECT DISTINCT * EXCLUDE (history) FROM requests
        WHERE event_id IS NOT NULL AND request_datetime IS NOT NULL""",
    jobs.stream_reference_status: "FROM timelines",
    jobs.stream_hourly_totals: """
        SELECT side, date_trunc('hour', posted_at), branch_code, count(*), sum(debit), sum(credit)
        FROM all_entries GROUP BY ALL""",
    jobs.stream_overdue_requests: """
        SELECT reference_no, first_requested_at, first_requested_at + INTERVAL 1 DAY AS due, first_booked_at,
            if(gl_rows = 0, 'UNBOOKED', 'BOOKED_LATE')
        FROM timelines
        WHERE reference_no <> '' AND due < (SELECT max(posted_at) FROM all_entries)
            AND (gl_rows = 0 OR first_booked_at > due)""",
}
QUARANTINES = {
    jobs.stream_downstream_extract: (
        "live_extract",
        "payload_state = 'INVALID' AND request_datetime IS NOT NULL",
    ),
    jobs.stream_request_dedup: (
        "distinct_requests",
        "event_id IS NULL OR request_datetime IS NULL",
    ),
}


def write_stream_input(inbox, name, tables):
    for table in STREAMED_TABLES:
        write_table(inbox / table / f"{name}.parquet", table, tables.get(table, []))


@pytest.mark.parametrize("job", BATCH_QUERIES)
def test_stream_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    tables = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    batches = [
        {name: rows[index::3] for name, rows in tables.items()} for index in range(3)
    ]

    def run_stream():
        return job(
            spark,
            awkward_dir,
            Inbox(str(tmp_path / "inbox"), files_per_delivery=1),
            output_dir=str(tmp_path),
        )

    def append_then_fail(
        table, df, label, original_append=StoredTable.append, **metadata
    ):
        original_append(table, df, label, **metadata)
        if label == "delivery-1":
            raise RuntimeError("stopped before the stream recorded its progress")

    write_stream_input(tmp_path / "inbox", "first", batches[0])
    write_stream_input(tmp_path / "inbox", "second", batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(StoredTable, "append", append_then_fail)
        run_stream()
    write_stream_input(tmp_path / "inbox", "third", batches[2])

    assert to_multiset(run_stream()) == to_multiset(
        fetch_sql_rows(awkward_dir, BATCH_QUERIES[job])
    )
    if job in QUARANTINES:
        folder, predicate = QUARANTINES[job]
        quarantined_df = spark.read.parquet(f"{tmp_path}/{folder}/quarantine").select(
            "event_id", "request_data"
        )
        assert to_multiset(quarantined_df) == to_multiset(
            fetch_sql_rows(
                awkward_dir,
                f"SELECT event_id, request_data FROM payload_states WHERE {predicate}",
            )
        )


@pytest.mark.parametrize("job", BATCH_QUERIES)
def test_empty_micro_batch_returns_empty_table_and_restores_session_config(
    spark, empty_dir, tmp_path, job
):
    write_stream_input(tmp_path, "empty", {})
    assert job(spark, empty_dir, Inbox(str(tmp_path))).collect() == []
    assert not [
        key
        for key in spark.conf.getAll
        if "stateStore" in key or "minPartitionSize" in key
    ]


def test_overdue_alert_is_raised_updated_and_cleared(spark, tmp_path):
    due_at = MID_AUGUST + timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    bookings = [
        ("other", due_at),
        (None, due_at + epsilon),
        ("a", due_at + epsilon),
        ("a", due_at),
    ]
    tables = make_transaction_tables(bookings, requested=["a"])
    data_dir = write_tables(tmp_path / "data", tables)
    inbox = tmp_path / "inbox"
    write_stream_input(inbox, "request", {**tables, "journal": []})

    states = []
    for index, journal in enumerate(tables["journal"]):
        write_stream_input(inbox, f"journal-{index}", {"journal": [journal]})
        alerts_df = jobs.stream_overdue_requests(
            spark, data_dir, Inbox(str(inbox)), output_dir=str(tmp_path)
        )
        states.append([row.state for row in alerts_df.collect()])
    assert states == [[], ["UNBOOKED"], ["BOOKED_LATE"], []]


def test_file_missing_key_column_fails_stream_until_replaced(spark, tmp_path):
    tables = make_transaction_tables(["a", "b"], ["a", "b"])
    inbox = tmp_path / "inbox"
    data_dir = write_tables(tmp_path / "data", tables)
    late_file = inbox / "journal" / "day 2 [late].parquet"

    def run_and_collect_statuses():
        status_df = jobs.stream_reference_status(
            spark, data_dir, Inbox(str(inbox)), output_dir=str(tmp_path)
        )
        return dict(status_df.select("reference_no", "status").collect())

    write_stream_input(inbox, "day 1", {**tables, "journal": tables["journal"][:1]})
    assert run_and_collect_statuses() == {"a": "MATCHED", "b": "DOWNSTREAM_ONLY"}
    write_table(late_file, "journal", tables["journal"][1:])
    late_table = pq.read_table(late_file)
    pq.write_table(late_table.drop_columns("reference_no"), late_file)
    with pytest.raises(Exception, match=r"KeyError.*day 2 \[late\]"):
        run_and_collect_statuses()
    pq.write_table(
        late_table.rename_columns(
            [f" {name.upper()}\t" for name in late_table.column_names]
        ),
        late_file,
    )
    assert run_and_collect_statuses() == {"a": "MATCHED", "b": "MATCHED"}


def test_small_micro_batch_reads_small_fraction_of_each_stored_table(
    spark, tmp_path, monkeypatch
):
    references = [f"R{n:06d}" for n in range(60_000)]
    tables = make_transaction_tables(references, references)
    inbox = tmp_path / "inbox"
    data_dir = write_tables(tmp_path / "data", tables)
    read_fractions = {}

    def run_stream():
        return jobs.stream_reference_status(
            spark, data_dir, Inbox(str(inbox)), output_dir=str(tmp_path)
        )

    def record_read_fraction(
        table, keys, original_read_around=ClusteredTable.read_around
    ):
        df = original_read_around(table, keys)
        read_fractions[table.location.rpartition("/")[2]] = (
            df.count() / table.read().count()
        )
        return df

    write_stream_input(
        inbox, "history", {name: rows[:-50] for name, rows in tables.items()}
    )
    run_stream()
    write_stream_input(
        inbox, "news", {name: rows[-51:] for name, rows in tables.items()}
    )
    monkeypatch.setattr(ClusteredTable, "read_around", record_read_fraction)
    assert to_multiset(
        run_stream().groupBy("gl_rows", "downstream_rows").count()
    ) == to_multiset([(1, 1, 59_999), (2, 2, 1)])
    assert all(
        0 < read_fractions[name] < 0.15
        for name in ("gl_posting", "journalitem", "rows")
    )
    assert len(list(tmp_path.glob("reference_status/lookups/*/version=*"))) == 3


def test_micro_batch_join_uses_aqe(spark, awkward_dir, tmp_path, monkeypatch):
    plans = []

    def record_plan(monitor, batch_df, original_aggregate=HourlyTotals._aggregate):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        return original_aggregate(monitor, batch_df)

    monkeypatch.setattr(HourlyTotals, "_aggregate", record_plan)
    write_stream_input(tmp_path, "all", generate_edge_case_tables())
    jobs.stream_hourly_totals(spark, awkward_dir, Inbox(str(tmp_path)))
    assert (
        len(plans) == 1
        and plans[0].startswith("AdaptiveSparkPlan")
        and "Join" in plans[0]
    )


def test_alerts_query_each_stored_table_once_per_micro_batch(
    spark, tmp_path, monkeypatch
):
    tables = make_transaction_tables([("b", MID_AUGUST + timedelta(days=2))], ["a"])
    queried_tables = []

    def record_lookup(table, keys, original_read_around=ClusteredTable.read_around):
        queried_tables.append(table.location.rpartition("/")[2])
        return original_read_around(table, keys)

    monkeypatch.setattr(ClusteredTable, "read_around", record_lookup)
    write_stream_input(tmp_path / "inbox", "all", tables)
    data_dir = write_tables(tmp_path / "data", tables)
    alerts_df = jobs.stream_overdue_requests(
        spark, data_dir, Inbox(str(tmp_path / "inbox"))
    )
    assert to_multiset(alerts_df.select("reference_no", "state")) == to_multiset(
        [("a", "UNBOOKED")]
    )
    assert sorted(queried_tables) == [
        "account_created",
        "gl_posting",
        "journalitem",
        "rows",
        "watch_list",
    ]
