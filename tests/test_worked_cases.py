"""Small hand-computed test cases with an explicit expected row for every verdict, outcome, bucket and change type."""

from datetime import datetime, timedelta
from decimal import Decimal
from json import dumps

import pytest

from tests.support import MID_AUGUST, to_multiset, make_transaction_tables, write_tables
from tieout.controls import jobs as controls
from tieout.learning.jobs import learned_record_linkage
from tieout.matching.jobs import reversal_pairs
from tieout.plans import jobs as plans
from tieout.quality import jobs as quality

JULY = datetime(2024, 7, 9)
SEPTEMBER = datetime(2024, 9, 9)
CONTROL_ACCOUNT = "2112003"
OWN, OTHER_PRODUCT, UNKNOWN = 1, 2, 3


class SourceTablesBuilder:
    """Builds source tables one journal or request at a time. A positive amount is a credit."""

    def __init__(self, spark, data_dir):
        self.tables = make_transaction_tables()
        self.tables["account_created"].append(
            {"account_id": OTHER_PRODUCT, "product_id": "product_c"}
        )
        self.run = lambda job: to_multiset(
            job(spark, write_tables(data_dir, self.tables))
        )

    def book(
        self, reference, *amounts, at=MID_AUGUST, account=CONTROL_ACCOUNT, **overrides
    ):
        journal_no = f"J{len(self.tables['journal'])}"
        self.tables["journal"].append(
            {
                "journal_no": journal_no,
                "journal_date": at,
                "reference_no": reference,
                **overrides,
            }
        )
        for amount in map(Decimal, amounts):
            column = "amount_credit" if amount > 0 else "amount_debit"
            self.tables["journalitem"].append(
                {"fl_journal": journal_no, "fl_account": account, column: abs(amount)}
            )

    def post(self, reference, *amounts, at=MID_AUGUST, account=OWN, **overrides):
        request_log = self.tables["event_history_external"]
        event_id = f"E{len(request_log)}"
        payload = dumps({"nomor_referensi": reference})
        request_log.append(
            {
                "event_id": event_id,
                "request_datetime": at,
                "request_data": payload,
                **overrides,
            }
        )
        for amount in map(Decimal, amounts):
            posting = {
                "event_id": event_id,
                "account_id": account,
                "amount": abs(amount),
            }
            self.tables["gl_posting"].append(
                {**posting, "jenis_mutasi": "C" if amount > 0 else "D"}
            )

    def stage(self, batch_id, ledger_rows, downstream_rows):
        run = {
            "batch_id": batch_id,
            "start_date": "2024-3-1",
            "end_date": "2024-04-01",
            "requested_at": JULY,
        }
        self.tables.setdefault("batch_runs", []).append(run)
        for name, rows in (
            ("staged_ledger", ledger_rows),
            ("staged_downstream", downstream_rows),
        ):
            staged_rows = (
                {"batch_id": batch_id, "record_no": index, **row}
                for index, row in enumerate(rows)
            )
            self.tables.setdefault(name, []).extend(staged_rows)


@pytest.fixture
def books(spark, tmp_path):
    return SourceTablesBuilder(spark, tmp_path)


def test_amount_reconciliation_assigns_verdicts(books):
    cases = {
        "same": ([5, -2], [2, 3, -2]),
        "net": ([7, -2], [5]),
        "swap": ([5], [-5]),
        "cent": (["5.01"], [5]),
    }
    for key, (gl_amounts, downstream_amounts) in cases.items():
        books.book(key, *gl_amounts)
        books.post(key, *downstream_amounts)
    books.book("alone", 1)
    assert books.run(controls.amount_reconciliation) == to_multiset(
        [
            ("same", 2, 5, 2, 5, 0, "EQUAL"),
            ("net", 2, 7, 0, 5, 0, "NET_EQUAL"),
            ("swap", 0, 5, 5, 0, 10, "SWAPPED"),
            ("cent", 0, Decimal("5.01"), 0, 5, Decimal("0.01"), "DIFFERENT"),
        ]
    )


def test_statement_items_and_affected_accounts(books):
    for key, amount in (("same", 5), ("less", 7), ("booked", -3), ("NA", 100)):
        books.book(key, amount)
    for key, *amounts in (("same", 2, 3), ("less", 6), ("lost", 20, -8), (" ", 1)):
        books.post(key, *amounts)
    assert books.run(controls.reconciliation_statement) == to_multiset(
        [
            ("MATCHED_EQUAL", 1, 1, 2, 5, 5, 0),
            ("MATCHED_DIFFERENT", 1, 1, 1, 7, 6, 1),
            ("GL_ONLY", 1, 1, 0, -3, 0, -3),
            ("DOWNSTREAM_ONLY", 1, 0, 2, 0, 12, -12),
            ("NO_USABLE_KEY", 2, 1, 1, 100, 1, 99),
        ]
    )
    assert books.run(controls.affected_accounts) == to_multiset(
        [(OWN, 1, 2, 12, MID_AUGUST, MID_AUGUST)]
    )


def test_extract_funnel_counts_rows_by_outcome(books):
    books.book("a", 1, 2)
    books.book("a", journal_no="J0")
    books.book("b", 1, account=f"{CONTROL_ACCOUNT} ")
    books.book("c", 1, journal_no=None)
    books.book("d", 1, at=datetime(2024, 9, 1))
    books.post("a", 1, at=datetime(2024, 9, 1))
    books.post("b", 1, account=UNKNOWN)
    books.post("c", 1, account=OTHER_PRODUCT)
    books.post("d", 1, event_id=None)
    books.post("e", 1, at=JULY)
    books.post("f", 1, 2, request_data="{")
    drop_counts = {
        "NO_ACCOUNT": 1,
        "OTHER_PRODUCT": 1,
        "NO_REQUEST": 1,
        "OUT_OF_PERIOD": 1,
        "INVALID_JSON": 2,
    }
    assert books.run(quality.extract_funnel) == to_multiset(
        [
            ("GL", "EXTRACTED", 2, 4),
            *(
                ("GL", reason, 1, 0)
                for reason in ("OTHER_ACCOUNT", "NO_JOURNAL", "OUT_OF_PERIOD")
            ),
            ("DOWNSTREAM", "EXTRACTED", 1, 1),
            *(
                ("DOWNSTREAM", reason, row_count, 0)
                for reason, row_count in drop_counts.items()
            ),
        ]
    )


def test_open_break_aging_bucket_boundaries(books):
    closing_date = datetime(2024, 10, 1)
    for days in (1, 7, 8, 30, 31, 60, 61):
        books.book(
            f"open{days}",
            -days,
            at=closing_date - timedelta(days=days),
            branch_code="7",
        )
    books.post("open1", -1, at=closing_date)
    books.book("closed", 9, at=JULY)
    books.post("closed", 9, at=SEPTEMBER)
    buckets = [
        ("0-7", 2, 8, 7),
        ("8-30", 2, 38, 30),
        ("31-60", 2, 91, 60),
        ("61+", 1, 61, 61),
    ]
    assert books.run(controls.open_break_aging) == to_multiset(
        ("007", "GL_ONLY", *bucket) for bucket in buckets
    )


def test_outage_windows_merge_consecutive_failing_slots(books):
    def at_minute(minute):
        return datetime(2024, 8, 15, 23, 45) + timedelta(minutes=minute)

    for minute, is_missing in (
        (0, True),
        (15, True),
        (16, True),
        (29, False),
        (30, True),
        (31, False),
        (60, True),
    ):
        books.post(f"r{minute}", 1, at=at_minute(minute))
        books.book(None if is_missing else f"r{minute}", 1)
    assert books.run(controls.outage_windows) == to_multiset(
        [(at_minute(0), at_minute(30), 4, 3), (at_minute(60), at_minute(75), 1, 1)]
    )


def test_cutoff_differences_classify_timing(books):
    for key, times in {
        "early": [JULY],
        "late": [SEPTEMBER],
        "both": [JULY, SEPTEMBER],
        "lost": [],
    }.items():
        books.book(key, 1)
        for time in times:
            books.post(key, 1, at=time)
    assert books.run(controls.cutoff_differences) == to_multiset(
        [
            ("early", "GL_ONLY", JULY, None, "EARLIER"),
            ("late", "GL_ONLY", None, SEPTEMBER, "LATER"),
            ("both", "GL_ONLY", JULY, SEPTEMBER, "BOTH"),
        ]
    )


def test_pairs_reversals_with_originals(books):
    books.book("sale", 8, 2)
    books.post("sale", 10)
    books.book("undo", -10, reference_no_fwd=" sale ")
    books.book("redo", 10, at=SEPTEMBER, reference_no_fwd="undo")
    books.book("too early", -10, at=JULY, reference_no_fwd="sale")
    books.book("too little", -9, reference_no_fwd="sale")
    assert books.run(reversal_pairs) == to_multiset(
        [("undo", "sale", 10, False, True), ("redo", "undo", -10, False, False)]
    )


def test_detects_changes_between_reruns(books):
    def stage_batch(batch_id, journals, downstream_keys):
        ledger_rows = [
            {"journal_no": journal_no, "reference_no": key}
            for journal_no, key in journals.items()
        ]
        books.stage(
            batch_id, ledger_rows, [{"nomor_referensi": key} for key in downstream_keys]
        )

    stage_batch(
        "1",
        {"J1": "resolved", "J2": "moved", "J3": "raised", "J4": "stays"},
        ["raised"],
    )
    stage_batch(
        "2",
        {"J1": "resolved", "J3": "stays", "J4": "stays", "J5": "stays"},
        ["resolved", "moved", "raised"],
    )
    assert books.run(plans.rerun_differences) == to_multiset(
        [
            ("2", "1", "resolved", "GL_ONLY", "MATCHED", "RESOLVED"),
            ("2", "1", "moved", "GL_ONLY", "DOWNSTREAM_ONLY", "MOVED"),
            ("2", "1", "raised", "MATCHED", "DOWNSTREAM_ONLY", "RAISED"),
        ]
    )
    assert books.run(plans.snapshot_row_changes) == to_multiset(
        [
            ("2", "J2", 0, 1, "REMOVED"),
            ("2", "J3", 1, 1, "ALTERED"),
            ("2", "J5", 1, 0, "ADDED"),
        ]
    )


def test_break_source_trace_reports_root_causes(books):
    for key in ("absent", "bare", "homeless", "foreign", "undated", "late"):
        books.book(key, 1)
    books.post("bare")
    books.post("homeless", 1, account=UNKNOWN)
    books.post("foreign", 1, account=OTHER_PRODUCT)
    books.post("undated", 1, at=None)
    books.post("late")
    books.post(" late", 1, at=SEPTEMBER)
    books.post("misbooked", 1)
    books.book("misbooked", 1, account="1")
    assert books.run(quality.break_source_trace) == to_multiset(
        [
            ("absent", "GL_ONLY", "ABSENT", 0, None),
            ("bare", "GL_ONLY", "NO_DETAIL", 1, "E0"),
            ("homeless", "GL_ONLY", "NO_ACCOUNT", 1, "E1"),
            ("foreign", "GL_ONLY", "OUT_OF_SCOPE", 1, "E2"),
            ("undated", "GL_ONLY", "UNDATED", 1, "E3"),
            ("late", "GL_ONLY", "OUT_OF_PERIOD", 2, "E5"),
            ("misbooked", "DOWNSTREAM_ONLY", "OUT_OF_SCOPE", 1, "J6"),
        ]
    )


def test_control_account_discovery_selects_best_match_per_product(books):
    books.post("a", 5, 5, 6, 7)
    books.post("b", -2, account=OTHER_PRODUCT)
    books.book("a", 5, 6, -7)
    books.book("a", 5, account="9")
    for account in ("9", "8"):
        books.book("b", -2, 0, account=account)
    assert books.run(quality.control_account_discovery) == to_multiset(
        [
            ("product_a", CONTROL_ACCOUNT, 2, 3, 3, True),
            ("product_a", "9", 1, 3, 2, False),
            ("product_c", "8", 1, 1, 1, True),
            ("product_c", "9", 1, 1, 2, False),
        ]
    )


def test_record_linkage_matches_nearest_event_regardless_of_lag(books):
    for amount, lag in ((11, timedelta(hours=9)), (12, timedelta(days=-20))):
        books.post("unknown", amount, at=SEPTEMBER - lag)
        books.post("farther", amount, at=SEPTEMBER - 2 * lag)
        books.book(None, amount, at=SEPTEMBER, branch_code="7")
    books.book(None, 13, at=SEPTEMBER, branch_code="7")
    assert {row[:2] for row in books.run(learned_record_linkage)} == {
        ("J0", "E0"),
        ("J1", "E2"),
        ("J2", None),
    }
