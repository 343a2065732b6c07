"""Generate a small dataset dominated by edge cases: nulls, duplicates, ties, period boundaries and dirty text.

All content is synthetic, including the malformed payloads and records.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tieout.scope import DEFAULT_SCOPE
from tieout.sources.schemas import (
    DOWNSTREAM_EXTRACT_SCHEMA,
    HISTORY_TABLES,
    LEDGER_EXTRACT_SCHEMA,
)

EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    "na",
    "0",
    "-",
    "007",
    "7",
    "\u00e9",
    "e\u0301",
    "\U0001f600",
    "\uff21",
]
TEXTS = [
    None,
    "",
    "NA",
    " rent ",
    "a;b",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "振込",
]
BRANCHES = ["7", "007", "7", "7", "7", "12", "1204", "-5", "+", " 7", "NA", "", None]
AMOUNTS = [
    *map(
        Decimal,
        ("1", "1", "1", "2", "2", "3", "4", "0.01", "-1", "0", "9999999999999999.99"),
    ),
    None,
]
AMOUNT_CELLS = [
    None,
    "",
    "1.234,56",
    "1234.56",
    ",5",
    "5,",
    "-0,005",
    "\xa07",
    "1,5E+07",
    "nan",
    "1_000",
    "1,2,3",
    "9" * 17,
]
TIME_CELLS = [
    None,
    "NA",
    "2024-05-31 09:30:00",
    " 2024-03-10 02:30:00.25",
    "31/05/2024 09:30",
    "30/02/2024 09:30",
    "2024-5-1",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    "timeout",
    '{"nomor_referensi":"a',
    "{'keterangan':1}",
    '{"a":1} }',
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    *[
        datetime(2024, 8, 1),
        datetime(2024, 8, 15, 23, 55),
        datetime(2024, 8, 15, 23, 55),
        datetime(2024, 9, 1),
    ]
    * 2,
    datetime(2024, 9, 20),
    datetime(2024, 10, 1),
]
OFFSETS = [
    timedelta(minutes=m, microseconds=u)
    for m in (0, 0, 0, 5, 10, -10, 20, 1440)
    for u in (0, 0, 0, 1, -1)
]
BATCH_RUNS = {
    "first": ("2024-03-01", "2024-04-01"),
    "second": ("2024-3-1", "2024-4-1"),
    "007": ("2024-03-01", "2024-04-01"),
    "ledger only": ("2024-03-01", "2024-04-01"),
    "downstream/only": ("2024-05-01", "2024-04-01"),
    "no such day": ("2024-02-01", "2024-02-30"),
    "nothing staged": ("01-06-2024", "2024-07-01\n"),
    "files-a": ("2024-01-01", "2024-02-01"),
}


def _format_csv_record(cells: list[str | None], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


class _RandomDataGenerator(random.Random):
    def key(self) -> str | None:
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_KEYS)
        base_key = "".join(self.choices("abA0-", k=self.randint(2, 5)))
        return (
            self.choice(["", "", "", "\t", "\u3000"])
            + base_key
            + self.choice(["", "", "", " \n", "\x1f"])
        )

    def forward(self) -> str | None:
        return self.key() if self.random() < 0.4 else None

    def moment(self) -> datetime | None:
        return (
            None
            if self.random() < 0.04
            else self.choice(TIMESTAMPS) + self.choice(OFFSETS)
        )

    def document(self, number: int) -> str | None:
        if self.random() < 0.85:
            return str(number)
        return self.choice([None, f"{number} ", f"0{number}", str(number // 9)])

    def payload(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(MALFORMED_PAYLOADS)
        fields = {
            "nomor_referensi": self.key(),
            "nomor_referensi_fwd": self.forward(),
            "keterangan": self.choice(TEXTS),
        }
        fields |= self.choice(
            [
                {},
                {"channel": "atm"},
                {"channel": 7.5},
                {"tags": [], "ok": True},
                {"detail": fields.copy()},
            ]
        )
        prefix = self.choice(
            ["", "", '"nomor_referensi": 12, ', '"Nomor_Referensi": "x", ']
        )
        return (
            "{"
            + prefix
            + json.dumps(fields, ensure_ascii=self.random() < 0.5)[1:]
            + self.choice(["", "", " \n"])
        )

    def cell(self, column: str) -> str | None:
        if "refer" in column:
            return (
                self.forward()
                if "fwd" in column
                else self.choice([*EDGE_CASE_KEYS, *"abcdefghijklmnopqrstuvwxyz"])
            )
        pools = {"amount": AMOUNT_CELLS, "date": TIME_CELLS, "branch": BRANCHES}
        return self.choice(
            next((pool for keyword, pool in pools.items() if keyword in column), TEXTS)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 12)


def _generate_source_tables(
    rng: _RandomDataGenerator, size: int
) -> dict[str, list[dict]]:
    journals = [
        {
            "journal_no": rng.document(number),
            "journal_date": (journal_date := rng.moment()),
            "transaction_date": rng.choice([journal_date, None, rng.moment()]),
            "userid_create": rng.choice([None, "SYS_ATM", "U1", "u1"]),
            "branch_code": rng.choice(BRANCHES),
            "reference_no": rng.key(),
            "reference_no_fwd": rng.forward(),
            "serial_no": f"{number:05d}",
            "description": rng.choice(TEXTS),
        }
        for number in range(size)
    ]
    for journal in journals[::2]:
        journal["reference_no_fwd"] = rng.choice(journals)["reference_no"]
    journal_items = [
        {
            "fl_journal": rng.document(number),
            "fl_account": rng.choice(
                [DEFAULT_SCOPE.account] * 20 + [DEFAULT_SCOPE.account + " ", "1", None]
            ),
            rng.choice(["amount_debit", "amount_credit", "amount_credit"]): rng.choice(
                AMOUNTS
            ),
            "description": rng.choice([*TEXTS, "fee a/c 1"]),
        }
        for number in range(size)
    ]
    products = [*DEFAULT_SCOPE.products * 8, "PRODUCT_A", "product_a ", None]
    accounts = [
        {
            "account_id": account_id,
            "branch_code": rng.choice(BRANCHES),
            "product_id": rng.choice(products),
        }
        for account_id in [*range(30), 1, 2, None]
    ]
    postings = [
        {
            "event_id": rng.document(number),
            "account_id": rng.choice([*range(32), None]),
            "amount": rng.choice(AMOUNTS),
            "jenis_mutasi": rng.choice([*"CCCCCCCCDDDDdX", None]),
        }
        for number in range(size)
    ]
    requests = rng.with_repeats(
        [
            {
                "event_id": rng.document(number),
                "request_datetime": rng.moment(),
                "response_datetime": rng.moment(),
                "request_data": rng.payload(),
            }
            for number in range(size)
        ]
    )
    return {
        "journal": rng.with_repeats(journals),
        "journalitem": rng.with_repeats(journal_items),
        "account_created": rng.with_repeats(accounts),
        "gl_posting": rng.with_repeats(postings),
        **{
            table_name: requests[index::2]
            for index, table_name in enumerate(HISTORY_TABLES)
        },
    }


def _generate_staged_table(
    rng: _RandomDataGenerator, columns: list[str], batch_ids: list[str]
) -> list[dict]:
    row_pool = [{name: rng.cell(name) for name in columns} for _ in range(60)]
    return [
        {"batch_id": batch_id, "record_no": record_no, **rng.choice(row_pool)}
        for batch_id in batch_ids
        for record_no in rng.sample(range(200), 30)
    ]


def _generate_staged_files(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    ledger_columns = LEDGER_EXTRACT_SCHEMA.names
    downstream_columns = DOWNSTREAM_EXTRACT_SCHEMA.names
    layouts = [
        ("files-a", "GL", ";", ledger_columns),
        (
            "files-a",
            "DOWNSTREAM",
            ",",
            [f" {name.title()} " for name in reversed(downstream_columns)],
        ),
        ("files-b", "GL", "|", ["reference_no", "odd|name"]),
        (
            "files-b",
            "DOWNSTREAM",
            "\t",
            ["keterangan", "nomor_referensi", "reference_no"],
        ),
        ("files-c", "GL", ";", [*ledger_columns, " Description"]),
        ("files-c", "DOWNSTREAM", ";", downstream_columns),
        ("files-d", "DOWNSTREAM", ";", ["reference_no"]),
    ]
    files = []
    records = [{"file_name": "unknown.csv", "record_no": 1, "record_text": "a;b"}]
    for batch_id, side, separator, columns in layouts:
        name = f"{side}-{batch_id}.csv"
        header = rng.choice(["", "\ufeff"]) + _format_csv_record(columns, separator)
        files.append(
            {
                "file_name": name,
                "batch_id": batch_id,
                "side": side,
                "field_sep": separator,
                "header_text": header,
            }
        )
        for record_no in rng.sample(range(200), 0 if batch_id == "files-d" else 40):
            cells = [rng.cell(column.lower()) for column in columns]
            variants = [
                _format_csv_record(row, separator)
                for row in [cells] * 9 + [cells[:-1], cells[:1], [*cells, None]]
            ]
            records.append(
                {
                    "file_name": name,
                    "record_no": record_no,
                    "record_text": rng.choice([*variants, "", None]),
                }
            )
    return {"staged_files": files, "staged_records": records}


def generate_edge_case_tables(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    shared_batch_ids = ["first", "second", "007", "no such day", "unlisted"]
    runs = [
        {
            "batch_id": batch_id,
            "start_date": start,
            "end_date": end,
            "requested_at": datetime(2024, 7, 1 + min(index, 1)),
        }
        for index, (batch_id, (start, end)) in enumerate(BATCH_RUNS.items())
    ]
    return {
        **_generate_source_tables(rng, size),
        **_generate_staged_files(rng),
        "batch_runs": runs,
        "staged_ledger": _generate_staged_table(
            rng, LEDGER_EXTRACT_SCHEMA.names, [*shared_batch_ids, "ledger only"]
        ),
        "staged_downstream": _generate_staged_table(
            rng, DOWNSTREAM_EXTRACT_SCHEMA.names, [*shared_batch_ids, "downstream/only"]
        ),
    }
