"""Declared schemas of the source tables and the two extracts. All columns are nullable and rows may be duplicated.

Some names are Indonesian: ``nomor_referensi`` is the reference number, ``jenis_mutasi`` the posting direction,
``keterangan`` the description and ``nomorseri`` the serial number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
BYTES = BinaryType()
TEXT_LIST = ArrayType(TEXT)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas, followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_string_schema(schema: StructType) -> StructType:
    return schema_of(**dict.fromkeys(schema.names, TEXT))


REQUEST_SCHEMA = schema_of(
    event_id=TEXT, request_datetime=TIME, response_datetime=TIME, request_data=TEXT
)
LOGGED_REQUEST_SCHEMA = schema_of(REQUEST_SCHEMA, history=TEXT)

LEDGER_EXTRACT_SCHEMA = schema_of(
    journaldate=TIME,
    transaction_date=TIME,
    userid_create=TEXT,
    journal_no=TEXT,
    branch_code=TEXT,
    reference_no=TEXT,
    reference_no_fwd=TEXT,
    nomorseri=TEXT,
    jurnaldescription=TEXT,
    amount_debit=MONEY,
    amount_credit=MONEY,
    description=TEXT,
)
DOWNSTREAM_ROW_SCHEMA = schema_of(
    request_datetime=TIME,
    response_datetime=TIME,
    event_id=TEXT,
    account_id=INTEGER,
    branch_code=TEXT,
    amount=MONEY,
    jenis_mutasi=TEXT,
    nomor_referensi=TEXT,
    nomor_referensi_fwd=TEXT,
    keterangan=TEXT,
    amount_debit=MONEY,
    amount_credit=MONEY,
)
DOWNSTREAM_EXTRACT_SCHEMA = schema_of(
    DOWNSTREAM_ROW_SCHEMA, reference_no=TEXT, reference_no_fwd=TEXT
)

STAGED_RECORD_ID_SCHEMA = schema_of(batch_id=TEXT, record_no=INTEGER)

# The downstream system keeps two request logs, which overlap.
HISTORY_TABLES = ("event_history_external", "event_history_externals")

LEDGER_TABLES = ("journal", "journalitem")
DOWNSTREAM_TABLES = ("account_created", "gl_posting", *HISTORY_TABLES)

TABLE_SCHEMAS = {
    "journal": schema_of(
        journal_no=TEXT,
        journal_date=TIME,
        transaction_date=TIME,
        userid_create=TEXT,
        branch_code=TEXT,
        reference_no=TEXT,
        reference_no_fwd=TEXT,
        serial_no=TEXT,
        description=TEXT,
    ),
    "journalitem": schema_of(
        fl_journal=TEXT,
        fl_account=TEXT,
        amount_debit=MONEY,
        amount_credit=MONEY,
        description=TEXT,
    ),
    "account_created": schema_of(account_id=INTEGER, branch_code=TEXT, product_id=TEXT),
    "gl_posting": schema_of(
        event_id=TEXT, account_id=INTEGER, amount=MONEY, jenis_mutasi=TEXT
    ),
    **dict.fromkeys(HISTORY_TABLES, REQUEST_SCHEMA),
    "batch_runs": schema_of(
        batch_id=TEXT, start_date=TEXT, end_date=TEXT, requested_at=TIME
    ),
    "staged_ledger": schema_of(
        STAGED_RECORD_ID_SCHEMA, _to_string_schema(LEDGER_EXTRACT_SCHEMA)
    ),
    "staged_downstream": schema_of(
        STAGED_RECORD_ID_SCHEMA, _to_string_schema(DOWNSTREAM_EXTRACT_SCHEMA)
    ),
    "staged_files": schema_of(
        file_name=TEXT, batch_id=TEXT, side=TEXT, field_sep=TEXT, header_text=TEXT
    ),
    "staged_records": schema_of(file_name=TEXT, record_no=INTEGER, record_text=TEXT),
    "clearing_entries": schema_of(
        entry_id=INTEGER,
        side=TEXT,
        posted_at=TIME,
        branch_code=TEXT,
        reference_no=TEXT,
        reference_no_fwd=TEXT,
        description=TEXT,
        amount_debit=MONEY,
        amount_credit=MONEY,
    ),
}

# Comparing a staged extract requires only its record ID and reference. Every other table requires all its columns.
REQUIRED_COLUMNS = {name: schema.names for name, schema in TABLE_SCHEMAS.items()} | {
    "staged_ledger": [*STAGED_RECORD_ID_SCHEMA.names, "reference_no"],
    "staged_downstream": [*STAGED_RECORD_ID_SCHEMA.names, "nomor_referensi"],
}

# Identifier columns are compared for equality, so they must not lose precision.
ID_COLUMNS = frozenset(
    "account_id batch_id branch_code entry_id event_id fl_account fl_journal journal_no nomor_referensi "
    "nomor_referensi_fwd nomorseri record_no reference_no reference_no_fwd serial_no".split()
)
