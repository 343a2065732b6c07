SELECT *
FROM staged_ledger cleaned(
    "BATCH_ID", "RECORD_NO", "JOURNALDATE", "TRANSACTION_DATE", "USERID_CREATE", "JOURNAL_NO", "BRANCH_CODE",
    "REFERENCE_NO", "REFERENCE_NO_FWD", "NOMORSERI", "JURNALDESCRIPTION", "AMOUNT_DEBIT", "AMOUNT_CREDIT",
    "DESCRIPTION")
