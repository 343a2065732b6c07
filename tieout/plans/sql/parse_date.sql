SELECT batch_id, record_no, journaldate,
    try_cast(regexp_extract(journaldate, '^(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE) AS booking_date
FROM staged_ledger
