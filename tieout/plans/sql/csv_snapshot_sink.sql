SELECT journaldate, transaction_date, nullif(userid_create, '') AS userid_create, nullif(journal_no, '') AS journal_no,
    nullif(branch_code, '') AS branch_code, nullif(reference_no, '') AS reference_no,
    nullif(reference_no_fwd, '') AS reference_no_fwd, nullif(nomorseri, '') AS nomorseri,
    nullif(jurnaldescription, '') AS jurnaldescription, amount_debit, amount_credit,
    nullif(description, '') AS description
FROM ledger
