SELECT j.* RENAME (journal_date AS journaldate, serial_no AS nomorseri, description AS jurnaldescription), i.*
FROM journal j JOIN journalitem i ON fl_journal = journal_no
