SELECT * RENAME (journal_date AS journaldate, serial_no AS nomorseri, description AS jurnaldescription) FROM journal
