SELECT * FROM journal WHERE journal_date >= TIMESTAMP '2024-08-01' AND journal_date < TIMESTAMP '2024-09-01'
