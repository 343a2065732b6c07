SELECT fl_journal AS journal_no,
    (SELECT min(journal_date) FROM journal WHERE journal.journal_no = fl_journal) AS journal_date,
    count(*) AS line_count,
    sum(coalesce(amount_debit, 0)) AS total_debit,
    sum(coalesce(amount_credit, 0)) AS total_credit,
    total_debit - total_credit AS difference,
    count(*) FILTER (fl_account = '2112003') > 0 AS on_control_account
FROM journalitem
WHERE fl_journal IS NOT NULL
GROUP BY fl_journal
HAVING total_debit <> total_credit
