SELECT strftime(journal_date, '01-%m-%Y') AS period_start,
    strftime(journal_date + INTERVAL 1 MONTH, '01-%m-%Y') AS period_end, count(*) AS journals
FROM journal
GROUP BY ALL
