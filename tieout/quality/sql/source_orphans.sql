SELECT kind, orphan_id, count(*) AS row_count
FROM (
    SELECT 'LINE_WITHOUT_JOURNAL' AS kind, fl_journal AS orphan_id
    FROM journalitem ANTI JOIN journal ON fl_journal = journal_no
    UNION ALL
    SELECT 'JOURNAL_WITHOUT_LINE', journal_no FROM journal ANTI JOIN journalitem ON fl_journal = journal_no
    UNION ALL
    SELECT 'POSTING_WITHOUT_ACCOUNT', account_id::VARCHAR FROM gl_posting ANTI JOIN account_created USING (account_id)
    UNION ALL
    SELECT 'POSTING_WITHOUT_REQUEST', event_id FROM gl_posting ANTI JOIN requests USING (event_id)
    UNION ALL
    SELECT 'REQUEST_WITHOUT_POSTING', event_id FROM requests ANTI JOIN gl_posting USING (event_id)
)
GROUP BY ALL
