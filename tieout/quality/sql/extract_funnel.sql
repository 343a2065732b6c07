WITH period_requests AS (
    SELECT * FROM payload_states WHERE request_datetime BETWEEN TIMESTAMP '2024-08-01' AND TIMESTAMP '2024-09-01'
),
fates AS (
    SELECT 'GL' AS side,
        CASE
            WHEN fl_account IS DISTINCT FROM '2112003' THEN 'OTHER_ACCOUNT'
            WHEN NOT EXISTS (FROM journal WHERE journal_no = fl_journal) THEN 'NO_JOURNAL'
            WHEN NOT EXISTS (FROM ledger WHERE journal_no = fl_journal) THEN 'OUT_OF_PERIOD'
            ELSE 'EXTRACTED'
        END AS fate
    FROM journalitem
    UNION ALL
    SELECT 'DOWNSTREAM',
        CASE
            WHEN NOT EXISTS (FROM account_created a WHERE a.account_id = p.account_id) THEN 'NO_ACCOUNT'
            WHEN NOT EXISTS (FROM account_created a WHERE a.account_id = p.account_id
                             AND product_id IN ('product_a', 'product_b')) THEN 'OTHER_PRODUCT'
            WHEN NOT EXISTS (FROM requests r WHERE r.event_id = p.event_id) THEN 'NO_REQUEST'
            WHEN NOT EXISTS (FROM period_requests r WHERE r.event_id = p.event_id) THEN 'OUT_OF_PERIOD'
            WHEN NOT EXISTS (FROM period_requests r WHERE r.event_id = p.event_id AND payload_state <> 'INVALID')
                THEN 'INVALID_JSON'
            ELSE 'EXTRACTED'
        END
    FROM gl_posting p
)
SELECT side, fate, count(*) AS source_rows,
    if(fate = 'EXTRACTED', (SELECT count(*) FROM entries e WHERE e.side = fates.side), 0) AS extract_rows
FROM fates
GROUP BY side, fate
