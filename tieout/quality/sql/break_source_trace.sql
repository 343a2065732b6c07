WITH stopped AS (
    SELECT 'DOWNSTREAM_ONLY' AS status, reference_no AS raw_reference, journal_no AS document_id,
        CASE
            WHEN NOT EXISTS (FROM journalitem WHERE fl_journal = journal_no) THEN 1
            WHEN NOT EXISTS (FROM journalitem WHERE fl_journal = journal_no AND fl_account = '2112003') THEN 3
            WHEN journal_date IS NULL THEN 4
            ELSE 5
        END AS stop
    FROM journal
    UNION ALL
    SELECT 'GL_ONLY', nomor_referensi, event_id,
        CASE
            WHEN NOT EXISTS (FROM gl_posting p WHERE p.event_id = r.event_id) THEN 1
            WHEN NOT EXISTS (FROM gl_posting p JOIN account_created USING (account_id)
                WHERE p.event_id = r.event_id) THEN 2
            WHEN NOT EXISTS (FROM gl_posting p JOIN account_created USING (account_id)
                WHERE p.event_id = r.event_id AND product_id IN ('product_a', 'product_b')) THEN 3
            WHEN request_datetime IS NULL THEN 4
            ELSE 5
        END
    FROM parsed_requests r
),
keyed AS (
    SELECT status, document_id, stop, regexp_replace(raw_reference, padding, '', 'g') AS reference_no
    FROM stopped, cleaning WHERE NOT list_contains(missing_words, raw_reference)
)
SELECT reference_no, status,
    coalesce(['NO_DETAIL', 'NO_ACCOUNT', 'OUT_OF_SCOPE', 'UNDATED', 'OUT_OF_PERIOD'][max(stop)], 'ABSENT') AS finding,
    count(stop) AS source_records, first(document_id ORDER BY stop DESC, document_id NULLS LAST) AS document_id
FROM breaks LEFT JOIN keyed USING (reference_no, status) GROUP BY reference_no, status
