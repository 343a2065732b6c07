WITH moved AS (
    SELECT 'GL' AS side, fl_account AS holder, reference_no AS raw_reference,
        coalesce(amount_credit, 0)::DECIMAL(38, 2) - coalesce(amount_debit, 0) AS signed
    FROM journal JOIN journalitem ON fl_journal = journal_no
    WHERE journal_date >= TIMESTAMP '2024-08-01' AND journal_date < TIMESTAMP '2024-09-01'
    UNION ALL
    SELECT 'DOWNSTREAM', product_id, nomor_referensi, CASE jenis_mutasi WHEN 'C' THEN amount WHEN 'D' THEN -amount END
    FROM parsed_requests JOIN gl_posting USING (event_id) JOIN account_created USING (account_id)
    WHERE request_datetime BETWEEN TIMESTAMP '2024-08-01' AND TIMESTAMP '2024-09-01'
),
movements AS (
    SELECT *, count(*) OVER (PARTITION BY side, holder) AS held FROM (
        SELECT DISTINCT side, holder, regexp_replace(raw_reference, padding, '', 'g') AS reference_no, signed
        FROM moved, cleaning WHERE NOT list_contains(missing_words, raw_reference)
    ) WHERE holder IS NOT NULL AND reference_no <> '' AND signed <> 0
)
SELECT p.holder AS product_id, a.holder AS fl_account, count(*) AS shared_movements,
    min(p.held) AS product_movements, min(a.held) AS account_movements,
    row_number() OVER (PARTITION BY p.holder ORDER BY count(*) DESC, a.holder) = 1 AS likeliest
FROM movements p JOIN movements a USING (reference_no, signed)
WHERE p.side = 'DOWNSTREAM' AND a.side = 'GL' GROUP BY p.holder, a.holder
