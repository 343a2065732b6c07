WITH keys AS (SELECT DISTINCT side, reference_no FROM entries WHERE posted_at < TIMESTAMP '2024-09-01')
SELECT reference_no, side || '_ONLY' AS status
FROM keys own
WHERE NOT EXISTS (FROM keys other WHERE other.side <> own.side AND other.reference_no = own.reference_no)
