WITH double_postings AS (
    SELECT reference_no FROM entries
    WHERE side = 'DOWNSTREAM' AND reference_no <> '' AND jenis_mutasi IS NOT NULL AND amount IS NOT NULL
    GROUP BY reference_no, account_id, jenis_mutasi, amount HAVING count(DISTINCT document_id) > 1
),
double_bookings AS (
    SELECT reference_no FROM entries WHERE side = 'GL' AND reference_no <> ''
    GROUP BY reference_no, debit, credit HAVING count(DISTINCT document_id) > 1
)
SELECT reference_no,
    count(DISTINCT document_id) FILTER (side = 'GL') AS journals,
    count(DISTINCT document_id) FILTER (side = 'DOWNSTREAM') AS events,
    reference_no IN (FROM double_postings) AS double_posted,
    reference_no IN (FROM double_bookings) AS double_booked
FROM entries
WHERE reference_no <> ''
GROUP BY reference_no
HAVING journals > 1 OR events > 1
