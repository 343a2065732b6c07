SELECT userid_create, count(DISTINCT document_id) AS journals,
    count(DISTINCT document_id) FILTER (coalesce(e.reference_no, '') = '') AS keyless_journals,
    count(DISTINCT document_id) FILTER (b.reference_no IS NOT NULL) AS unmatched_journals,
    unmatched_journals / journals AS break_rate
FROM entries e LEFT JOIN breaks b ON e.reference_no = b.reference_no
WHERE side = 'GL'
GROUP BY userid_create
