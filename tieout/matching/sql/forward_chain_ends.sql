WITH RECURSIVE links AS (
    SELECT reference_no, min(forward_key) AS next_reference FROM all_entries
    WHERE reference_no <> '' AND forward_key <> '' AND forward_key <> reference_no GROUP BY reference_no
),
ended AS (
    SELECT reference_no, next_reference AS end_reference, 1::BIGINT AS hops FROM links
    WHERE next_reference NOT IN (SELECT reference_no FROM links)
    UNION ALL
    SELECT links.reference_no, end_reference, hops + 1 FROM links JOIN ended ON next_reference = ended.reference_no
)
SELECT reference_no, next_reference, end_reference, hops, hops IS NULL AS loops
FROM links LEFT JOIN ended USING (reference_no)
