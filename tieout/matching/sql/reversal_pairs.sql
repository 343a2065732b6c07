WITH booked AS (
    SELECT reference_no, sum(credit - debit) FILTER (side = 'GL') AS net,
        min(posted_at) FILTER (side = 'GL') AS booked_at,
        bool_or(side = 'DOWNSTREAM') AS posted
    FROM all_entries WHERE reference_no <> '' GROUP BY reference_no
)
SELECT DISTINCT r.reference_no AS reversal_reference, o.reference_no AS original_reference, o.net AS original_net,
    r.posted AS reversal_downstream, o.posted AS original_downstream
FROM all_entries e JOIN booked r ON r.reference_no = e.reference_no JOIN booked o ON o.reference_no = e.forward_key
WHERE e.side = 'GL' AND r.net <> 0 AND r.net + o.net = 0 AND r.booked_at >= o.booked_at
