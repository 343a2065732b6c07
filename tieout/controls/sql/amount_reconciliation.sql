SELECT reference_no,
    sum(debit) FILTER (side = 'GL') AS gl_debit, sum(credit) FILTER (side = 'GL') AS gl_credit,
    sum(debit) FILTER (side <> 'GL') AS downstream_debit, sum(credit) FILTER (side <> 'GL') AS downstream_credit,
    (gl_credit - gl_debit) - (downstream_credit - downstream_debit) AS net_difference,
    CASE
        WHEN gl_debit = downstream_debit AND gl_credit = downstream_credit THEN 'EQUAL'
        WHEN net_difference = 0 THEN 'NET_EQUAL'
        WHEN gl_debit = downstream_credit AND gl_credit = downstream_debit THEN 'SWAPPED'
        ELSE 'DIFFERENT'
    END AS verdict
FROM entries
WHERE reference_no <> ''
GROUP BY reference_no
HAVING count(DISTINCT side) = 2
