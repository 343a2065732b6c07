SELECT reference_no, credit - debit AS signed_amount,
    count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side <> 'GL') AS downstream_rows,
    abs(gl_rows - downstream_rows) AS surplus_rows, if(gl_rows > downstream_rows, 'GL', 'DOWNSTREAM') AS surplus_side
FROM entries
WHERE reference_no <> ''
GROUP BY reference_no, signed_amount
HAVING gl_rows <> downstream_rows
