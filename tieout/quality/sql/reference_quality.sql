SELECT side, branch_code,
    CASE
        WHEN raw_reference IS NULL THEN 'NULL'
        WHEN reference_no IS NULL THEN 'MISSING_WORD'
        WHEN reference_no = '' THEN 'BLANK'
        WHEN reference_no <> raw_reference THEN 'PADDED'
        ELSE 'CLEAN'
    END AS quality,
    count(*) AS row_count, sum(abs(debit) + abs(credit)) AS gross_amount
FROM entries
GROUP BY ALL
