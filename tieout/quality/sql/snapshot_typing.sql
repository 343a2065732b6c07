WITH stripped AS (
    SELECT batch_id, record_no,
        list_transform([journaldate, amount_debit, amount_credit],
                       lambda cell: if(list_contains(missing_words, cell), NULL,
                           regexp_replace(cell, padding, '', 'g'))) AS cells
    FROM staged_ledger, cleaning
),
typed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(cells[1] AS TIMESTAMP)
            WHEN regexp_full_match(cells[1], '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(cells[1], '%d/%m/%Y %H:%M')
        END AS journaldate,
        list_transform(
            list_transform(cells,
                lambda cell: if(contains(cell, ','), replace(replace(cell, '.', ''), ',', '.'), cell)),
            lambda cell: if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)'),
                            try_cast(cell AS DECIMAL(18, 2)), NULL)) AS amounts
    FROM stripped
)
SELECT batch_id, record_no, journaldate, amounts[2] AS amount_debit, amounts[3] AS amount_credit,
    list_where(['journaldate', 'amount_debit', 'amount_credit'],
               [cells[1] IS NOT NULL AND journaldate IS NULL,
                cells[2] IS NOT NULL AND amounts[2] IS NULL,
                cells[3] IS NOT NULL AND amounts[3] IS NULL]) AS bad_cells
FROM typed
