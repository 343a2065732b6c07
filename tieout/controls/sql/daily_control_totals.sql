WITH days AS (
    SELECT day::DATE AS business_date,
        count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side <> 'GL') AS downstream_rows,
        coalesce(sum(credit - debit) FILTER (side = 'GL'), 0) AS gl_net,
        coalesce(sum(credit - debit) FILTER (side <> 'GL'), 0) AS downstream_net
    FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2024-09-01', INTERVAL 1 DAY) calendar(day)
        LEFT JOIN entries ON posted_at::DATE = day::DATE
    GROUP BY day
)
SELECT *, gl_net - downstream_net AS difference,
    sum(gl_net - downstream_net) OVER (ORDER BY business_date) AS running_difference
FROM days
