WITH open_breaks AS (
    SELECT min(branch_code) AS branch_code, min(side) || '_ONLY' AS status, sum(credit - debit) AS net_amount,
        DATE '2024-10-01' - min(occurred_at)::DATE AS age
    FROM all_entries WHERE reference_no <> '' AND posted_at < TIMESTAMP '2024-10-01'
    GROUP BY reference_no HAVING count(DISTINCT side) = 1
)
SELECT branch_code, status,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 60 THEN '31-60' ELSE '61+' END AS age_bucket,
    count(*) AS breaks, sum(abs(net_amount)) AS exposure, max(age)::INTEGER AS oldest_days
FROM open_breaks
GROUP BY ALL
