WITH months AS (SELECT DISTINCT date_trunc('month', posted_at)::DATE AS month_start FROM all_entries),
filed AS (
    SELECT month_start, side, reference_no
    FROM months JOIN all_entries ON posted_at BETWEEN month_start AND month_start + INTERVAL 1 MONTH
    WHERE side = 'DOWNSTREAM' OR posted_at < month_start + INTERVAL 1 MONTH
)
SELECT month_start, reference_no, min(side) || '_ONLY' AS status
FROM filed
WHERE month_start IN (SELECT month_start FROM filed WHERE side = 'DOWNSTREAM')
GROUP BY month_start, reference_no
HAVING count(DISTINCT side) = 1
