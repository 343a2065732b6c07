WITH reruns AS (
    SELECT batch_id,
        lag(batch_id) OVER (PARTITION BY period_start, period_end ORDER BY requested_at, batch_id) AS previous_batch_id
    FROM valid_runs WHERE batch_id IN (SELECT batch_id FROM staged_downstream)
    QUALIFY previous_batch_id IS NOT NULL
),
statuses AS (
    SELECT r.batch_id, previous_batch_id, reference_no,
        max(status) FILTER (t.batch_id = previous_batch_id) AS old_status,
        max(status) FILTER (t.batch_id = r.batch_id) AS new_status
    FROM reruns r JOIN table_reports t ON t.batch_id IN (r.batch_id, previous_batch_id)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN old_status LIKE '%ONLY' AND new_status LIKE '%ONLY' THEN 'MOVED'
        WHEN new_status LIKE '%ONLY' THEN 'RAISED'
        ELSE 'RESOLVED'
    END AS change_kind
FROM statuses
WHERE old_status IS DISTINCT FROM new_status AND (old_status LIKE '%ONLY' OR new_status LIKE '%ONLY')
