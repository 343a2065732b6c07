WITH last_runs AS (
    SELECT * FROM valid_runs WHERE batch_id IN (SELECT batch_id FROM staged_downstream)
    QUALIFY row_number() OVER (PARTITION BY period_start, period_end ORDER BY requested_at DESC, batch_id DESC) = 1
)
SELECT period_start, period_end, batch_id, reference_no, status
FROM last_runs JOIN table_reports USING (batch_id)
WHERE status <> 'MATCHED'
