WITH reruns AS (
    SELECT batch_id,
        lag(batch_id) OVER (PARTITION BY period_start, period_end ORDER BY requested_at, batch_id) AS previous_batch_id
    FROM valid_runs WHERE batch_id IN (SELECT batch_id FROM staged_ledger)
    QUALIFY previous_batch_id IS NOT NULL
),
later AS (SELECT r.batch_id, s.* EXCLUDE (batch_id, record_no) FROM reruns r JOIN staged_ledger s USING (batch_id)),
earlier AS (
    SELECT r.batch_id, s.* EXCLUDE (batch_id, record_no)
    FROM reruns r JOIN staged_ledger s ON s.batch_id = previous_batch_id
),
left_over AS (
    SELECT batch_id, journal_no, count(*) FILTER (added) AS added_rows, count(*) FILTER (NOT added) AS removed_rows
    FROM (SELECT *, true AS added FROM (FROM later EXCEPT ALL FROM earlier)
          UNION ALL
          SELECT *, false FROM (FROM earlier EXCEPT ALL FROM later))
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN NOT EXISTS (FROM earlier WHERE batch_id = o.batch_id AND journal_no IS NOT DISTINCT FROM o.journal_no)
            THEN 'ADDED'
        WHEN NOT EXISTS (FROM later WHERE batch_id = o.batch_id AND journal_no IS NOT DISTINCT FROM o.journal_no)
            THEN 'REMOVED'
        ELSE 'ALTERED'
    END AS change_kind
FROM left_over o
