WITH sized AS (
    SELECT *, period_start IS NULL OR period_end IS NULL AS invalid,
        (SELECT count(*) FROM staged_ledger s WHERE s.batch_id = r.batch_id) AS gl_rows,
        (SELECT count(*) FROM staged_downstream s WHERE s.batch_id = r.batch_id) AS downstream_rows,
        (SELECT count(*) FROM table_reports s WHERE s.batch_id = r.batch_id AND status <> 'MATCHED') AS unmatched
    FROM dated_runs r
    WHERE batch_id NOT IN (SELECT batch_id FROM staged_files)
)
SELECT batch_id, strftime(period_start, '%d-%m-%Y') AS period_start, strftime(period_end, '%d-%m-%Y') AS period_end,
    gl_rows, downstream_rows, if(invalid OR downstream_rows = 0, NULL, unmatched) AS mismatches,
    CASE
        WHEN invalid THEN 'INVALID_PERIOD'
        WHEN downstream_rows = 0 THEN 'SKIPPED_EMPTY_DOWNSTREAM'
        WHEN unmatched = 0 THEN 'NO_MISMATCHES'
        ELSE 'MISMATCHES'
    END AS outcome
FROM sized
