SELECT reference_no, if(bool_or(side = 'GL'), 'GL_ONLY', NULL) AS old_status,
    if(bool_or(side = 'GL'), 'MATCHED', 'DOWNSTREAM_ONLY') AS new_status,
    count(*) FILTER (history = 'event_history_externals') AS added_rows
FROM entries
GROUP BY reference_no
HAVING added_rows > 0 AND count(*) FILTER (history = 'event_history_external') = 0
