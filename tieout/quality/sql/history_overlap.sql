WITH events AS (
    SELECT event_id,
        count(*) FILTER (history = 'event_history_external') AS first_log_rows,
        count(*) FILTER (history = 'event_history_externals') AS second_log_rows,
        count(DISTINCT (request_datetime, response_datetime, request_data)) AS versions,
        (SELECT count(*) FROM gl_posting p WHERE p.event_id = r.event_id) AS postings
    FROM requests r WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
)
SELECT *, postings * (first_log_rows + second_log_rows - 1) AS surplus_rows FROM events
