SELECT * EXCLUDE (history)
FROM requests
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY response_datetime DESC NULLS LAST, request_datetime DESC NULLS LAST, request_data DESC NULLS LAST) = 1
