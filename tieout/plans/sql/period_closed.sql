SELECT * EXCLUDE (history), history FROM requests
WHERE request_datetime BETWEEN TIMESTAMP '2024-08-01' AND TIMESTAMP '2024-09-01'
