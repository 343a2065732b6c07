WITH lags AS (
    SELECT first_requested_at::DATE AS request_date,
        floor((epoch_us(first_booked_at) - epoch_us(first_requested_at)) / 1e6)::BIGINT AS seconds
    FROM timelines WHERE reference_no <> '' AND status = 'MATCHED'
)
SELECT request_date, count(*) AS matched_keys,
    count(*) FILTER (seconds < 0) AS booked_first, count(*) FILTER (seconds > 86400) AS over_one_day,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM lags
GROUP BY request_date
