WITH bad_slots AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, first_requested_at) AS slot, count(*) AS keys,
        count(*) FILTER (gl_rows = 0) AS lost
    FROM timelines WHERE reference_no <> '' AND downstream_rows > 0 GROUP BY slot HAVING 2 * lost > keys
),
starts AS (
    SELECT slot AS window_start FROM bad_slots WHERE slot - INTERVAL 15 MINUTE NOT IN (SELECT slot FROM bad_slots)
)
SELECT window_start, max(slot) + INTERVAL 15 MINUTE AS window_end,
    sum(keys)::BIGINT AS request_keys, sum(lost)::BIGINT AS lost_keys
FROM bad_slots ASOF JOIN starts ON slot >= window_start
GROUP BY window_start
