WITH members AS (
    SELECT history, request_datetime, member_names, member_values, unnest(list_distinct(member_names)) AS member_name
    FROM payload_members
)
SELECT history, member_name,
    CASE json_type(member_values[list_position(member_names, member_name)])
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE 'null'
    END AS value_type,
    count(*) AS requests, min(request_datetime) AS first_seen, max(request_datetime) AS last_seen
FROM members
GROUP BY ALL
