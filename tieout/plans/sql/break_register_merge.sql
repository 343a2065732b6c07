WITH first_months AS (
    SELECT reference_no, status, date_trunc('month', first_booked_at)::DATE AS gl_month,
        date_trunc('month', first_requested_at)::DATE AS downstream_month
    FROM timelines WHERE reference_no <> ''
)
SELECT reference_no, least(gl_month, downstream_month) AS opened_month,
    if(downstream_month IS NULL OR gl_month < downstream_month, 'GL_ONLY', 'DOWNSTREAM_ONLY') AS opened_as,
    if(status = 'MATCHED', greatest(gl_month, downstream_month), NULL) AS resolved_month,
    if(status = 'MATCHED', 'RESOLVED', 'OPEN') AS state
FROM first_months
WHERE gl_month IS DISTINCT FROM downstream_month
