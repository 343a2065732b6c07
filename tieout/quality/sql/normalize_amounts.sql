WITH parsed AS (
    SELECT batch_id, record_no, amount AS raw_amount,
        regexp_replace(replace(replace(amount, '.', ''), ',', '.'), padding, '', 'g') AS number,
        if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
           try_cast(number AS DECIMAL(18, 2)), NULL) AS value
    FROM staged_downstream, cleaning
)
SELECT batch_id, record_no, raw_amount, coalesce(value, 0) AS amount, value IS NOT NULL AS readable FROM parsed
