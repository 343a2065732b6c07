SELECT reference_no, status, net_amount,
    CASE
        WHEN reference_no IN (SELECT reference_no FROM cutoff_breaks) THEN 'CUTOFF'
        WHEN reference_no IN (SELECT reference_no FROM loose_breaks) THEN 'LOOSE_KEY'
        WHEN reference_no IN (SELECT unnest([gl_reference, downstream_reference]) FROM mistyped_pairs) THEN 'MISTYPED'
        WHEN reference_no IN (SELECT reference_no FROM linked_pairs) THEN 'FORWARDED'
        WHEN reference_no IN (SELECT unnest([gl_reference, downstream_reference]) FROM candidate_pairs)
            THEN 'AMOUNT_TIME'
        ELSE 'UNEXPLAINED'
    END AS explanation
FROM breaks
