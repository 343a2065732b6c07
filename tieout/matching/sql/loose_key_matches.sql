SELECT loose_key,
    list(reference_no ORDER BY reference_no) FILTER (status = 'GL_ONLY') AS gl_references,
    list(reference_no ORDER BY reference_no) FILTER (status = 'DOWNSTREAM_ONLY') AS downstream_references,
    sum(if(status = 'GL_ONLY', net_amount, -net_amount)) AS net_difference
FROM loose_breaks
GROUP BY loose_key
