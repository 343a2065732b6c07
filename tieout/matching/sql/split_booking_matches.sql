SELECT a.downstream_reference, a.net_amount, a.gl_reference AS first_gl_reference,
    b.gl_reference AS second_gl_reference,
    count(*) OVER (PARTITION BY a.downstream_reference) AS splits
FROM close_pairs a JOIN close_pairs b ON a.downstream_reference = b.downstream_reference
    AND a.gl_reference < b.gl_reference
WHERE sign(a.gl_amount) = sign(b.gl_amount) AND a.gl_amount + b.gl_amount = a.net_amount
QUALIFY row_number() OVER (PARTITION BY a.downstream_reference ORDER BY a.gl_reference, b.gl_reference) = 1
