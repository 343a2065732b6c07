SELECT *, count(*) OVER (PARTITION BY gl_reference) AS candidates
FROM candidate_pairs
QUALIFY row_number() OVER (PARTITION BY gl_reference ORDER BY abs(gap_microseconds), downstream_reference) = 1
