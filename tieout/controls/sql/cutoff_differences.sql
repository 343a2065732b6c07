SELECT *, CASE WHEN first_after IS NULL THEN 'EARLIER' WHEN last_before IS NULL THEN 'LATER' ELSE 'BOTH' END AS timing
FROM cutoff_breaks
