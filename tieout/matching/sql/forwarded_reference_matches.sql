SELECT reference_no, status, min(partner) AS partner_reference, count(*) > 1 AS ambiguous
FROM linked_pairs
GROUP BY reference_no, status
