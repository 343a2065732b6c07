SELECT reference_no,
    list_sort(list(DISTINCT branch_code) FILTER (side = 'GL')) AS gl_branches,
    list_sort(list(DISTINCT branch_code) FILTER (side <> 'GL')) AS downstream_branches,
    list_has_any(gl_branches, downstream_branches) AS overlap
FROM entries
WHERE reference_no <> '' AND branch_code IS NOT NULL
GROUP BY reference_no
HAVING gl_branches <> downstream_branches
