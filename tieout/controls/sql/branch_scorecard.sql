SELECT if(grouping(branch_code) = 1, 'TOTAL', 'BRANCH') AS scope, branch_code,
    count(*) FILTER (status = 'MATCHED') AS matched_keys,
    count(*) FILTER (status = 'DOWNSTREAM_ONLY') AS downstream_only,
    count(*) FILTER (status = 'GL_ONLY') AS gl_only,
    matched_keys / nullif(count(*), 0) AS match_rate
FROM reports
GROUP BY ROLLUP (branch_code)
