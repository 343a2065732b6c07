SELECT count(*) FILTER (report = 'downstream_to_gl') AS downstream_report_rows,
    count(*) FILTER (report = 'gl_to_downstream') AS gl_report_rows,
    count(*) FILTER (status <> 'MATCHED') AS mismatches
FROM reports
