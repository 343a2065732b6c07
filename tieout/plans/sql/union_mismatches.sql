SELECT row_number() OVER (ORDER BY report, row_no) AS place, reference_no, status FROM reports WHERE status <> 'MATCHED'
