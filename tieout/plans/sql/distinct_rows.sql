SELECT DISTINCT reference_no, status FROM reports WHERE status <> 'MATCHED'
