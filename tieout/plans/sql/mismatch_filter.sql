SELECT * FROM reports WHERE status <> 'MATCHED'
