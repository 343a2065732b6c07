SELECT * REPLACE (nullif(reference_no, '') AS reference_no) FROM reports
