SELECT batch_id, report, row_no, nullif(reference_no, '') AS reference_no, reference_no_fwd, branch_code, description,
    CASE status
        WHEN 'MATCHED' THEN 'Cocok'
        WHEN 'DOWNSTREAM_ONLY' THEN 'Tidak Cocok, Ada di Downstream namun tidak ada di GL'
        ELSE 'Tidak Cocok, Ada di GL namun tidak ada di Downstream'
    END AS status_label
FROM table_reports
