SELECT batch_id, report, row_no, reference_no,
    if(list_contains(column_names, if(status = 'GL_ONLY', 'REFERENCE_NO_FWD', 'NOMOR_REFERENSI_FWD')),
       reference_no_fwd, '') AS reference_no_fwd,
    if(list_contains(column_names, 'BRANCH_CODE'), branch_code, '000') AS branch_code,
    if(list_contains(column_names, if(status = 'GL_ONLY', 'DESCRIPTION', 'KETERANGAN')),
       description, '-') AS description,
    status
FROM staged_reports
WHERE kept_as = 'files'
