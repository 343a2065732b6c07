SELECT file_name, record_no, reference_no, reference_no_fwd, branch_code, description, amount_debit, amount_credit
FROM loaded_records
