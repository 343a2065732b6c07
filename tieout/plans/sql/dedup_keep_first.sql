SELECT reference_no, reference_no_fwd, branch_code, description FROM first_entries WHERE side = 'DOWNSTREAM'
