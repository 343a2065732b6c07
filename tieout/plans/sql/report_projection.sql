SELECT reference_no, reference_no_fwd, branch_code, description, side FROM shaped_entries
