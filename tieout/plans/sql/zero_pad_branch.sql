SELECT journal_no, branch_code,
    regexp_replace(branch_code, '^[+-]?', '\0' || repeat('0', 3 - length(branch_code))) AS padded
FROM journal
