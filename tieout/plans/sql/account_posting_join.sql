SELECT account_id, event_id, amount, jenis_mutasi, branch_code, product_id
FROM gl_posting JOIN account_created USING (account_id)
