SELECT *, if(jenis_mutasi = 'D', amount, NULL) AS amount_debit, if(jenis_mutasi = 'C', amount, NULL) AS amount_credit
FROM gl_posting
