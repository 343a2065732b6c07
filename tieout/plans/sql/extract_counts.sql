SELECT (SELECT count(*) FROM ledger) AS gl_rows, (SELECT count(*) FROM downstream) AS downstream_rows
