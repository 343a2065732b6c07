SELECT * FROM journalitem WHERE fl_account = '2112003'
