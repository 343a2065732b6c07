SELECT * FROM table_reports
