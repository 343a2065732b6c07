SELECT * FROM reports WHERE EXISTS (FROM downstream)
