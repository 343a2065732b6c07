SELECT * EXCLUDE (report, status) FROM reports WHERE report = 'downstream_to_gl'
