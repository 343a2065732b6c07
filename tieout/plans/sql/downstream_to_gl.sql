SELECT * EXCLUDE (report) FROM reports WHERE report = 'downstream_to_gl'
