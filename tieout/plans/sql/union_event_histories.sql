SELECT * EXCLUDE (history), history FROM requests
