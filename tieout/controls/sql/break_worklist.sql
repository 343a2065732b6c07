SELECT * FROM breaks
