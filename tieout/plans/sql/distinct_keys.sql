SELECT DISTINCT side, reference_no FROM entries
