SELECT reference_no FROM entries WHERE side = 'GL' EXCEPT SELECT reference_no FROM entries WHERE side = 'DOWNSTREAM'
