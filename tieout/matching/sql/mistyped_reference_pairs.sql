SELECT * FROM mistyped_pairs
