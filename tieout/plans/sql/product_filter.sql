SELECT * FROM account_created WHERE product_id IN ('product_a', 'product_b')
