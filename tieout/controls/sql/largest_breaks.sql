SELECT branch_code,
    (row_number() OVER (PARTITION BY branch_code ORDER BY abs(net_amount) DESC, reference_no))::INTEGER AS break_rank,
    reference_no, status, net_amount,
    abs(net_amount)::DOUBLE / nullif(sum(abs(net_amount)) OVER (PARTITION BY branch_code), 0)::DOUBLE AS exposure_share
FROM breaks
QUALIFY break_rank <= 10
