SELECT account_id, count(DISTINCT reference_no) AS breaks, count(*) AS row_count, sum(credit - debit) AS net_amount,
    min(posted_at) AS first_requested_at, max(posted_at) AS last_requested_at
FROM entries SEMI JOIN downstream_breaks USING (reference_no)
GROUP BY account_id
