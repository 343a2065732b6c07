WITH totals AS (
    SELECT reference_no, count(*) FILTER (side = 'GL') AS booked, count(*) FILTER (side <> 'GL') AS posted,
        sum(if(side = 'GL', credit - debit, 0)) AS booked_net, sum(if(side = 'GL', 0, credit - debit)) AS posted_net
    FROM entries GROUP BY reference_no
)
SELECT
    CASE
        WHEN coalesce(reference_no, '') = '' THEN 'NO_USABLE_KEY'
        WHEN posted = 0 THEN 'GL_ONLY'
        WHEN booked = 0 THEN 'DOWNSTREAM_ONLY'
        WHEN booked_net = posted_net THEN 'MATCHED_EQUAL'
        ELSE 'MATCHED_DIFFERENT'
    END AS item,
    count(*) AS keys, sum(booked)::BIGINT AS gl_rows, sum(posted)::BIGINT AS downstream_rows,
    sum(booked_net) AS gl_net, sum(posted_net) AS downstream_net, sum(booked_net - posted_net) AS difference
FROM totals
GROUP BY item
