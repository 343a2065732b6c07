WITH RECURSIVE forwards AS (
    SELECT reference_no, forward_key FROM all_entries
    WHERE reference_no <> '' AND forward_key <> '' AND forward_key <> reference_no
),
ties(member, other) AS (
    SELECT reference_no, forward_key FROM forwards UNION SELECT forward_key, reference_no FROM forwards
),
reached(origin, member) AS (
    -- A family's least member reaches all the others through greater ones.
    SELECT member, member FROM ties GROUP BY member HAVING member < min(other)
    UNION
    SELECT origin, other FROM reached JOIN ties USING (member) WHERE other > origin
),
membership AS (SELECT member, min(origin) AS family_id FROM reached GROUP BY member)
SELECT family_id, count(DISTINCT member) AS members,
    count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side = 'DOWNSTREAM') AS downstream_rows,
    sum(if(side = 'GL', credit - debit, debit - credit)) AS net_difference
FROM membership LEFT JOIN all_entries ON reference_no = member
GROUP BY family_id
